"""Exact top-k maximum inner product search over norm-sorted, SVD-rotated vectors (Li et al., SIGMOD 2017).

Two Cauchy-Schwarz bounds prune candidates without affecting the result. First, a score is at most the product of the
vector and query norms, so a scan in descending norm order can stop once no vector can beat the query's k-th score.
Second, after a rotation that concentrates energy in the leading dimensions, a score is at most the partial inner
product over those dimensions plus the product of the residual norms. Exact integer scores are computed only for pairs
that pass both bounds.

Queries and vectors are cogrouped into tiles of bounded size, so neither has to fit on one machine. The highest-norm
block is searched first to set each query's threshold; each query then scans only the blocks that can still reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import store, task_count
from tillhouse.operators.rows import top_per_key

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
# The inner product of two vectors with norms below this limit fits in 64 bits.
_MAX_NORM = float(1 << 31)
# Bounds are widened by this fraction of the product of the norms to allow for floating-point error.
_FLOAT_TOLERANCE = 1e-9
_VECTORS_PER_BATCH = 512
_ELEMENTS_PER_BATCH = 1 << 21


def quantise(vector: Column | str, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is null, non-finite or too large to score."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_NORM, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_queries: int = 1024,
    block_vectors: int = 16_384,
    head_energy: float = 0.9,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, and ties are broken by the smaller id. The block sizes limit memory per task, and ``head_energy`` is the
    fraction of the vectors' energy covered by the partial inner products. None of these settings affects the result.

    Rows are dropped if the id, the vector or any component is null, or if the vector's norm is at least 2**31. Vectors
    with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    An empty vector scores 0 against every other vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, vectors = store(_filter_valid_vectors(queries)), store(
        _filter_valid_vectors(vectors)
    )
    (query_count, query_dimensions), (vector_count, dimensions) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, vectors)
    )
    if not query_count or not vector_count:
        return _rank_matches(queries.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)

    scanner = _TileScanner.fit(
        vectors, max(1, dimensions, query_dimensions), head_energy, k
    )
    partitioned = vectors.repartitionByRange(
        task_count(vector_count, block_vectors), F.desc("length"), "vec_id"
    )
    vectors = store(partitioned.withColumn("block", F.spark_partition_id()))
    # Only one value per block is collected to the driver.
    max_norms = dict(sorted(vectors.groupBy("block").agg(F.max("length")).collect()))
    first_block = min(max_norms)

    queries = queries.withColumn(
        "batch", F.pmod(F.hash("vec_id"), F.lit(task_count(query_count, block_queries)))
    )
    initial_queries = queries.withColumns(
        {"block": F.lit(first_block), "threshold": F.lit(-np.inf)}
    )
    initial_matches = store(_search_tiles(scanner, initial_queries, vectors))
    kth_scores = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).cast("double").alias("threshold")
    )
    with_thresholds = store(
        queries.join(kth_scores, "vec_id", "left").fillna({"threshold": -np.inf})
    )
    query_blocks = with_thresholds.withColumn(
        "block", F.explode(_candidate_blocks(max_norms))
    ).filter(F.col("block") != first_block)
    return _rank_matches(
        initial_matches.union(_search_tiles(scanner, query_blocks, vectors)), k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    with_norms = df.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        norm.alias("length"),
    )
    valid_vectors = with_norms.filter(
        F.col("vec_id").isNotNull() & (F.col("length") < _MAX_NORM)
    )
    return top_per_key(valid_vectors, ["vec_id"], [F.desc("vector")], 1).drop(
        "position"
    )


def _search_tiles(
    scanner: _TileScanner, queries: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Return the top ``k`` vectors per query and ``block``, pruning those that cannot reach the query's ``threshold``.

    Each block is replicated only to the query batches that need it.
    """
    replicated = vectors.join(
        store(queries.select("batch", "block").distinct()), "block"
    )
    tiles = queries.groupBy("batch", "block").cogroup(
        replicated.groupBy("batch", "block")
    )
    return tiles.applyInArrow(
        lambda left, right: scanner.search(left, right), _MATCH_SCHEMA
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    top_matches = top_per_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _candidate_blocks(max_norms: dict[int, float]) -> Column:
    """Return the blocks whose maximum norm is large enough to reach a query's score threshold."""
    blocks = np.array(list(max_norms), np.int32)
    block_norms = np.array(list(max_norms.values())) * (1 + _FLOAT_TOLERANCE)

    @F.arrow_udf("array<int>")
    def select_blocks(query_norms: pa.Array, thresholds: pa.Array) -> pa.Array:
        queries = zip(query_norms.to_pylist(), thresholds.to_pylist())
        return pa.array(
            [blocks[norm * block_norms >= threshold] for norm, threshold in queries],
            pa.list_(pa.int32()),
        )

    return select_blocks("length", "threshold")


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class _TileVectors:
    """A tile's query vectors or candidate vectors as NumPy arrays."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    # Each row holds the leading rotated components, the residual norm, and a fraction of the full norm as a rounding
    # margin. The inner product of two such rows is an upper bound on the exact score.
    bounding: np.ndarray


@dataclass(frozen=True)
class _TileScanner:
    """Top-k search within a tile. ``rotation`` has right singular vectors as columns, by descending singular value."""

    rotation: np.ndarray
    head: int
    k: int

    @classmethod
    def fit(
        cls, vectors: DataFrame, dimensions: int, head_energy: float, k: int
    ) -> _TileScanner:
        """Fit the SVD rotation from the Gram matrix of all vectors, aggregated from per-task partial sums."""

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((dimensions, dimensions))
            for batch in batches:
                matrix = _to_matrix(batch["vector"], dimensions).astype(np.float64)
                gram += matrix.T @ matrix
            indices = np.flatnonzero(gram)
            yield pa.record_batch({"cell": indices, "value": gram.ravel()[indices]})

        partial_sums = vectors.select("vector").mapInArrow(
            compute_partial_gram, "cell long, value double"
        )
        sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        gram = np.bincount(
            sums["cell"].to_numpy(), sums["value"].to_numpy(), dimensions**2
        )
        rotation, energy, _ = np.linalg.svd(gram.reshape(dimensions, dimensions))
        return cls(
            rotation,
            int(np.searchsorted(energy.cumsum(), head_energy * energy.sum())) + 1,
            k,
        )

    def _side(self, rows: pa.Table) -> _TileVectors:
        matrix = _to_matrix(rows["vector"].combine_chunks(), len(self.rotation))
        rotated = matrix @ self.rotation
        norms = rows["length"].to_numpy()
        residual_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        bound_vectors = np.column_stack(
            [rotated[:, : self.head], residual_norms, norms * _FLOAT_TOLERANCE**0.5]
        )
        return _TileVectors(rows["vec_id"].to_numpy(), matrix, norms, bound_vectors)

    def search(self, query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        """Scan a tile's vectors in descending norm order, computing exact scores only for pairs that pass both bounds."""
        queries = self._side(query_rows)
        vectors = self._side(
            vector_rows.sort_by([("length", "descending"), ("vec_id", "ascending")])
        )
        thresholds = query_rows["threshold"].to_numpy().copy()
        top_matches = np.empty((3, 0), np.int64)
        for start in range(0, len(vector_rows), _VECTORS_PER_BATCH):
            active = np.flatnonzero(
                queries.lengths * vectors.lengths[start] * (1 + _FLOAT_TOLERANCE)
                >= thresholds
            )
            if not len(active):
                break
            upper_bounds = (
                queries.bounding[active]
                @ vectors.bounding[start : start + _VECTORS_PER_BATCH].T
            )
            query_idx, vector_idx = np.nonzero(upper_bounds >= thresholds[active, None])
            query_idx = active[query_idx]
            vector_idx = vector_idx + start
            scored = np.stack(
                [
                    query_idx,
                    vectors.ids[vector_idx],
                    self._exact_scores(queries, query_idx, vectors, vector_idx),
                ]
            )
            top_matches = self._keep_best(
                np.hstack(
                    [top_matches, scored[:, scored[1] != queries.ids[query_idx]]]
                ),
                thresholds,
            )
        return pa.table(
            {
                "query_id": queries.ids[top_matches[0]],
                "vec_id": top_matches[1],
                "score": top_matches[2],
            }
        )

    def _exact_scores(
        self,
        queries: _TileVectors,
        query_idx: np.ndarray,
        vectors: _TileVectors,
        vector_idx: np.ndarray,
    ) -> np.ndarray:
        num_chunks = task_count(
            len(query_idx) * len(self.rotation), _ELEMENTS_PER_BATCH
        )
        chunks = zip(
            np.array_split(query_idx, num_chunks),
            np.array_split(vector_idx, num_chunks),
        )
        return np.concatenate(
            [
                np.einsum("ij,ij->i", queries.exact[q_idx], vectors.exact[v_idx])
                for q_idx, v_idx in chunks
            ]
        )

    def _keep_best(self, matches: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Keep each query's top ``k`` (query, id, score) columns and raise its threshold to the k-th score in place."""
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        ranks = (
            np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0]) + 1
        )
        query_idx, _, kth_scores = matches[:, ranks == self.k]
        thresholds[query_idx] = np.maximum(thresholds[query_idx], kth_scores)
        return matches[:, ranks <= self.k]
