"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature stores a few bits from each of many MinHash values (Li and König, WWW 2010), so similar shingle sets differ
in few signature symbols. Signatures are split into chunks. By the pigeonhole principle, two signatures within the
Hamming radius have a chunk with at most ``chunk_errors`` mismatches (Norouzi et al., CVPR 2012). Each chunk is indexed
once per combination of that many omitted symbols, so every pair within the radius shares a bucket.

Spare chunks guarantee that every such pair shares buckets in several chunks. Each document can then skip its largest
buckets, which come from boilerplate shared by unrelated documents, without losing any pairs.

Pairs within the radius form candidate clusters, whose edges are then verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    lengths_to_offsets,
    sorted_distinct,
    hash_windows,
)
from tillhouse.llm.frames import (
    document_key,
    store,
    task_count,
    text_bytes,
    unnest_input_columns,
    working_space,
    nest_input_columns,
)
from tillhouse.llm.linking import find_connected_components, find_spanning_edges
from tillhouse.operators.layout import allow_skew_split

_SYMBOL = np.dtype("<u2")
_SHINGLES_PER_STEP = 1024
_SHINGLES_PER_BLOCK = 1 << 20
_ENTRIES_PER_TASK = 1_000_000
# Approximate bucket size above which pairwise comparison costs more than counting shingles.
_HOT_BUCKET_THRESHOLD = 32


@dataclass(frozen=True)
class MultiIndex:
    """Signature layout: ``chunks`` chunks of ``chunk_symbols`` symbols, each ``bits`` bits wide (at most 16)."""

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1
    bits: int = 16
    spare_chunks: int = 3

    @classmethod
    def for_similarity(
        cls, similarity: float, max_false_negative_rate: float = 1e-6
    ) -> MultiIndex:
        """Return the smallest index that meets ``max_false_negative_rate`` for pairs at exactly ``similarity``."""
        chunk_symbols = min(10, max(2, round(0.95 / max(1 - similarity, 0.01))))
        indexes = (cls(chunks, chunk_symbols) for chunks in count(cls.spare_chunks + 1))
        return next(
            index
            for index in indexes
            if index.miss_chance(similarity) <= max_false_negative_rate
        )

    @property
    def symbols(self) -> int:
        """Number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """Maximum Hamming distance that leaves more than ``spare_chunks`` chunks within ``chunk_errors`` mismatches."""
        return (self.chunks - self.spare_chunks) * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures outside the radius."""
        return sum(
            math.comb(self.symbols, errors)
            * (1 - similarity) ** errors
            * similarity ** (self.symbols - errors)
            for errors in range(self.radius + 1, self.symbols + 1)
        )

    def signer(self) -> Callable[[np.ndarray], bytes]:
        """Return a function that maps shingle hashes to a signature. Each odd multiplier permutes the hash space."""
        multipliers = np.array(
            [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(self.symbols)],
            np.uint32,
        )

        def compute_signature(shingles: np.ndarray) -> bytes:
            min_hashes = np.full(self.symbols, np.iinfo(np.uint32).max, np.uint32)
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                permuted = multipliers * shingles[
                    start : start + _SHINGLES_PER_STEP
                ].astype(np.uint32)
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            return (
                ((min_hashes * HASH_MULTIPLIER) >> np.uint64(64 - self.bits))
                .astype(_SYMBOL)
                .tobytes()
            )

        return compute_signature

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row of symbols per signature."""
        return flatten_bytes(signatures)[0].view(_SYMBOL).reshape(-1, self.symbols)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's bucket keys: one hash per chunk and combination of ``chunk_errors`` omitted symbols.

        A bucket key modulo ``chunks`` gives its chunk index.
        """
        chunks = signatures.reshape(-1, self.chunks, self.chunk_symbols)
        variants = []
        for variant, positions in enumerate(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        ):
            keys = (
                np.arange(
                    variant * self.chunks, (variant + 1) * self.chunks, dtype=np.uint64
                )
                * HASH_MULTIPLIER
            )
            for position in positions:
                keys = (keys ^ chunks[:, :, position]) * HASH_MULTIPLIER
                keys ^= keys >> np.uint64(29)
            keys = (keys >> np.uint64(2)).view(np.int64)
            variants.append(keys - keys % self.chunks + np.arange(self.chunks))
        return np.hstack(variants)

    def within_radius(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a join predicate that checks which candidates are within the Hamming radius of a query signature."""
        symbols = self.matrix(signatures)
        return (
            lambda query, candidates: (symbols[candidates] != symbols[query]).sum(
                axis=1
            )
            <= self.radius
        )


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. Lowercasing and whitespace splitting are ASCII-only."""
    words = text.lower().split()
    return sorted_distinct(
        hash_windows(words, max(1, min(shingle_words, len(words)))).view(np.int64)
    )


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    index: MultiIndex | None = None,
    block_rows: int = 512,
) -> DataFrame:
    """Transitively cluster documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id), ``kept``
    (whether the row has that id) and ``key`` (from ``document_key``). ``block_rows`` limits the work per task and does
    not affect the result.

    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts never match. Rows without
    an id never match either, and are kept with a null component. Duplicate rows are all returned with the same result.
    Different texts that share an id may merge their clusters. Long texts are not truncated, and the threshold is
    inclusive. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if not 50 <= percent <= 100:
        raise ValueError("Near duplicates overlap by 50 to 100 percent.")
    index = index or MultiIndex.for_similarity(percent / 100)
    with working_space(docs.sparkSession) as store_result:
        signatures = store(_compute_signatures(docs, shingle_words, index))
        nodes = store(_deduplicate_shingle_sets(signatures))
        entries = store(_build_index_entries(nodes, index))
        centralities = entries.select("node", "centrality").distinct()
        sets = store(
            _with_shingles(nodes.join(centralities, "node"), docs, shingle_words)
        )
        hamming_edges = store(_find_hamming_edges(entries, sets, index, percent))
        candidates = store(
            _build_candidate_clusters(
                find_connected_components(hamming_edges), sets, block_rows
            )
        )
        payloads = sets.select(
            "node", F.struct("signature", "shingles").alias("payload")
        )
        verified_edges = find_spanning_edges(
            candidates,
            payloads,
            lambda batch: _make_similarity_predicate(batch, index, percent),
        )

        ids = sets.select("node", "doc_id")
        doc_edges = verified_edges.join(ids, "node").join(
            ids.toDF("other", "other_id"), "other"
        )
        components = find_connected_components(
            store(doc_edges.selectExpr("doc_id AS node", "other_id AS other"))
        )
        component_lookup = nodes.selectExpr("fingerprint", "doc_id AS node").join(
            components, "node", "left"
        )
        return store_result(
            signatures.withColumn("fingerprint", F.coalesce("fingerprint", "key"))
            .join(component_lookup, "fingerprint", "left")
            .withColumn("component_id", F.coalesce("component", "node", "doc_id"))
            .selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all input columns and duplicate rows removed."""
    kept_keys = (
        find_near_duplicates(docs, percent, shingle_words)
        .filter("kept")
        .select("key")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = (
        nest_input_columns(docs, key=document_key())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unnest_input_columns(deduplicated.join(kept_keys, "key", "left_semi"))


def _compute_signatures(
    docs: DataFrame, shingle_words: int, index: MultiIndex
) -> DataFrame:
    """Compute each row's shingle count, signature and 128-bit set ``fingerprint`` (null without an id or shingles)."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute_signature = index.signer()
        for batch in batches:
            sets = [
                shingle_set(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": batch["key"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "signature": pa.array(map(compute_signature, sets), pa.binary()),
                }
            )

    return (
        docs.select(
            F.col("doc_id").cast("long"),
            document_key().alias("key"),
            text_bytes().alias("text"),
        )
        .mapInArrow(
            hash_partition,
            "doc_id long, key binary, n_shingles long, fingerprint binary, signature binary",
        )
        .withColumn(
            "fingerprint",
            F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, fingerprint, NULL)"),
        )
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with its smallest ``doc_id``. Duplicates are combined map-side."""
    return (
        signatures.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min(F.struct("doc_id", "key", "n_shingles", "signature")).alias("first"))
        .select("fingerprint", "first.*", F.monotonically_increasing_id().alias("node"))
    )


def _build_index_entries(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Return the buckets (``group``) to compare each node in, and its ``centrality`` (total size of shared buckets).

    The smallest bucket shared by a pair within the radius is outranked by shared buckets in ``spare_chunks`` other
    chunks. A node therefore only needs buckets ranked below the largest in each of its top ``spare_chunks`` chunks.
    """

    def enumerate_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = index.buckets(index.matrix(batch["signature"]))
            yield pa.record_batch(
                {
                    "group": buckets.ravel(),
                    "node": batch["node"].to_numpy().repeat(buckets.shape[1]),
                }
            )

    buckets_per_node = index.chunks * math.comb(index.chunk_symbols, index.chunk_errors)
    signatures = nodes.select("node", "signature").repartition(
        task_count(nodes.count() * buckets_per_node, _ENTRIES_PER_TASK)
    )
    entries = signatures.mapInArrow(enumerate_buckets, "group long, node long")
    shared_buckets = (
        entries.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )

    node_window = Window.partitionBy("node")
    preceding_window = node_window.orderBy(F.desc("size"), "group").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_preceding_chunks = F.size(
        F.collect_set(F.col("group") % index.chunks).over(preceding_window)
    )
    return (
        entries.join(allow_skew_split(shared_buckets), "group")
        .withColumns(
            {
                "centrality": F.sum("size").over(node_window),
                "fuller_chunks": n_preceding_chunks,
            }
        )
        .filter(F.col("fuller_chunks") >= index.spare_chunks)
        .drop("fuller_chunks")
    )


def _find_hamming_edges(
    entries: DataFrame, sets: DataFrame, index: MultiIndex, percent: int
) -> DataFrame:
    """Return edges that connect every pair within the Hamming radius that could pass verification.

    A large group of near duplicates creates a hot bucket in every chunk. Its members are linked to their leader without
    comparison, so their signatures are compared once in the candidate cluster rather than in every hot bucket.
    """
    is_hot = F.col("size") > _HOT_BUCKET_THRESHOLD
    hot_entries = _with_group_leader(
        store(_without_the_too_original(entries.filter(is_hot), sets, percent))
    )
    regular_entries = store(
        _with_group_leader(entries.filter(~is_hot)).withColumn(
            "weight", F.lit(1 / _HOT_BUCKET_THRESHOLD)
        )
    )
    edges = find_spanning_edges(
        regular_entries,
        sets.selectExpr("node", "signature AS payload"),
        index.within_radius,
    )
    return edges.union(hot_entries.select("node", "leader").distinct())


def _without_the_too_original(
    entries: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Prune nodes with too many unique shingles to match any other node in ``entries``.

    Dissimilar texts that share long boilerplate fall into the same buckets and would need pairwise comparison.
    Counting the shingles unique to each text rules them out in linear time.
    """
    unmatchable_nodes = (
        sets.join(entries.select("node").distinct(), "node")
        .select("node", "n_shingles", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("n_shingles").alias("n_shingles"),
        )
        .filter("holders = 1")
        .groupBy("node", "n_shingles")
        .count()
        .filter(f"100 * (n_shingles - count) < {percent} * n_shingles")
    )
    return entries.join(unmatchable_nodes, "node", "left_anti")


def _with_group_leader(members: DataFrame) -> DataFrame:
    """Drop singleton groups and add each group's ``leader``: its most central node, the likely source of the others."""
    leader = F.max_by("node", "centrality").alias("leader")
    leaders = (
        members.groupBy("group")
        .agg(leader, F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    # Tie-breaking is non-deterministic, so materialise the leaders to keep them stable across task retries.
    return members.join(store(leaders), "group")


def _build_candidate_clusters(
    clusters: DataFrame, sets: DataFrame, block_rows: int
) -> DataFrame:
    roots = clusters.selectExpr("component AS node", "component").distinct()
    members = clusters.union(roots).withColumnRenamed("component", "group")
    weight = 1 / block_rows + F.col("n_shingles") / _SHINGLES_PER_BLOCK
    return _with_group_leader(
        members.join(sets.select("node", "centrality", weight.alias("weight")), "node")
    )


def _with_shingles(nodes: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add the sorted ``shingles``, recomputing them only for the few texts that share buckets."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text, shingle_words) for text in texts.to_pylist()],
            pa.list_(pa.int64()),
        )

    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    node_texts = texts.join(nodes.drop("fingerprint"), "key").dropDuplicates(["node"])
    return node_texts.withColumn("shingles", hash_shingles("text")).drop("key", "text")


def _make_similarity_predicate(
    payloads: pa.Array, index: MultiIndex, percent: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a predicate that checks the Hamming radius first, then the exact Jaccard similarity."""
    within_radius = index.within_radius(payloads.field("signature"))
    sizes = payloads.field("shingles").value_lengths().to_numpy().astype(np.int64)
    sets = np.split(
        payloads.field("shingles").flatten().to_numpy(), lengths_to_offsets(sizes)[1:-1]
    )

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        is_match = within_radius(query, candidates)
        if len(neighbours := candidates[is_match]):
            neighbour_shingles = np.concatenate(
                [sets[neighbour] for neighbour in neighbours]
            )
            is_shared = (
                sets[query].take(
                    np.searchsorted(sets[query], neighbour_shingles), mode="clip"
                )
                == neighbour_shingles
            )
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[neighbours])[:-1], dtype=np.int64
            )
            is_match[is_match] = 100 * n_shared >= percent * (
                sizes[query] + sizes[neighbours] - n_shared
            )
        return is_match

    return is_similar
