"""Tests that pruned top-k search exactly matches brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tillhouse.llm import jobs, search


def brute_force_top_k(queries, vectors, k):
    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries.items()
        for candidates in [
            [
                (-sum(map(math.prod, zip(query, vector))), vec_id)
                for vec_id, vector in vectors.items()
            ]
        ]
        for rank, (neg_score, vec_id) in enumerate(
            sorted(pair for pair in candidates if pair[1] != query_id)[:k], 1
        )
    )


def test_job_matches_brute_force_and_skips_invalid_vectors(
    spark, tmp_path, small_source
):
    embeddings = pq.read_table(f"{small_source}/embeddings.parquet").to_pydict()
    valid_rows = [
        *zip(embeddings["vec_id"], embeddings["embedding"]),
        (-20, [0.0] * 64),
        (1000, [-0.5, 2.0]),
        (1020, []),
    ]
    valid_rows += [(vec_id, valid_rows[0][1]) for vec_id in range(2001, 2031)]
    invalid_rows = [
        (3000, None),
        (3020, [1.0, None]),
        (3040, [math.nan]),
        (3060, [math.inf]),
        (3080, [1e30]),
        (None, [9.0]),
    ]
    source = corpora.write_source(
        tmp_path, embeddings=valid_rows + invalid_rows + valid_rows[:3]
    )
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in valid_rows
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert sorted(
        map(tuple, jobs.nearest_embeddings(spark, source).collect())
    ) == brute_force_top_k(queries, vectors, 20)


@pytest.mark.parametrize("count, k", [(700, 5), (90, 200)])
def test_blocked_search_matches_brute_force_with_varying_norms(spark, count, k):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.normal(size=(count, 6)) * rng.lognormal(1, 1, (count, 1)))
            .astype(int)
            .tolist()
        )
    )
    vectors_df = corpora.with_conflicting_columns(
        spark.createDataFrame(vectors.items(), "vec_id long, vector array<long>"),
        "length",
    )
    actual_df = search.top_inner_products(
        vectors_df.filter("vec_id < 40"),
        vectors_df,
        k,
        block_queries=16,
        block_vectors=50,
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_top_k(
        {n: vectors[n] for n in range(40)}, vectors, k
    )


def test_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(20_000, 8)) * [99, 80, 60, 9, 9, 9, 9, 9]).astype(
        np.int64
    )
    table = pa.table(
        {
            "vec_id": range(len(matrix)),
            "vector": list(matrix),
            "length": np.linalg.norm(matrix, axis=1),
        }
    )
    batch_sizes = []
    original_exact_scores = search._TileScanner._exact_scores

    def spy_exact_scores(scanner, queries, query_indices, vectors, vector_indices):
        batch_sizes.append(len(query_indices))
        return original_exact_scores(
            scanner, queries, query_indices, vectors, vector_indices
        )

    monkeypatch.setattr(search._TileScanner, "_exact_scores", spy_exact_scores)
    search._TileScanner(np.eye(8), head=3, k=5).search(
        table[:10].append_column("threshold", [[-math.inf] * 10]), table
    )
    assert sum(batch_sizes) < 0.05 * 10 * len(matrix)
    assert len(batch_sizes) < len(matrix) / 512
