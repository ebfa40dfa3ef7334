"""Tests that sharding assigns each row exactly once, balances shards by bytes and keeps slots contiguous."""

import zlib
from collections import Counter

import pyarrow.parquet as pq

from tests.llm import corpora
from tillhouse.llm import jobs
from tillhouse.llm.sharding import assign_shards, write_shards


def shard_sizes(rows, num_shards):
    for shard in range(num_shards):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(0 <= row.shard < num_shards for row in rows)
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]


def test_job_assigns_each_edge_case_row_exactly_once(spark, tmp_path):
    rows = corpora.make_edge_case_documents()
    actual = jobs.balanced_shards(
        spark, corpora.write_source(tmp_path, documents=rows)
    ).collect()
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_docs
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert sum(shard_sizes(actual, 16)) == sum(
        len(text) + 1 for _, text in encoded_docs
    )


def test_splits_large_duplicate_group_to_meet_size_tolerance(spark):
    texts = [corpora.generate_text(seed, 1 + seed % 9) for seed in range(2000)] + [
        "the same text in half of all rows"
    ] * 2000
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, enumerate(texts)), "shard", "size"
    )
    sharded_df = assign_shards(docs_df, 7, tolerance=0.005, range_bytes=5000)
    actual = sharded_df.collect()
    sizes = shard_sizes(actual, 7)
    assert sorted(row.doc_id for row in actual) == list(range(4000))
    assert all(abs(size / (sum(sizes) / 7) - 1) <= 0.01 for size in sizes)
    corpora.assert_conflicting_columns_preserved(actual)


def test_small_duplicate_groups_stay_in_one_shard(spark):
    texts = [corpora.generate_text(seed % 100, 5) for seed in range(400)] + [
        corpora.generate_text(0, 40)
    ]
    actual = assign_shards(
        corpora.create_documents_df(spark, enumerate(texts)), 16
    ).collect()
    assert len({(row.text, row.shard) for row in actual}) == 101
    assert min(shard_sizes(actual, 16)) > 0


def test_writes_shards_in_slot_order_regardless_of_input_order(spark, tmp_path):
    rows = [(n, corpora.generate_text(n, 9)) for n in range(300)]
    write_shards(
        assign_shards(corpora.create_documents_df(spark, rows), 3, range_bytes=2000),
        str(tmp_path / "shards"),
    )
    resharded_df = assign_shards(
        corpora.create_documents_df(spark, rows[::-1], 5), 3, range_bytes=2000
    ).orderBy("shard", "slot")
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 3 and written_ids == [
        row.doc_id for row in resharded_df.collect()
    ]


def test_documents_are_shuffled_once(spark, small_source):
    sharded_df = assign_shards(
        spark.read.parquet(f"{small_source}/documents.parquet"), 4
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
