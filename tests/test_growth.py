"""Scalability tests for split sizes, shuffle volume and rows per task, using synthetic receipt lines."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.measuring import shuffles, generate_receipt_lines
from tests.samples import write_source
from tests.test_plans import create_session
from tillhouse.functions.keys import hashed_key
from tillhouse.jobs import JOBS
from tillhouse.model import blocks
from tillhouse.model.versions import flag_versions, join_version_flags
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.layout import cached
from tillhouse.sources.tables import read_raw_sales, read_resent_sales
from tillhouse.storage import scans
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Table, Warehouse, replace

LINES = 8192
SPLITS = 24


@pytest.fixture(scope="module")
def session(spark):
    return create_session(spark, adaptive_enabled=False, autoBroadcastJoinThreshold=-1)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tills")
    for table in ("raw_receipt_lines", "resent_receipt_lines"):
        generate_receipt_lines(spark, LINES).write.parquet(
            f"{root}/{table}.parquet", compression="zstd"
        )
    return root


@pytest.fixture
def small_splits(source, monkeypatch):
    total_bytes = sum(
        file.stat().st_size
        for file in source.glob("raw_receipt_lines.parquet/*.parquet")
    )
    monkeypatch.setattr(scans, "SPLIT_BYTES", total_bytes // SPLITS)


def measure_shuffle(session, job, *args):
    with shuffles(session) as metrics:
        job(*args).write.format("noop").mode("append").save()
    return metrics


def measure_job(session, job_name, source):
    return measure_shuffle(session, JOBS[job_name], session, str(source))


def test_raw_rows_are_read_in_small_splits_without_changing_session_config(
    session, source, small_splits
):
    original_conf = session.conf.getAll
    df = read_raw_sales(session, str(source))
    assert df.rdd.getNumPartitions() >= SPLITS
    assert df.sparkSession is session and session.conf.getAll == original_conf
    assert_same_rows(df, session.read.parquet(f"{source}/raw_receipt_lines.parquet"))


def test_warehouse_tables_are_read_in_small_splits(session, tmp_path, small_splits):
    table = Table("stg", "ids", "Hashed ids.", {"id": "string"})
    warehouse = Warehouse(session, str(tmp_path))
    df = session.range(0, LINES, 1, 1).select(hashed_key("rl_", "id").alias("id"))
    warehouse.commit(replace(table, df))
    assert warehouse.read(table).rdd.getNumPartitions() > 1
    assert_same_rows(warehouse.read(table), df)


def test_version_flags_join_back_on_packed_keys_with_low_shuffle_overhead(session):
    lines_df = session.range(0, 40_001, 1, 4).withColumn(
        "receipt_nk", hashed_key("rnk_", "id % 40000")
    )
    lines_df = lines_df.selectExpr(
        "id DIV 1024 AS block",
        "receipt_nk",
        "date_add(DATE'2026-02-01', int(id DIV 40000)) AS accounting_date",
        "int(id < 40000) AS exact_amount",
        "0 AS exact_qty",
    )
    with cached(lines_df.repartition(8, "block")) as lines_df:
        lines_df.count()
        baseline_metrics = measure_shuffle(
            session, flag_versions(lines_df).where, "exclude_from_marts"
        )
        with shuffles(session) as metrics:
            excluded_rows = (
                join_version_flags(lines_df, lines_df, "exclude_from_marts")
                .filter("exclude_from_marts")
                .collect()
            )
    assert [row.block for row in excluded_rows] == [
        39
    ] and metrics.size < 1.1 * baseline_metrics.size


def test_period_sales_limits_rows_scanned_per_task(session, source, small_splits):
    assert (
        measure_job(session, "daily_sales_in_period", source).scanned_per_task
        <= LINES / SPLITS
    )


def test_modifier_attachment_shuffles_narrow_rows(session, source):
    assert measure_job(session, "modifier_attachment", source).size < 117 * LINES


def test_only_conflicting_receipts_are_shuffled_by_variant(session, source):
    assert measure_job(session, "receipt_header_conflicts", source).rows < 1.6 * LINES


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(5)
    baskets = [rng.sample(range(14), rng.randint(0, 7)) for _ in range(300)] + [
        list(range(5, 16))
    ] * 4
    itemsets = (
        itemset
        for basket in baskets
        for size in range(2, 12)
        for itemset in combinations(sorted(basket), size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in Counter(itemsets).items()
        if count >= 4
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "ranks array<int>"
    )
    assert (
        sorted(
            (sorted(ranks), count)
            for ranks, count in frequent_itemsets(baskets_df, 4).collect()
        )
        == expected
    )


def test_duplicate_baskets_are_aggregated_before_mining(session):
    baskets_df = session.range(0, 100_000, 1, 4).selectExpr("array(2, 0, 1) AS ranks")
    with shuffles(session) as metrics:
        assert [
            row["count"] for row in frequent_itemsets(baskets_df, 10).collect()
        ] == [100_000] * 4
    assert metrics.rows <= 10


def test_resent_rows_are_read_in_small_splits(session, source, small_splits):
    df = read_resent_sales(session, str(source))
    assert df.rdd.getNumPartitions() >= SPLITS and df.count() == LINES


def test_hourly_load_limits_rows_scanned_per_task(session, source, small_splits):
    assert (
        measure_job(session, "hourly_load_profile", source).scanned_per_task
        <= LINES / SPLITS
    )


def test_materialized_rows_are_read_in_small_splits(session, small_splits):
    df = session.range(0, LINES, 1, 1).select(
        hashed_key("receipt_", "id").alias("receipt_id")
    )
    materialized_df = materialize(df)
    assert materialized_df.rdd.getNumPartitions() > 1
    assert_same_rows(materialized_df, df)


@pytest.mark.parametrize("job", ["hourly_load_profile"])
def test_receipt_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 1024)
    session = create_session(spark, adaptive_enabled=False, shuffle_partitions=2)
    single_line_receipts_df = generate_receipt_lines(spark, 2 * LINES).withColumn(
        "receipt_number", F.expr("string(source_row_number)")
    )
    single_line_receipts_df.write.parquet(f"{tmp_path}/raw_receipt_lines.parquet")
    assert measure_job(session, job, tmp_path).received_per_task <= 1024
