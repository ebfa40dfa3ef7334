"""Test the jobs' shuffle volume per receipt line, using synthetic point-of-sale data."""

import dataclasses

import pytest

from tests.comparing import assert_same_rows
from tests.measuring import shuffles, generate_receipt_lines
from tests.samples import create_df, make_plan_row, make_sales_row
from tests.test_plans import create_session
from tests.test_storage import NOTES
from tillhouse.model import blocks
from tillhouse.operators import sieve
from tillhouse.storage import compaction
from tillhouse.storage.warehouse import replace
from tillhouse.streaming import monitors

LINES = 8192


@pytest.fixture(scope="module")
def large_plans(spark):
    """Return a session that mimics large-table planning: no automatic broadcast joins or partition coalescing."""
    return create_session(spark, adaptive_enabled=False, autoBroadcastJoinThreshold=-1)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tills")
    generate_receipt_lines(spark, LINES).write.parquet(
        f"{root}/raw_receipt_lines.parquet"
    )
    create_df(spark, [make_sales_row(5), make_sales_row(LINES)]).write.parquet(
        f"{root}/resent_receipt_lines.parquet"
    )
    create_df(
        spark, [make_plan_row(3, "2026-02-01", "400")], "raw_daily_plan"
    ).write.parquet(f"{root}/raw_daily_plan.parquet")
    return str(root)


def test_partitions_scale_with_input_and_duplicates_are_combined_before_shuffle(
    large_plans, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 2000)
    ids_df = large_plans.range(0, 100_000, 1, 4)
    df = ids_df.selectExpr(
        "'r1' AS source_sheet", "least(id, 3000) AS source_row_number"
    )
    with shuffles(large_plans) as shuffle_metrics:
        deduplicated_df = blocks.deduplicate_in_blocks(df, df)
        assert sorted(
            row.source_row_number for row in deduplicated_df.collect()
        ) == list(range(3001))
    assert shuffle_metrics.rows < 4000 and deduplicated_df.rdd.getNumPartitions() >= 50
    counts_df = blocks.sum_in_blocks(df.selectExpr("*", "1L AS count"), df, "count")
    assert counts_df.selectExpr("count(*)", "sum(count)", "max(count)").first() == (
        3001,
        100_000,
        97_000,
    )


@pytest.mark.parametrize("word_bits", [0, 20])
def test_bloom_filter_joins_are_exact_even_when_filter_is_saturated(
    large_plans, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    df = large_plans.range(5000).selectExpr("nullif(id DIV 2, 7) AS key", "id")
    keys_df = large_plans.range(200).selectExpr("int(nullif(id DIV 2 * 9, 9)) AS key")
    for join, how in ((sieve.semi_join, "left_semi"), (sieve.anti_join, "left_anti")):
        with shuffles(large_plans) as shuffle_metrics:
            actual = join(df, keys_df, ["key"]).toArrow()
        assert_same_rows(actual, df.join(keys_df, "key", how))
        assert (shuffle_metrics.rows < 1000) == (word_bits > 0)


def test_compaction_merges_small_sort_ranges_into_one_sorted_file(
    large_plans, warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", 500)
    table = compaction.without_rebalance(dataclasses.replace(NOTES, sort=("id",)))
    df = large_plans.range(0, 4000, 1, 4).selectExpr(
        "hash(id) AS id", "DATE'2026-01-01' AS accounting_date"
    )
    warehouse.commit(replace(table, df))
    assert compaction.compact_small_files(warehouse, table) == ["2026-01"]
    compacted_df = warehouse.read(table)
    assert len(compacted_df.inputFiles()) == 1 and compacted_df.collect() == sorted(
        df.collect()
    )


def test_streaming_quality_checks_store_state_as_row_ranges(spark, source, warehouse):
    counts_df = monitors.stream_quality_checks(spark, source, warehouse.root)
    assert counts_df.filter("check_name = 'negative_amount_rows'").first()[3:] == (
        9,
        LINES,
    )
    assert warehouse.read(monitors.CHECKED_ROWS).count() == LINES // 64
