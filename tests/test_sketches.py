"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import run_sql_definition
from tillhouse.reports import sketches


@pytest.fixture(params=["mixed_source", "medium_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_receipt_counts_by_day_month_and_overall(spark, source):
    receipt_ids = defaultdict(list)
    for line in run_sql_definition(source, "fact_lines").to_pylist():
        for period in (
            line["accounting_date"].isoformat(),
            line["accounting_month"],
            "all",
        ):
            receipt_ids[line["category_name"], period].append(line["receipt_id"])
    rows = sketches.approx_receipt_counts(spark, source).collect()
    assert {row[:2]: row.line_count for row in rows} == {
        group: len(ids) for group, ids in receipt_ids.items()
    }
    for row in rows:
        assert row.approx_receipts == pytest.approx(
            len(set(receipt_ids[row[:2]])), rel=0.05, abs=2
        )


def test_quantiles_are_observed_totals_within_rank_error(spark, source):
    totals = defaultdict(list)
    for receipt in (
        run_sql_definition(source, "named_receipts")
        .sort_by("total_net_amount")
        .to_pylist()
    ):
        for period in (receipt["accounting_month"], "all"):
            totals[receipt["order_type_name"], period].append(
                receipt["total_net_amount"]
            )
    rows = sorted(sketches.approx_check_quantiles(spark, source).collect())
    assert len(rows) == 5 * len(totals)
    assert rows == sorted(rows, key=lambda row: (*row[:2], row.amount))
    for row in rows:
        group = totals[row[:2]]
        min_rank = bisect_left(group, row.amount) + 1
        max_rank = bisect_right(group, row.amount)
        tolerance = 0.005 * len(group) + 1
        assert row.receipt_count == len(group) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(group) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_quantile_preserves_decimal_precision_of_large_total(spark):
    total = Decimal("123456789012345678.9012")
    receipts_df = spark.createDataFrame(
        [("", date(2026, 2, 1), total)],
        "order_type_name string, accounting_date date, total_net_amount decimal(24,4)",
    )
    assert {
        row.amount for row in sketches.estimate_receipt_quantiles(receipts_df).collect()
    } == {total}


def test_frequent_names_are_reported_and_rare_names_are_excluded(spark, source):
    lines = run_sql_definition(source, "described_lines").to_pylist()
    month_dish_pairs = list(
        filter(all, ((line["accounting_month"], line["dish_name"]) for line in lines))
    )
    counts = Counter(month_dish_pairs)
    month_totals = Counter(month for month, _ in month_dish_pairs)
    reported = {
        row[:2]: row for row in sketches.approx_frequent_items(spark, source).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * month_totals[key[0]]
    } <= set(reported)
    for key, row in reported.items():
        assert (
            row.month_lines == month_totals[key[0]]
            and counts[key] >= 0.004 * row.month_lines
        )
        assert abs(row.approx_lines - counts[key]) <= 0.001 * row.month_lines


def test_frequent_names_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'common' WHEN id % 260 = 1 THEN 'rare' ELSE string(id) END"
    lines_df = spark.range(200_000).selectExpr(
        "DATE '2026-02-01' AS accounting_date", f"{name_expr} AS dish_name"
    )
    [row] = sketches.frequent_names(lines_df).collect()
    assert row.dish_name == "common" and row.approx_lines == pytest.approx(
        1000, abs=200
    )
