"""Approximate aggregates from bounded-size sketches, for metrics whose exact computation would shuffle every line."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.measures import TOTAL_TYPE
from tillhouse.model.inputs import read_distinct_lines, read_fact_lines, read_receipts
from tillhouse.storage.catalog import BY_ACCOUNTING_MONTH
from tillhouse.storage.warehouse import Table, Warehouse, replace

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# The rank error of a quantile is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2_000
# The error in an item's estimated count is at most about 1/3000 of the month's line count.
MAX_TRACKED_NAMES = 10_000
# Below this, four-decimal amounts lose no precision when the quantile sketch converts them to doubles.
_MAX_EXACT_DOUBLE_AMOUNT = 10**11

DAILY_RECEIPT_SKETCHES = Table(
    "mart",
    "daily_receipt_sketches",
    "Lines and a HyperLogLog summary of the receipts of each category and day.",
    {
        "category_name": "string",
        "accounting_date": "date",
        "line_count": "bigint",
        "receipts": "binary",
    },
    key=("category_name", "accounting_date"),
    partitioning=BY_ACCOUNTING_MONTH,
)


def sketch_receipts(lines: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of receipt ids for each category and day."""
    return lines.groupBy("category_name", "accounting_date").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("receipt_id", HLL_PRECISION).alias("receipts"),
    )


def estimate_receipts(sketches: DataFrame) -> DataFrame:
    """Return line counts and approximate distinct receipts per category, by day, by month and overall ('all')."""
    periods = F.array(
        F.col("accounting_date").cast("string"),
        year_month("accounting_date"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category_name", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("receipts")).alias("approx_receipts"),
        )
    )


def approx_receipt_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily receipt sketches per category, then estimate counts for every period from those sketches alone."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = read_fact_lines(spark, source_dir, "category_name")
    warehouse.commit(replace(DAILY_RECEIPT_SKETCHES, sketch_receipts(lines)))
    return estimate_receipts(warehouse.read(DAILY_RECEIPT_SKETCHES))


def estimate_receipt_quantiles(
    receipts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of receipt totals per order type, by month and overall ('all').

    Each result is an observed total. Only a standing receipt can exceed the precision of a double; such
    totals are collected separately so that a percentile falling on one is reported exactly.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        receipts.withColumn(
            "period", F.explode(F.array(year_month("accounting_date"), F.lit("all")))
        )
        .withColumn("amount", F.col("total_net_amount").cast(TOTAL_TYPE))
        .groupBy("order_type_name", "period")
        .agg(
            F.count("*").alias("receipt_count"),
            F.percentile_approx("amount", probabilities, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
            F.expr(
                f"collect_set(amount) FILTER (WHERE abs(amount) >= {_MAX_EXACT_DOUBLE_AMOUNT}) AS huge"
            ),
        )
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    ).alias("percentile", "amount")
    return quantiles.select("*", by_percentile).selectExpr(
        "order_type_name",
        "period",
        "percentile",
        "receipt_count",
        "coalesce(array_min(filter(huge, exact -> double(exact) = double(amount))), amount) AS amount",
    )


def approx_check_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approximate percentiles of receipt totals by order type and month."""
    return estimate_receipt_quantiles(
        read_receipts(
            spark, source_dir, "order_type_id", "order_type_name", "net_amount"
        )
    )


def frequent_names(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find item names with an estimated share of at least ``min_share`` of a month's dated, named lines.

    The frequent-items sketch tracks a fixed number of names, regardless of the cardinality of free-text notes.
    The default threshold is midway between 0.4% and 0.5%, with a margin to each that exceeds the sketch's error.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = max(MAX_TRACKED_NAMES, top_k)
    return (
        lines.filter("accounting_date IS NOT NULL AND dish_name <> ''")
        .groupBy(year_month("accounting_date").alias("accounting_month"))
        .agg(
            F.count("*").alias("month_lines"),
            F.expr(f"approx_top_k(dish_name, {top_k}, {max_tracked}) AS top"),
        )
        .selectExpr(
            "accounting_month",
            "inline(top) AS (dish_name, approx_lines)",
            "month_lines",
        )
        .filter(F.col("approx_lines") >= F.col("month_lines") * min_share)
    )


def approx_frequent_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each month's frequent item names: all with at least 0.5% of its lines, and none below 0.4%."""
    return frequent_names(
        read_distinct_lines(spark, source_dir, "accounting_date", "dish_name")
    )
