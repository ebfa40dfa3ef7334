"""Sales aggregates for dashboards: totals by line type, daily totals for a date range, and a sales cube."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import months_overlapping
from tillhouse.functions.measures import total
from tillhouse.model.inputs import read_fact_lines, read_fact_sums
from tillhouse.model.staging import stage_lines
from tillhouse.model.star import line_fact
from tillhouse.sources.tables import read_raw_sales
from tillhouse.storage.catalog import FACT_RECEIPT_LINE
from tillhouse.storage.warehouse import Table, Warehouse, replace

CUBE_DIMENSIONS = ("accounting_month", "category_name", "order_type_name")


def summarise_line_types(fact_sums: DataFrame) -> DataFrame:
    """Aggregate line count and net amount by line type, sorted by line count descending."""
    measures = F.sum("line_count").alias("lines"), total("net_amount").alias("amount")
    return (
        fact_sums.groupBy("line_item_type")
        .agg(*measures)
        .orderBy(F.desc("lines"), "line_item_type")
    )


def line_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the line count and net amount for each line type."""
    return summarise_line_types(read_fact_sums(spark, source_dir, "line_item_type"))


def read_period(
    warehouse: Warehouse, table: Table, start: date, end: date
) -> DataFrame:
    """Read a month-partitioned table from ``start`` (inclusive) to ``end`` (exclusive)."""
    day = F.col("accounting_date")
    return warehouse.read(table, months_overlapping(start, end)).filter(
        (day >= start) & (day < end)
    )


def summarise_days(lines: DataFrame) -> DataFrame:
    """Aggregate net amount, receipt count, line count and maximum guest count for each date with fact lines."""
    return lines.groupBy("accounting_date").agg(
        total("net_amount").alias("fact_amount"),
        F.count_distinct("receipt_id").alias("receipt_count"),
        F.count("*").alias("line_count"),
        F.max("guest_qty").alias("max_guest_qty"),
    )


def daily_sales_in_period(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: date = date(2026, 2, 1),
    end: date = date(2026, 3, 1),
) -> DataFrame:
    """Report daily sales in ``[start, end)`` from the line fact table, building the table first if it is missing."""
    source = Warehouse(spark, source_dir)
    warehouse = (
        source if source.has(FACT_RECEIPT_LINE) else Warehouse(spark, warehouse_dir)
    )
    if not warehouse.has(FACT_RECEIPT_LINE):
        warehouse.commit(
            replace(
                FACT_RECEIPT_LINE,
                line_fact(stage_lines(read_raw_sales(spark, source_dir))),
            )
        )
    return summarise_days(read_period(warehouse, FACT_RECEIPT_LINE, start, end))


def cube_sales(lines: DataFrame) -> DataFrame:
    """Build a cube of fact lines by month, category and order type; '*' marks a rolled-up dimension.

    A distinct count over the cube would shuffle every receipt eight times. Nearly all receipts have a single
    month and order type (``is_plain``), so their counts are additive: once per category and once in the
    category rollup. Only the remaining receipts need a distinct count by id.
    """
    receipt_totals = lines.groupBy("receipt_id", *CUBE_DIMENSIONS).agg(
        F.count("*").alias("lines"),
        total("dish_qty").alias("qty"),
        total("net_amount").alias("amount"),
    )
    receipt_window = Window.partitionBy("receipt_id").orderBy(
        "accounting_month", "order_type_name"
    )
    full_window = receipt_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_month, same_type = (
        F.first(dim).over(full_window) == F.last(dim).over(full_window)
        for dim in ("accounting_month", "order_type_name")
    )
    flagged = receipt_totals.withColumns(
        {
            "is_plain": same_month & same_type,
            "is_first": F.row_number().over(receipt_window) == 1,
        }
    )
    receipt_count = F.expr(
        """count(DISTINCT CASE WHEN NOT is_plain THEN receipt_id END)
           + if(grouping(category_name) = 1, count_if(is_plain AND is_first), count_if(is_plain))"""
    )
    cube = flagged.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("lines").alias("line_count"),
        receipt_count.alias("receipt_count"),
        total("qty").alias("dish_qty"),
        total("amount").alias("net_amount"),
    )
    measures = ("line_count", "receipt_count", "dish_qty", "net_amount")
    return cube.fillna("*", CUBE_DIMENSIONS).select(
        "rolled_up", *CUBE_DIMENSIONS, *measures
    )


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales by month, category and order type, including all subtotals."""
    return cube_sales(
        read_fact_lines(
            spark,
            source_dir,
            "category_name",
            "order_type_name",
            "dish_qty",
            "net_amount",
        )
    )
