"""Streaming data quality checks and alerts for receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.cells import any_malformed
from tillhouse.functions.dates import utc_date
from tillhouse.functions.keys import receipt_id
from tillhouse.model.lines import (
    SALES_CELLS,
    add_keys,
    classify_lines,
    cast_lines,
    typed_columns,
)
from tillhouse.operators.rows import union_all
from tillhouse.quality.checks import LINE_CHECKS, Check, one_row_per_check
from tillhouse.sources.tables import SHEET_ROW_KEY
from tillhouse.storage.catalog import BY_SHEET_MONTH_REBALANCED, by_month
from tillhouse.storage.compaction import compact
from tillhouse.storage.scratch import materialize
from tillhouse.storage.upsert import upsert
from tillhouse.storage.warehouse import Table, Warehouse, append, replace_partitions
from tillhouse.streaming.runner import StreamJob, replay_raw_sales

MALFORMED_ROWS = Check(
    "malformed_rows", "error", "is_malformed", "A cell of the row cannot be typed."
)
_STREAM_CHECKS = (*LINE_CHECKS, MALFORMED_ROWS)

DAILY_CHECKS = Table(
    "dq",
    "checks_by_load_date",
    "How many of each day's arriving rows failed each check that needs only the row itself.",
    {
        "load_date": "date",
        "check_name": "string",
        "severity": "string",
        "failed_rows": "bigint",
        "received_rows": "bigint",
    },
    key=("load_date", "check_name"),
    partitioning=by_month("load_month", "load_date"),
)
CHECKED_ROWS = Table(
    "dq",
    "checked_rows",
    "The sheet rows that the daily checks have counted, as one bit each within runs of 64 row numbers.",
    {"source_sheet": "string", "run": "bigint", "received": "bigint"},
    partitioning=BY_SHEET_MONTH_REBALANCED,
)
MULTI_DATE_ALERTS = Table(
    "dq",
    "multi_date_alerts",
    "Receipts that have been seen on more than one accounting date.",
    {
        "receipt_id": "string",
        "opened_at": "timestamp_ntz",
        "first_date": "date",
        "last_date": "date",
        "accounting_dates_count": "int",
    },
    key=("receipt_id",),
    partitioning=by_month("opened_month", "opened_at"),
)


def line_verdicts(raw: DataFrame) -> DataFrame:
    """Return each row's UTC load date and a failure flag per check. Malformed rows fail no other check."""
    lines_df = classify_lines(
        raw.withColumns({"is_malformed": any_malformed(SALES_CELLS), **typed_columns()})
    )
    return lines_df.select(
        *SHEET_ROW_KEY,
        utc_date("loaded_at").alias("load_date"),
        F.expr(MALFORMED_ROWS.condition).alias(MALFORMED_ROWS.name),
        *(
            F.expr(f"NOT is_malformed AND ({check.condition})").alias(check.name)
            for check in LINE_CHECKS
        ),
    )


def _aggregate_check_bitmasks(verdicts: DataFrame) -> DataFrame:
    """Build bitmasks of ``received`` rows and of each check's failures, per load date and bucket of 64 sheet rows."""
    row_bit = F.expr("shiftleft(1L, coalesce(int(source_row_number & 63), 0))")
    failure_masks = (
        F.bit_or(F.when(F.col(check.name), row_bit).otherwise(0)).alias(check.name)
        for check in _STREAM_CHECKS
    )
    bucket = F.shiftright("source_row_number", 6).alias("run")
    return verdicts.groupBy("source_sheet", bucket, "load_date").agg(
        F.bit_or(row_bit).alias("received"), *failure_masks
    )


def count_verdicts(warehouse: Warehouse, verdicts: DataFrame) -> None:
    """Add a batch's check results to the stored counts, skipping sheet rows that were already counted.

    Duplicates set the same bit, so individual rows are never shuffled and deduplication state takes one bit per row.
    """
    bitmasks_df = materialize(_aggregate_check_bitmasks(verdicts))
    existing_df = warehouse.read_or_empty(
        CHECKED_ROWS, CHECKED_ROWS.partitions_of(bitmasks_df)
    )
    window = Window.partitionBy("source_sheet", "run").orderBy(
        "is_arriving", "load_date"
    )
    seen_mask = F.coalesce(
        F.bit_or("received").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    unseen_df = materialize(
        union_all(
            [
                existing_df.withColumn("is_arriving", F.lit(False)),
                bitmasks_df.withColumn("is_arriving", F.lit(True)),
            ]
        )
        .withColumn("received", F.col("received").bitwiseAND(F.bitwise_not(seen_mask)))
        .filter("is_arriving AND received <> 0")
    )
    failure_counts = (
        F.expr(f"sum(bit_count({check.name} & received)) AS {check.name}")
        for check in _STREAM_CHECKS
    )
    batch_counts_df = (
        unseen_df.groupBy("load_date")
        .agg(F.expr("sum(bit_count(received)) AS received_rows"), *failure_counts)
        .select("load_date", one_row_per_check(_STREAM_CHECKS), "received_rows")
    )
    affected_months = DAILY_CHECKS.partitions_of(unseen_df)
    total_counts_df = (
        union_all(
            [warehouse.read_or_empty(DAILY_CHECKS, affected_months), batch_counts_df]
        )
        .groupBy(*DAILY_CHECKS.key, "severity")
        .agg(*(F.sum(name).alias(name) for name in ("failed_rows", "received_rows")))
    )
    warehouse.commit(
        append(CHECKED_ROWS, unseen_df),
        replace_partitions(DAILY_CHECKS, total_counts_df, affected_months),
    )
    compact(warehouse, CHECKED_ROWS)


def multi_date_receipts(raw: DataFrame) -> DataFrame:
    """Return receipts with multiple accounting dates. Each date set ignores duplicates and is bounded by the calendar."""
    return (
        add_keys(cast_lines(raw))
        .filter("accounting_date IS NOT NULL")
        .groupBy(receipt_id().alias("receipt_id"))
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.collect_set("accounting_date").alias("dates"),
        )
        .filter("size(dates) > 1")
        .selectExpr(
            "receipt_id",
            "opened_at",
            "array_min(dates) AS first_date",
            "array_max(dates) AS last_date",
            "size(dates) AS accounting_dates_count",
        )
    )


QUALITY_CHECKS = StreamJob("quality_checks", line_verdicts, count_verdicts)
ALERTS = StreamJob(
    "multi_date_alerts",
    multi_date_receipts,
    lambda warehouse, df: upsert(warehouse, MULTI_DATE_ALERTS, df),
)


def stream_quality_checks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw rows, count data quality failures per load date, and return the counts."""
    return replay_raw_sales(spark, source_dir, warehouse_dir, QUALITY_CHECKS).read(
        DAILY_CHECKS
    )


def stream_multi_date_alerts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw rows, alert as soon as a receipt has a second accounting date, and return the alerts."""
    return (
        replay_raw_sales(spark, source_dir, warehouse_dir, ALERTS)
        .read(MULTI_DATE_ALERTS)
        .drop("opened_at")
    )
