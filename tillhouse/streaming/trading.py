"""Streaming sales aggregates per restaurant, by hour and by trading session, based on receipt closing time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_hour, year_month
from tillhouse.functions.keys import extract_restaurant
from tillhouse.functions.measures import TOTAL_TYPE, total
from tillhouse.model.lines import add_keys, cast_lines
from tillhouse.operators.layout import cached
from tillhouse.operators.rows import conform_to_schema, diff_rows
from tillhouse.sources.tables import SHEET_ROW_KEY
from tillhouse.storage.catalog import by_month
from tillhouse.storage.upsert import apply_changes, upsert
from tillhouse.storage.warehouse import Table, Warehouse
from tillhouse.streaming.runner import (
    StreamJob,
    deduplicate_sheet_rows,
    deduplicate_stream,
    replay_raw_sales,
)

SESSION_GAP_HOURS = 4
_MAX_END_MONTHS_KEY = "trading_sessions/reach"

HOURLY_SALES = Table(
    "mart",
    "hourly_sales",
    "Lines, money and receipts per restaurant and local clock hour of closing.",
    {
        "restaurant": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "line_count": "bigint",
        "net_amount": TOTAL_TYPE,
        "receipt_count": "bigint",
    },
    key=("restaurant", "window_start"),
    partitioning=by_month("closed_month", "window_start"),
)
TRADING_SESSIONS = Table(
    "mart",
    "trading_sessions",
    "Each restaurant's stretches of closing times without a long pause.",
    {
        "restaurant": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "line_count": "bigint",
        "net_amount": TOTAL_TYPE,
        "first_accounting_date": "date",
        "last_accounting_date": "date",
    },
    key=("restaurant", "session_start"),
    partitioning=by_month("start_month", "session_start"),
)


def _get_closed_lines(raw: DataFrame) -> DataFrame:
    return (
        cast_lines(raw)
        .filter("closed_at IS NOT NULL")
        .withColumn("restaurant", extract_restaurant("source_sheet"))
    )


def sales_by_hour(raw: DataFrame) -> DataFrame:
    """Aggregate line count, net amount and exact distinct receipt count per restaurant and hour.

    Structured Streaming doesn't support distinct aggregations. Instead, each line is expanded into two rows, one
    keyed by sheet row and one by receipt, which are deduplicated within the hour and then counted.
    """
    stacked_keys = F.expr(
        """stack(2, true, concat(source_row_number, ' ', source_sheet), net_amount, false, receipt_nk, NULL)
           AS (is_line, sighted, amount)"""
    )
    lines_df = add_keys(_get_closed_lines(raw)).withColumn(
        "window_start", truncate_to_hour("closed_at")
    )
    return (
        deduplicate_stream(
            lines_df.select(*HOURLY_SALES.key, stacked_keys),
            [*HOURLY_SALES.key, "sighted"],
        )
        .groupBy(*HOURLY_SALES.key)
        .agg(
            F.expr("count_if(is_line) AS line_count"),
            total("amount").alias("net_amount"),
            F.expr("count_if(NOT is_line) AS receipt_count"),
        )
        .withColumn("window_end", F.expr("window_start + INTERVAL 1 HOUR"))
    )


def line_spans(raw: DataFrame) -> DataFrame:
    """Deduplicate closed lines and convert each to a single-line session."""
    lines_df = _get_closed_lines(raw).select(
        *SHEET_ROW_KEY, "restaurant", "closed_at", "accounting_date", "net_amount"
    )
    return deduplicate_sheet_rows(lines_df).selectExpr(
        "restaurant",
        "closed_at AS session_start",
        "closed_at AS session_end",
        "1 AS line_count",
        "net_amount",
        "accounting_date AS first_accounting_date",
        "accounting_date AS last_accounting_date",
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    merged_df = spans_df.groupBy("restaurant", "stretch").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("line_count").alias("line_count"),
        total("net_amount").alias("net_amount"),
        F.min("first_accounting_date").alias("first_accounting_date"),
        F.max("last_accounting_date").alias("last_accounting_date"),
    )
    return conform_to_schema(merged_df, TRADING_SESSIONS.columns)


def merge_sessions(spans_df: DataFrame) -> DataFrame:
    """Merge each restaurant's spans that overlap or are separated by at most the session gap."""
    window = Window.partitionBy("restaurant").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _merge_spans(
        spans_df.withColumn(
            "follows_pause",
            F.expr(f"session_start - INTERVAL {SESSION_GAP_HOURS} HOURS")
            > previous_max_end,
        ).withColumn("stretch", F.count_if("follows_pause").over(window))
    )


def _update_sessions(warehouse: Warehouse, new_spans: DataFrame) -> None:
    """Merge a batch into the stored sessions of the affected restaurants.

    Spark's built-in session window would need a watermark, which drops late lines, and would sort all of a
    restaurant's lines in one task. Lines in the same clock hour always share a session, so they are
    pre-aggregated, and the window function processes at most one new span per hour.

    A progress marker tracks the latest session end month for each start month, so only partitions that
    could overlap the batch are read.
    """
    gap = f"INTERVAL {SESSION_GAP_HOURS} HOURS"
    with cached(
        _merge_spans(new_spans.withColumn("stretch", truncate_to_hour("session_start")))
    ) as hourly_spans_df:
        boundary_months = F.explode(
            F.array(
                year_month(f"session_start - {gap}"), year_month(f"session_end + {gap}")
            )
        )
        affected_months = [
            month
            for (month,) in hourly_spans_df.select(boundary_months).distinct().collect()
        ]
        max_end_months = warehouse.mark(
            _MAX_END_MONTHS_KEY
        ) or _get_max_end_month_by_start_month(
            warehouse.read_or_empty(TRADING_SESSIONS)
        )
        overlapping_months = [
            start
            for start, end in max_end_months.items()
            if any(start <= month <= end for month in affected_months)
        ]
        existing_df = warehouse.read_or_empty(
            TRADING_SESSIONS, overlapping_months
        ).join(hourly_spans_df, "restaurant", "left_semi")
        apply_changes(
            warehouse,
            TRADING_SESSIONS,
            diff_rows(
                existing_df, merge_sessions(existing_df.unionByName(hourly_spans_df))
            ),
        )
    warehouse.commit(
        marks={
            _MAX_END_MONTHS_KEY: max_end_months
            | _get_max_end_month_by_start_month(
                warehouse.read(
                    TRADING_SESSIONS, [*overlapping_months, *affected_months]
                )
            )
        }
    )


def _get_max_end_month_by_start_month(sessions_df: DataFrame) -> dict[str, str]:
    return dict(
        sessions_df.groupBy(year_month("session_start"))
        .agg(F.max(year_month("session_end")))
        .collect()
    )


HOURS = StreamJob(
    "hourly_sales",
    sales_by_hour,
    lambda warehouse, df: upsert(warehouse, HOURLY_SALES, df),
)
SESSIONS = StreamJob("trading_sessions", line_spans, _update_sessions)


def stream_hourly_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw rows, upsert sales per restaurant and closing hour, and return the hourly sales table."""
    return replay_raw_sales(spark, source_dir, warehouse_dir, HOURS).read(HOURLY_SALES)


def stream_trading_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw rows and return each restaurant's trading sessions. A late line can merge two sessions."""
    return replay_raw_sales(spark, source_dir, warehouse_dir, SESSIONS).read(
        TRADING_SESSIONS
    )
