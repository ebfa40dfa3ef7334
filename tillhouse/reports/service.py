"""Service load reports: hourly traffic, peak concurrent open receipts and service times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import iso_weekday, minutes_open, year_month
from tillhouse.functions.measures import TOTAL_TYPE, safe_divide, total
from tillhouse.model.inputs import read_receipts
from tillhouse.operators.ordered import exact_percentiles, running_totals
from tillhouse.storage.scratch import materialize

SERVICE_PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
_TIMES = ("opened_at", "closed_at")
_ORDER_TYPE = ("order_type_id", "order_type_name")


def traffic_by_hour(receipts: DataFrame) -> DataFrame:
    """Aggregate closed receipts, guests and sales by order type, weekday and opening hour."""
    weekday_total = F.sum("receipt_count").over(
        Window.partitionBy("order_type_name", "weekday")
    )
    return (
        receipts.dropna(subset=_TIMES)
        .withColumns(
            {
                "weekday": iso_weekday("accounting_date"),
                "opening_hour": F.hour("opened_at"),
            }
        )
        .groupBy("order_type_name", "weekday", "opening_hour")
        .agg(
            F.count("*").alias("receipt_count"),
            total("guest_qty").alias("guest_qty"),
            total("total_net_amount").alias("net_amount"),
        )
        .withColumn("receipt_share", safe_divide("receipt_count", weekday_total))
    )


def hourly_load_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report receipts, guests and sales by order type, weekday and opening hour, for staff planning."""
    return traffic_by_hour(
        read_receipts(
            spark, source_dir, *_TIMES, *_ORDER_TYPE, "guest_qty", "net_amount"
        )
    )


def daily_peak_concurrency(receipts: DataFrame) -> DataFrame:
    """Find peak open receipts per restaurant and opening date, with the time and guest count of the first peak.

    Uses a sweep line to avoid a self-join: each receipt emits +1 when it opens and -1 when it closes, and
    the running sum gives the number of open receipts at each timestamp.
    """
    open_close_events = F.expr(
        "inline(array(struct(opened_at AS instant, 1 AS step), struct(closed_at AS instant, -1 AS step)))"
    )
    deltas = materialize(
        receipts.filter("closed_at > opened_at")
        .select("restaurant", "guest_qty", open_close_events)
        .groupBy("restaurant", "instant")
        .agg(
            F.expr("count_if(step = 1) AS openings"),
            F.sum("step").alias("receipts"),
            total(F.expr("step * guest_qty")).alias("guests"),
        )
    )
    event_date = F.col("instant").cast("date")
    return (
        running_totals(
            deltas,
            ["restaurant"],
            event_date,
            ["instant"],
            {"receipts": "receipts", "guests": "guests"},
        )
        .filter("openings > 0")
        .groupBy("restaurant", event_date.alias("opened_date"))
        .agg(
            F.sum("openings").alias("opened_count"),
            F.expr(
                "min(struct(-running_receipts AS lack, instant, running_guests)) AS peak"
            ),
        )
        .selectExpr(
            "restaurant",
            "opened_date",
            "opened_count",
            "-peak.lack AS peak_open",
            "peak.instant AS peak_at",
            f"CAST(peak.running_guests AS {TOTAL_TYPE}) AS guests_at_peak",
        )
    )


def peak_open_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each restaurant's daily peak of concurrently open receipts and when it occurred."""
    return daily_peak_concurrency(
        read_receipts(spark, source_dir, *_TIMES, "guest_qty")
    )


def service_times(receipts: DataFrame) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of receipt duration in minutes, by month and order type."""
    group_keys = ["accounting_month", "order_type_name"]
    histogram = (
        receipts.filter("closed_at >= opened_at")
        .withColumns(
            {
                "accounting_month": year_month("accounting_date"),
                "minutes": minutes_open(),
            }
        )
        .groupBy(*group_keys, "minutes")
        .count()
    )
    return exact_percentiles(
        materialize(histogram),
        group_keys,
        "minutes",
        SERVICE_PERCENTILES,
        F.sum("count").alias("receipt_count"),
        F.expr("sum(minutes * count) / sum(count) AS mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    ).select(
        *group_keys,
        "receipt_count",
        "mean_minutes",
        *SERVICE_PERCENTILES,
        "max_minutes",
    )


def service_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how long receipts stay open, by month and order type."""
    return service_times(read_receipts(spark, source_dir, *_TIMES, *_ORDER_TYPE))
