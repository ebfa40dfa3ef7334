"""Sales trend reports per restaurant.

Lines are aggregated to daily grain before windowing, so each window partition has at most one row per
calendar day regardless of the restaurant's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero, safe_divide, total
from tillhouse.model.inputs import read_fact_sums
from tillhouse.model.mart import actual_sales
from tillhouse.operators.ordered import fill_calendar

RESTAURANT_DAY = ("restaurant", "accounting_date")
# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
DAYS_IN_TRADING_YEAR = 364


def compare_with_last_year(lines: DataFrame) -> DataFrame:
    """Compare each restaurant's daily sales and receipts with 364 days earlier; missing prior values are null."""
    prior_year_window = (
        Window.partitionBy("restaurant")
        .orderBy(F.unix_date("accounting_date"))
        .rangeBetween(-DAYS_IN_TRADING_YEAR, -DAYS_IN_TRADING_YEAR)
    )
    return (
        actual_sales(lines, *RESTAURANT_DAY)
        .withColumnRenamed("fact_amount", "net_amount")
        .withColumns(
            {
                "prior_date": F.date_sub("accounting_date", DAYS_IN_TRADING_YEAR),
                "prior_net_amount": F.max("net_amount").over(prior_year_window),
                "prior_receipt_count": F.max("receipt_count").over(prior_year_window),
            }
        )
        .withColumn("amount_ratio", safe_divide("net_amount", "prior_net_amount"))
        .withColumn(
            "receipt_ratio", safe_divide("receipt_count", "prior_receipt_count")
        )
    )


def year_over_year_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each restaurant's daily sales against the same weekday one year earlier."""
    return compare_with_last_year(read_fact_sums(spark, source_dir, "restaurant"))


def trailing_sales(lines: DataFrame) -> DataFrame:
    """Compute rolling 7- and 28-day sales and 28-day distinct receipts per restaurant and calendar day.

    A receipt emits +1 on each of its dates and -1 either 28 days later or on its next date, whichever comes
    first. The running sum gives the exact distinct count without replicating each line 28 times.
    """
    receipt_window = Window.partitionBy("restaurant", "receipt_id").orderBy(
        "accounting_date"
    )
    next_date = F.lead("accounting_date").over(receipt_window)
    entry_exit_events = F.expr(
        """inline(array(struct(accounting_date, net_amount, 1 AS receipt_change),
                        struct(leaves_on AS accounting_date, NULL AS net_amount, -1 AS receipt_change)))"""
    )
    daily_deltas = (
        lines.groupBy(*RESTAURANT_DAY, "receipt_id")
        .agg(total("net_amount").alias("net_amount"))
        .withColumn("leaves_on", F.least(next_date, F.date_add("accounting_date", 28)))
        .select("restaurant", entry_exit_events)
        .groupBy(*RESTAURANT_DAY)
        .agg(
            total("net_amount").alias("sold"),
            F.sum("receipt_change").alias("receipt_change"),
        )
    )
    daily_window = Window.partitionBy("restaurant").orderBy("accounting_date")
    last_sale_date = F.expr(
        "max(CASE WHEN sold IS NOT NULL THEN accounting_date END) OVER (PARTITION BY restaurant)"
    )
    amount_28d = coalesce_zero(F.sum("sold").over(daily_window.rowsBetween(-27, 0)))
    return (
        fill_calendar(daily_deltas, ["restaurant"], "accounting_date")
        .withColumn("last_sale", last_sale_date)
        .filter("accounting_date <= last_sale")
        .select(
            *RESTAURANT_DAY,
            coalesce_zero("sold").alias("net_amount"),
            coalesce_zero(F.sum("sold").over(daily_window.rowsBetween(-6, 0))).alias(
                "amount_7d"
            ),
            amount_28d.alias("amount_28d"),
            F.sum("receipt_change").over(daily_window).alias("receipts_28d"),
            safe_divide(
                amount_28d, F.count("*").over(daily_window.rowsBetween(-27, 0))
            ).alias("avg_daily_28d"),
        )
    )


def rolling_restaurant_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each restaurant's sales over the trailing 7 and 28 calendar days."""
    return trailing_sales(read_fact_sums(spark, source_dir, "restaurant"))


def flag_anomalous_days(
    lines: DataFrame, lookback_weeks: int = 8, min_weeks: int = 4
) -> DataFrame:
    """Compare each restaurant's daily sales with the same-weekday median over the previous ``lookback_weeks``.

    A day is 'high' above twice the median and 'low' below half of it. Comparisons use the doubled median,
    which is an exact decimal.
    """
    daily_sales = lines.groupBy(*RESTAURANT_DAY).agg(
        total("net_amount").alias("net_amount")
    )
    weekday_window = (
        Window.partitionBy("restaurant", F.weekday("accounting_date"))
        .orderBy("accounting_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    twice_median_sql = (
        "get(past, int((size(past) - 1) / 2)) + get(past, int(size(past) / 2))"
    )
    return (
        fill_calendar(daily_sales, ["restaurant"], "accounting_date")
        .withColumn("net_amount", coalesce_zero("net_amount"))
        .withColumn(
            "past", F.sort_array(F.collect_list("net_amount").over(weekday_window))
        )
        .withColumn(
            "twice_usual",
            F.expr(f"CASE WHEN size(past) >= {min_weeks} THEN {twice_median_sql} END"),
        )
        .selectExpr(
            *RESTAURANT_DAY,
            "net_amount",
            "CAST(twice_usual AS double) / 2 AS usual_amount",
            """CASE WHEN twice_usual IS NULL OR twice_usual <= 0 THEN 'unknown'
                    WHEN net_amount > twice_usual THEN 'high'
                    WHEN net_amount * 4 < twice_usual THEN 'low' ELSE 'normal' END AS verdict""",
        )
    )


def daily_sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days on which a restaurant sold far more or less than on the same weekday in recent weeks."""
    return flag_anomalous_days(read_fact_sums(spark, source_dir, "restaurant"))
