"""Price and discount reports. POS exports have no list price, so all prices are derived from line amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.measures import (
    TOTAL_TYPE,
    pro_rata,
    safe_divide,
    total,
    sum_where,
)
from tillhouse.model.inputs import read_fact_lines
from tillhouse.operators.ordered import exact_percentiles
from tillhouse.storage.scratch import materialize

DISH_DAY = ("dish_id", "accounting_date")


def _read_lines(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return read_fact_lines(
        spark, source_dir, "dish_id", "dish_qty", "net_amount", *columns
    )


def get_priced_lines(lines: DataFrame) -> DataFrame:
    """Return dish lines with a positive quantity and amount, adding ``unit_price`` rounded to two decimal places."""
    sold_lines = lines.filter("dish_id IS NOT NULL AND dish_qty > 0 AND net_amount > 0")
    return sold_lines.withColumn(
        "unit_price", F.expr("CAST(net_amount / dish_qty AS decimal(18,2))")
    )


def _aggregate_sales(priced_lines: DataFrame, *keys: str) -> DataFrame:
    return priced_lines.groupBy(*keys).agg(
        F.count("*").alias("count"),
        total("dish_qty").alias("qty"),
        total("net_amount").alias("amount"),
    )


def daily_modal_prices(priced_lines: DataFrame) -> DataFrame:
    """Return each dish's modal unit price per day as ``usual_price``, breaking ties by the highest price."""
    price_counts = priced_lines.groupBy(*DISH_DAY, "unit_price").count()
    return price_counts.groupBy(*DISH_DAY).agg(
        F.expr("max(struct(count, unit_price)).unit_price AS usual_price")
    )


def monthly_prices(lines: DataFrame) -> DataFrame:
    """Compute the average, minimum, median and maximum unrounded unit price per dish and month."""
    keys = ["dish_id", "accounting_month", "dish_name"]
    histogram = _aggregate_sales(
        get_priced_lines(lines).withColumn(
            "price", safe_divide("net_amount", "dish_qty")
        ),
        *keys,
        "price",
    )
    return exact_percentiles(
        materialize(histogram),
        keys,
        "price",
        {"median_price": 0.5},
        F.sum("count").alias("line_count"),
        safe_divide(F.sum("amount"), F.sum("qty")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).select(*keys, "line_count", "avg_price", "min_price", "median_price", "max_price")


def derived_dish_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly selling price statistics for each dish."""
    return monthly_prices(_read_lines(spark, source_dir, "dish_name"))


def price_periods(lines: DataFrame) -> DataFrame:
    """Group a dish's consecutive selling days with the same modal price into periods, ignoring days without sales."""
    dish_window = Window.partitionBy("dish_id").orderBy("accounting_date")
    return (
        daily_modal_prices(get_priced_lines(lines))
        .withColumn(
            "is_change", F.col("usual_price") != F.lag("usual_price").over(dish_window)
        )
        .withColumn("period", F.count_if("is_change").over(dish_window))
        .groupBy("dish_id", "period")
        .agg(
            F.min("accounting_date").alias("first_date"),
            F.max("accounting_date").alias("last_date"),
            F.max("usual_price").alias("usual_price"),
            F.count("*").alias("selling_days"),
        )
        .withColumn(
            "next_change_date",
            F.lead("first_date").over(Window.partitionBy("dish_id").orderBy("period")),
        )
        .drop("period")
    )


def dish_price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each dish's price history as periods with a constant modal price."""
    return price_periods(_read_lines(spark, source_dir))


def discounts(lines: DataFrame) -> DataFrame:
    """Compute implied discounts per restaurant and month from lines sold below the chain-wide daily modal price."""
    priced_lines = get_priced_lines(lines)
    is_discounted = F.col("unit_price") < F.col("usual_price")
    discount = F.expr("CAST(usual_price * qty - amount AS decimal(28,6))")
    # Pre-aggregate to limit join skew: even the best-selling dish then has only a few rows per day.
    return (
        _aggregate_sales(priced_lines, *DISH_DAY, "restaurant", "unit_price")
        .join(daily_modal_prices(priced_lines), list(DISH_DAY), "left")
        .groupBy("restaurant", year_month("accounting_date").alias("accounting_month"))
        .agg(
            F.sum("count").alias("line_count"),
            total("amount").alias("net_amount"),
            F.sum(F.when(is_discounted, F.col("count")).otherwise(0)).alias(
                "discounted_lines"
            ),
            F.sum(F.when(is_discounted, discount).otherwise(0))
            .cast("decimal(30,6)")
            .alias("discount_amount"),
        )
        .withColumn(
            "discount_rate",
            safe_divide(
                "discount_amount", F.col("net_amount") + F.col("discount_amount")
            ),
        )
    )


def implied_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each restaurant's discounts relative to each dish's daily modal price."""
    return discounts(_read_lines(spark, source_dir))


def year_over_year_bridge(lines: DataFrame) -> DataFrame:
    """Compare each dish's monthly sales year over year, for months with sales in both years.

    The volume effect is the change in quantity at the prior year's price; the price effect is the remainder.
    For a new or dropped dish, the entire change is attributed to volume.
    """
    priced_lines = get_priced_lines(lines).withColumn(
        "month", F.trunc("accounting_date", "month")
    )
    monthly_sales = materialize(_aggregate_sales(priced_lines, "month", "dish_id"))
    current_and_prior = monthly_sales.withColumn(
        "is_prior", F.explode(F.lit([False, True]))
    ).withColumn("month", F.expr("if(is_prior, add_months(month, 12), month)"))
    month_coverage = current_and_prior.groupBy("month").agg(
        F.expr("min(is_prior) <> max(is_prior) AS has_both")
    )
    is_prior = F.col("is_prior")
    change = F.col("amount") - F.col("prior_amount")
    volume_effect = pro_rata(
        "prior_amount", F.col("qty") - F.col("prior_qty"), "prior_qty"
    )
    return (
        current_and_prior.groupBy("month", "dish_id")
        .agg(
            *(sum_where(~is_prior, name).alias(name) for name in ("qty", "amount")),
            *(
                sum_where(is_prior, name).alias(f"prior_{name}")
                for name in ("qty", "amount")
            ),
        )
        # Safe to broadcast: at most one row per calendar month.
        .join(F.broadcast(month_coverage.filter("has_both")), "month", "left_semi")
        .select(
            year_month("month").alias("accounting_month"),
            "dish_id",
            F.expr(
                "CASE WHEN prior_qty = 0 THEN 'new' WHEN qty = 0 THEN 'dropped' ELSE 'kept' END AS status"
            ),
            "qty",
            "amount",
            "prior_qty",
            "prior_amount",
        )
        .withColumn(
            "volume_effect",
            F.when(F.col("status") == "kept", volume_effect)
            .otherwise(change)
            .cast(TOTAL_TYPE),
        )
        .withColumn("price_effect", (change - F.col("volume_effect")).cast(TOTAL_TYPE))
    )


def price_volume_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each dish's year-over-year sales change into volume and price effects, flagging new and dropped dishes."""
    return year_over_year_bridge(_read_lines(spark, source_dir))
