"""Restaurant sales and dish demand forecasts, returned with a previous-week baseline and actuals.

Both use the same model, fitted to all series at once by aggregation. Historical weeks are rescaled to the chain's
current level, which removes seasonality and trend, and are weighted with exponential decay. The forecast blends their
weighted mean and median: the mean alone is sensitive to outliers such as banquets, while the median alone underforecasts
because sales are skewed. Hyperparameters were tuned on backtests that end before ``DEFAULT_START``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero, safe_divide, total, sum_where
from tillhouse.model.inputs import read_fact_lines, read_fact_sums
from tillhouse.storage.scratch import materialize

DEFAULT_START = date(2026, 2, 1)
# The chain-wide sales level is estimated over spans of this many weeks.
LEVEL_WEEKS = 4
MEAN_SHARE = 0.75
# Decay half-lives, in weeks. Dish demand uses a shorter one because menus change faster than restaurants do.
SALES_HALF_LIFE = 26
DEMAND_HALF_LIFE = 4


def _aggregate_weekly(
    lines: DataFrame, series_col: str, value_col: str, start: date, slot: Column
) -> DataFrame:
    """Sum values by series, ``week`` and intra-week ``slot``. Week 0 begins at ``start``; earlier weeks are negative."""
    week = F.floor(F.datediff("accounting_date", F.lit(start)) / 7).cast("int")
    return materialize(
        lines.groupBy(series_col, week.alias("week"), slot.alias("slot")).agg(
            total(value_col).alias("value")
        )
    )


def _level_factors(history: DataFrame, series_col: str) -> DataFrame:
    """Return the ``factor`` that rescales each ``span``'s sales per series-week to the latest span with sales.

    A series is counted from its first week onward. The unpartitioned window stays small, with one row per span.
    """
    series_starts = history.groupBy(series_col).agg(
        F.min("span").alias("span"), F.min("week").alias("week")
    )
    spans = (
        series_starts.selectExpr(
            "span", "1 AS opened", f"pmod(week, {LEVEL_WEEKS}) AS weeks_missed"
        )
        .unionByName(history.select("span", "value"), allowMissingColumns=True)
        .groupBy("span")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("opened", "weeks_missed", "value")
            )
        )
    )
    series_weeks = F.sum("opened").over(Window.orderBy("span")) * LEVEL_WEEKS - F.col(
        "weeks_missed"
    )
    levels = spans.withColumn("level", safe_divide("value", series_weeks)).filter(
        "level > 0"
    )
    current_level = F.first("level").over(Window.orderBy(F.desc("span")))
    return levels.select("span", (current_level / F.col("level")).alias("factor"))


def _forecast(
    observed: DataFrame,
    series_col: str,
    num_slots: int,
    half_life_weeks: int,
    weeks_ahead: int,
) -> DataFrame:
    """Return ``forecast``, ``baseline`` and ``actual`` per future week and slot for each series with history.

    Weeks without sales are not zero-filled individually: one zero-valued row per slot carries their combined weight.
    """
    history = observed.filter("week < 0").withColumn(
        "span", F.floor(F.col("week") / LEVEL_WEEKS)
    )
    decay = 0.5 ** (1 / half_life_weeks)
    weighted_sales = history.join(
        _level_factors(history, series_col), "span", "left"
    ).withColumns(
        {
            "adjusted": F.expr("value * coalesce(factor, 1D)"),
            "weight": F.pow(F.lit(decay), -F.col("week") - 1),
        }
    )
    zero_rows = (
        history.groupBy(series_col)
        .agg(
            ((1 - F.pow(F.lit(decay), -F.min("week"))) / (1 - decay)).alias(
                "all_weight"
            )
        )
        .select(
            "*",
            F.explode(F.lit(list(range(num_slots)))).alias("slot"),
            F.lit(0.0).alias("adjusted"),
        )
    )
    # A fixed summation order keeps the floating-point result deterministic.
    cumulative_window = Window.partitionBy(series_col, "slot").orderBy(
        "adjusted", "week"
    )
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_weight = F.col("all_weight") - F.coalesce(
        F.sum("weight").over(full_window), F.lit(0.0)
    )
    blend_sql = f"{MEAN_SHARE}D * max(mean) + {1 - MEAN_SHARE}D * min(adjusted) FILTER (WHERE share_so_far >= 0.5)"
    return (
        weighted_sales.unionByName(zero_rows, allowMissingColumns=True)
        .withColumn(
            "share",
            F.coalesce("weight", remaining_weight)
            / F.max("all_weight").over(full_window),
        )
        .withColumn("mean", F.sum(F.expr("share * adjusted")).over(full_window))
        .withColumn("share_so_far", F.sum("share").over(cumulative_window))
        .groupBy(series_col, "slot")
        .agg(
            F.expr(f"greatest({blend_sql}, 0D) AS forecast"),
            sum_where(F.col("week") == -1, "value").alias("baseline"),
            F.max("week").alias("last_week"),
        )
        .withColumn("week", F.explode(F.lit(list(range(weeks_ahead)))))
        .join(observed, [series_col, "week", "slot"], "left")
        .withColumn("actual", coalesce_zero("value"))
    )


def build_sales_forecast(
    lines: DataFrame,
    start: date,
    days: int = 28,
    half_life_weeks: int = SALES_HALF_LIFE,
) -> DataFrame:
    """Forecast each restaurant's sales for ``days`` days from ``start``, fitting per weekday on earlier lines only."""
    day_of_week = F.pmod(F.datediff("accounting_date", F.lit(start)), F.lit(7))
    observed = _aggregate_weekly(lines, "restaurant", "net_amount", start, day_of_week)
    day_offset = F.expr("week * 7 + slot")
    return (
        _forecast(
            observed, "restaurant", 7, half_life_weeks, weeks_ahead=(days + 6) // 7
        )
        .filter(day_offset < days)
        .select(
            "restaurant",
            F.date_add(F.lit(start), day_offset).alias("accounting_date"),
            *(
                F.col(name).alias(f"{name}_amount")
                for name in ("forecast", "baseline", "actual")
            ),
        )
    )


def forecast_restaurant_sales(
    spark: SparkSession,
    source_dir: str,
    start: date = DEFAULT_START,
    half_life_weeks: int = SALES_HALF_LIFE,
) -> DataFrame:
    """Forecast four weeks of daily sales per restaurant as a draft plan, alongside actuals."""
    return build_sales_forecast(
        read_fact_sums(spark, source_dir, "restaurant"),
        start,
        half_life_weeks=half_life_weeks,
    )


def build_demand_forecast(
    lines: DataFrame,
    start: date,
    weeks: int = 4,
    half_life_weeks: int = DEMAND_HALF_LIFE,
) -> DataFrame:
    """Forecast weekly demand for each dish sold in the four weeks before ``start``, fitting on earlier lines only."""
    sold_lines = lines.filter("dish_id IS NOT NULL AND dish_qty > 0")
    observed = _aggregate_weekly(
        sold_lines, "dish_id", "dish_qty", start, slot=F.lit(0)
    )
    return (
        _forecast(observed, "dish_id", 1, half_life_weeks, weeks)
        .filter("last_week >= -4")
        .select(
            "dish_id",
            F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
            *(
                F.col(name).alias(f"{name}_qty")
                for name in ("forecast", "baseline", "actual")
            ),
        )
    )


def forecast_dish_demand(
    spark: SparkSession,
    source_dir: str,
    start: date = DEFAULT_START,
    half_life_weeks: int = DEMAND_HALF_LIFE,
) -> DataFrame:
    """Forecast each dish's weekly quantity four weeks ahead for purchasing, alongside actuals."""
    lines = read_fact_lines(spark, source_dir, "dish_id", "dish_qty")
    return build_demand_forecast(lines, start, half_life_weeks=half_life_weeks)
