"""Predict how long a receipt stays open, using only features available before it closes.

Effects on duration are multiplicative, so the model is log-linear. As a result it predicts the typical
duration rather than the mean, which receipts left open overnight would inflate.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import minutes_open
from tillhouse.model.inputs import read_receipts
from tillhouse.operators.ordered import exact_percentiles
from tillhouse.storage.scratch import materialize

_FEATURES = ["type_effect", "hour_effect", "log_guests", "log_lines", "log_qty"]
# Smoothing prior: each hour effect is shrunk towards zero by a pseudo-count of this many zero-effect receipts.
_HOUR_PRIOR_RECEIPTS = 10


def _estimate_effects(train_df: DataFrame, global_mean: float) -> DataFrame:
    """Estimate mean log-duration offsets: each order type's from ``global_mean``, and each hour's from its type."""
    type_window = Window.partitionBy("order_type")
    type_mean = F.sum("log_sum").over(type_window) / F.sum("count").over(type_window)
    hour_effect = (F.col("log_sum") - F.col("count") * type_mean) / (
        F.col("count") + _HOUR_PRIOR_RECEIPTS
    )
    return (
        train_df.groupBy("order_type", "opening_hour")
        .agg(F.count("*").alias("count"), F.sum("log_minutes").alias("log_sum"))
        .withColumns(
            {
                "type_effect": F.round(type_mean - global_mean, 6),
                "hour_effect": F.round(hour_effect, 6),
            }
        )
    )


def _with_effects(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Join the order type and hour effects, defaulting to zero for null or unseen values."""
    return (
        df.join(
            effects.select("order_type", "type_effect").distinct(), "order_type", "left"
        )
        .join(
            effects.select("order_type", "opening_hour", "hour_effect"),
            ["order_type", "opening_hour"],
            "left",
        )
        .fillna(0.0, ["type_effect", "hour_effect"])
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit a linear regression and return the predicted log duration as a column expression.

    Coefficients are rounded to six decimal places so that summation order does not affect the result.
    """
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    model = LinearRegression(
        labelCol="log_minutes", regParam=1e-3, solver="normal"
    ).fit(vectors)
    terms = (
        F.col(name) * round(float(weight), 6)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, F.lit(round(model.intercept, 6)))


def predict_durations(receipts: DataFrame, start: date) -> DataFrame:
    """Return actual, median and predicted minutes for closed receipts from ``start`` on, training on earlier ones."""
    features_df = materialize(
        receipts.filter("closed_at >= opened_at")
        .withColumns(
            {
                "actual_minutes": minutes_open(),
                "is_training": F.col("accounting_date") < start,
            }
        )
        .selectExpr(
            "receipt_id",
            "is_training",
            "actual_minutes",
            "log1p(actual_minutes) AS log_minutes",
            "upper(order_type_name) AS order_type",
            "hour(opened_at) AS opening_hour",
            "log1p(greatest(guest_qty, 0)) AS log_guests",
            "log1p(line_count) AS log_lines",
            "log1p(greatest(total_dish_qty, 0)) AS log_qty",
        )
    )
    train_df = features_df.filter("is_training")
    test_df = features_df.filter("NOT is_training")
    summary = exact_percentiles(
        train_df.groupBy("actual_minutes", "log_minutes").count(),
        [],
        "actual_minutes",
        {"median": 0.5},
        F.expr("sum(log_minutes * count) / sum(count) AS log_mean"),
        F.max("log_minutes").alias("log_max"),
    ).first()
    baseline = predicted = F.lit(None).cast("double")
    if summary:
        effects = materialize(_estimate_effects(train_df, summary.log_mean))
        test_df = _with_effects(test_df, effects)
        baseline = F.lit(summary.median)
        log_prediction = _fit(_with_effects(train_df, effects))
        predicted = F.expm1(
            F.least(F.greatest(log_prediction, F.lit(0.0)), F.lit(summary.log_max))
        )
    return test_df.select(
        "receipt_id",
        "actual_minutes",
        baseline.alias("baseline_minutes"),
        predicted.alias("predicted_minutes"),
    )


def predict_service_time(
    spark: SparkSession, source_dir: str, start: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict how long each receipt stays open from its order type, opening time, guests and dishes."""
    columns = (
        "opened_at",
        "closed_at",
        "order_type_id",
        "order_type_name",
        "guest_qty",
        "dish_qty",
    )
    return predict_durations(read_receipts(spark, source_dir, *columns), start)
