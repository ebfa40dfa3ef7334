"""Model daily receipt counts as a product of restaurant, weekday and month factors.

Matching the marginal totals by restaurant, weekday and month is equivalent to fitting a Poisson regression.
Given the calendar factors, each restaurant factor has a closed-form solution, so only the calendar factors are
estimated, by iterative proportional fitting. Each iteration collects just one total per weekday and month.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.model.inputs import read_fact_sums
from tillhouse.storage.scratch import materialize

_WEEKDAYS = 7
_TOLERANCE = 1e-12
_MAX_STEP = 3.0
_MAX_ITERATIONS = 2000
_HISTORY_SIZE = 30


def _expected_totals(
    restaurants: DataFrame, periods: np.ndarray, effects: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log-likelihood and the expected receipt count per period, given the log factors ``effects``."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(periods) + 1)
        for batch in batches:
            restaurant_idx = batch["cells"].value_parent_indices().to_numpy()
            weekday, month, days, receipts = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            period_idx = np.searchsorted(periods, [weekday, month])
            weight = days * np.exp(effects[period_idx].sum(axis=0))
            share = weight / np.bincount(restaurant_idx, weight)[restaurant_idx]
            expected = share * np.bincount(restaurant_idx, receipts)[restaurant_idx]
            sums += np.bincount(period_idx.ravel(), np.tile(expected, 2), len(sums))
            sums[-1] += receipts @ np.log(share)
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    totals = (
        restaurants.mapInArrow(compute_partial_sums, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    sums = np.bincount(
        *(column.to_numpy() for column in totals.columns), len(periods) + 1
    )
    return sums[-1], sums[:-1]


def _fit_calendar_effects(
    restaurants: DataFrame, periods: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Fit the log factors by scaling each factor by its observed-to-expected receipt ratio until convergence.

    Weekdays and months are updated together, so each takes a half step, which always improves the fit. Anderson
    acceleration greatly reduces the iteration count; an accelerated step that lowers the likelihood is rolled back.
    """
    effects = np.zeros(len(periods))
    best_log_likelihood = -np.inf
    iterates = deque(maxlen=_HISTORY_SIZE)
    residuals = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        log_likelihood, expected = _expected_totals(restaurants, periods, effects)
        if len(iterates) > 1 and log_likelihood < best_log_likelihood - 1e-12 * (
            1 + abs(best_log_likelihood)
        ):
            effects = iterates[-1]
            iterates.clear()
            residuals.clear()
            continue
        best_log_likelihood = log_likelihood
        residual = np.log(observed / expected)
        if np.abs(residual).max() < _TOLERANCE:
            return effects
        iterates.append(effects + residual / 2)
        residuals.append(residual * np.sqrt(observed))
        step = np.linalg.lstsq(np.diff(residuals, axis=0).T, residuals[-1], rcond=None)[
            0
        ] @ np.diff(iterates, axis=0)
        effects = iterates[-1] - step / max(1.0, np.abs(step).max() / _MAX_STEP)
    raise ArithmeticError(
        f"The seasonal factors did not converge in {_MAX_ITERATIONS} passes."
    )


def _estimate_calendar_effects(with_periods: DataFrame) -> DataFrame:
    """Estimate the log factor ``effect`` per weekday and month ``period``. The calendar has at most 120,000 periods."""
    periods = with_periods.selectExpr(
        "explode(array(weekday, month)) AS period", "receipt_count"
    )
    totals = periods.groupBy("period").sum("receipt_count").toArrow().sort_by("period")
    effects = np.zeros(0)
    if totals.num_rows:
        # The collected lists stay small: a restaurant has at most seven cells per calendar month.
        restaurants = (
            with_periods.groupBy("restaurant", "weekday", "month")
            .agg(F.count("*").alias("days"), F.sum("receipt_count").alias("receipts"))
            .groupBy("restaurant")
            .agg(
                F.collect_list(F.struct("weekday", "month", "days", "receipts")).alias(
                    "cells"
                )
            )
        )
        effects = _fit_calendar_effects(
            materialize(restaurants), *(column.to_numpy() for column in totals.columns)
        )
    return with_periods.sparkSession.createDataFrame(
        pa.table({"period": totals["period"], "effect": effects})
    )


def adjust_for_seasonality(lines: DataFrame) -> DataFrame:
    """Return the actual and seasonally expected receipt counts, and their ratio, per restaurant and day."""
    daily_counts = materialize(
        lines.groupBy("restaurant", "accounting_date").agg(
            F.count_distinct("receipt_id").alias("receipt_count")
        )
    )
    month = F.expr(f"{_WEEKDAYS} + 12 * year(accounting_date) + month(accounting_date)")
    with_periods = daily_counts.withColumns(
        {"weekday": F.weekday("accounting_date"), "month": month}
    )
    effects = _estimate_calendar_effects(with_periods)
    for period in ("weekday", "month"):
        with_periods = with_periods.join(
            F.broadcast(effects.toDF(period, f"{period}_effect")), period
        )
    weight = F.expr("exp(weekday_effect + month_effect)")
    restaurant_window = Window.partitionBy("restaurant")
    expected = (
        weight
        * F.sum("receipt_count").over(restaurant_window)
        / F.sum(weight).over(restaurant_window)
    )
    return with_periods.select(
        *daily_counts.columns, expected.alias("expected_receipts")
    ).withColumn("adjusted_index", F.expr("receipt_count / expected_receipts"))


def seasonally_adjusted_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adjust daily receipt counts for restaurant size, weekday and month effects so that days are comparable."""
    return adjust_for_seasonality(read_fact_sums(spark, source_dir, "restaurant"))
