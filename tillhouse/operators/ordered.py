"""Order-dependent operations that scale to arbitrarily large groups.

A standard window sorts each group in a single task. These operators split the sort range into blocks, process
each block separately, and pass only one summary row per block to the group-wide window. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.layout import prevent_filter_pushdown
from tillhouse.operators.rows import union_all

_BLOCKS_PER_LOG_UNIT = 512
_ROW_BLOCK_BITS = 13
# Three levels of about 22 bits cover a 64-bit value, so no window in ``consecutive_value_pairs`` exceeds 2**22 rows.
_NEIGHBOUR_LEVEL_SHIFTS = (22, 44)


def magnitude_block(value_col: str) -> Column:
    """Return an order-preserving log-scale block ID for numbers of unknown range, with about 0.2% relative width."""
    return F.expr(
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BLOCKS_PER_LOG_UNIT})"
    )


def row_block(row_number_col: str) -> Column:
    """Return an order-preserving block ID that groups 8,192 consecutive row numbers."""
    return F.shiftright(row_number_col, _ROW_BLOCK_BITS)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column | str],
) -> DataFrame:
    """Add ``running_<name>`` (cumulative sum, including ties) and ``total_<name>`` (group total) for each measure.

    ``block_id`` must be non-decreasing when rows are sorted by ``order_by``, and measures must not be null.
    """
    blocked = df.withColumn("_block", block_id)
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .select(
            *keys,
            "_block",
            *(
                F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in measures
            ),
            *(F.sum(name).over(all_blocks).alias(f"total_{name}") for name in measures),
        )
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    running_sums = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(value).over(within_block)
        for name, value in measures.items()
    }
    # The window needs the same partitioning and sort, so a sort-merge join adds no cost.
    return (
        blocked.join(offsets.hint("merge"), [*keys, "_block"])
        .withColumns(running_sums)
        .drop("_block")
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], row_number_col: str, value_col: str
) -> DataFrame:
    """Fill nulls in ``value_col`` with the group's previous non-null value, ordered by ``row_number_col``."""
    blocked = df.withColumn("_block", row_block(row_number_col))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values = (
        blocked.groupBy(*keys, "_block")
        .agg(
            F.max_by(
                value_col, F.when(F.col(value_col).isNotNull(), F.col(row_number_col))
            ).alias("_last")
        )
        .select(
            *keys,
            "_block",
            F.last("_last", ignorenulls=True).over(preceding_blocks).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(row_number_col)
    return (
        blocked.join(fill_values, [*keys, "_block"], "left")
        .withColumn(
            value_col,
            F.coalesce(
                F.last(value_col, ignorenulls=True).over(within_block), "_carried"
            ),
        )
        .drop("_block", "_carried")
    )


def consecutive_value_pairs(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return (``lower``, ``upper``) pairs of consecutive distinct values of a non-null integer column, per group."""
    ranges = prevent_filter_pushdown(df.select(*keys, value_col).distinct()).selectExpr(
        *keys, f"{value_col} AS low", f"{value_col} AS high"
    )
    pairs = []
    for block_id in [
        *(F.shiftright("low", shift) for shift in _NEIGHBOUR_LEVEL_SHIFTS),
        F.lit(0),
    ]:
        lagged = ranges.withColumn("_block", block_id).withColumn(
            "lower",
            F.lag("high").over(Window.partitionBy(*keys, "_block").orderBy("low")),
        )
        pairs.append(
            lagged.filter("lower IS NOT NULL").selectExpr(
                *keys, "lower", "low AS upper"
            )
        )
        ranges = lagged.groupBy(*keys, "_block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all(pairs)


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, along with any extra ``aggregates`` of the histogram.

    ``histogram`` has one row per group and ``value_col`` value, with its frequency in ``count``. Unlike
    Spark's ``percentile``, this never holds all of a group's values in one buffer.
    """
    cumulative_counts = running_totals(
        histogram, keys, magnitude_block(value_col), [value_col], {"count": "count"}
    )

    def interpolate_percentile(quantile: float) -> Column:
        position = (F.col("total_count") - 1) * quantile
        lower, upper = (
            F.min(F.when(F.col("running_count") > index, F.col(value_col)))
            for index in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * (position - F.floor(position))

    percentiles = (
        interpolate_percentile(quantile).alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        cumulative_counts.groupBy(*keys, "total_count")
        .agg(*aggregates, *percentiles)
        .drop("total_count")
    )


def fill_calendar(daily_df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Fill gaps in each group's date range with rows of null measures. Expects one row per group and date."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    measures = [name for name in daily_df.columns if name not in (*keys, date_col)]
    return (
        daily_df.withColumn("_until", F.coalesce(F.date_sub(next_date, 1), date_col))
        .withColumn(
            "_offset", F.explode(F.expr(f"sequence(0, datediff(_until, {date_col}))"))
        )
        .selectExpr(
            *keys,
            f"date_add({date_col}, _offset) AS {date_col}",
            *(f"CASE WHEN _offset = 0 THEN {name} END AS {name}" for name in measures),
        )
    )
