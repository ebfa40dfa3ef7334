"""Point-in-time history of daily sales, accounting for late-arriving, corrected and withdrawn rows.

Instead of rebuilding the mart for each day, a row emits a positive delta on the day it arrives and a negative delta on
the day it is superseded. State is the running sum of these deltas. Each window partition has one row per day of change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.measures import TOTAL_TYPE
from tillhouse.model.lines import add_keys, cast_lines
from tillhouse.model.versions import VERSION_KEY
from tillhouse.operators.layout import allow_skew_split
from tillhouse.operators.rows import latest_per_key, union_all
from tillhouse.sources.tables import (
    SHEET_ROW_KEY,
    read_raw_sales,
    read_resent_sales,
    read_withdrawals,
)
from tillhouse.storage.scratch import materialize

_AMOUNTS = ("exact_amount", "exact_qty", "net_amount")
_IS_ZERO = "exact_amount = 0 AND exact_qty = 0"


def _sum_daily_deltas(
    deltas: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Sum the deltas per key and ``day``."""
    return deltas.groupBy(*keys, "day").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _deltas_to_states(
    daily_deltas: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Convert daily deltas to end-of-day values with a running sum per key."""
    running_window = Window.partitionBy(*keys).orderBy("day")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )


def _states_to_deltas(
    states: DataFrame, keys: Sequence[str], **expressions: str
) -> DataFrame:
    """Compute the delta of each SQL expression between a key's consecutive states, starting from 0."""
    window = Window.partitionBy(*keys).orderBy("day")
    deltas = (
        (F.expr(sql) - F.lag(F.expr(sql), 1, 0).over(window)).alias(name)
        for name, sql in expressions.items()
    )
    return states.select(*keys, "day", *deltas)


def _version_deltas(
    raw: DataFrame, resent: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Compute daily deltas of the line count (``lines``) and amounts of each receipt version."""
    # On equal timestamps, a resent row takes precedence over the raw row, and a withdrawal over both.
    events = union_all(
        df.withColumn("rank", F.lit(priority))
        for priority, df in enumerate((raw, resent, withdrawals))
    )
    dated_events = events.withColumn("day", utc_date("loaded_at"))
    latest_events = latest_per_key(
        dated_events, [*SHEET_ROW_KEY, "day"], ["loaded_at", "rank"]
    )
    intervals = latest_events.withColumn(
        "until", F.lead("day").over(Window.partitionBy(*SHEET_ROW_KEY).orderBy("day"))
    )
    deltas = (
        add_keys(cast_lines(intervals.filter("rank < 2")))
        .selectExpr(
            *VERSION_KEY, *_AMOUNTS, "stack(2, day, 1, until, -1) AS (day, lines)"
        )
        .filter("day IS NOT NULL")
        .withColumns(
            {name: F.expr(f"if(lines > 0, {name}, -{name})") for name in _AMOUNTS}
        )
    )
    return _sum_daily_deltas(deltas, VERSION_KEY, "lines", *_AMOUNTS)


def _exclusion_deltas(versions: DataFrame) -> DataFrame:
    """For each version that is ever zero, return the days its receipt starts (1) or stops (-1) ``excluding`` zero versions."""
    deltas = _states_to_deltas(
        versions,
        VERSION_KEY,
        dates="int(lines > 0 AND accounting_date IS NOT NULL)",
        paid="int(exact_amount <> 0)",
    )
    receipts = _deltas_to_states(
        _sum_daily_deltas(deltas, ["receipt_nk"], "dates", "paid"),
        ["receipt_nk"],
        "dates",
        "paid",
    )
    transitions = _states_to_deltas(
        receipts, ["receipt_nk"], excluding="int(dates > 1 AND paid > 0)"
    ).filter("excluding <> 0")
    zero_version_keys = (
        versions.filter(f"lines > 0 AND {_IS_ZERO}").select(*VERSION_KEY).distinct()
    )
    return zero_version_keys.join(allow_skew_split(transitions), "receipt_nk")


def sales_history(
    raw: DataFrame, resent: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Return one row per accounting date and UTC day on which its amount or receipt count changed.

    A date that loses all its fact lines gets a row with null totals. Zero-version exclusion is evaluated as of each day.
    """
    measures = ("lines", *_AMOUNTS)
    deltas = materialize(_version_deltas(raw, resent, withdrawals))
    all_deltas = union_all(
        [deltas, _exclusion_deltas(_deltas_to_states(deltas, VERSION_KEY, *measures))]
    )
    versions = _deltas_to_states(
        _sum_daily_deltas(all_deltas, VERSION_KEY, *measures, "excluding"),
        VERSION_KEY,
        *measures,
        "excluding",
    )
    is_included = f"lines > 0 AND NOT (excluding <=> 1 AND {_IS_ZERO})"
    dated_versions = versions.filter("accounting_date IS NOT NULL")
    amount_expr = f"CAST(if({is_included}, net_amount, 0) AS {TOTAL_TYPE})"
    fact_deltas = _states_to_deltas(
        dated_versions, VERSION_KEY, amount=amount_expr, receipts=f"int({is_included})"
    )
    revisions = _sum_daily_deltas(
        fact_deltas, ["accounting_date"], "amount", "receipts"
    ).filter("amount <> 0 OR receipts <> 0")
    over_clause = "OVER (PARTITION BY accounting_date ORDER BY day)"
    totals = _deltas_to_states(
        revisions.withColumn("change", F.col("amount")),
        ["accounting_date"],
        "amount",
        "receipts",
    )
    return totals.selectExpr(
        "accounting_date",
        "day AS known_from",
        f"lead(day) {over_clause} AS known_until",
        f"row_number() {over_clause} AS revision",
        f"CAST(if(receipts > 0, amount, NULL) AS {TOTAL_TYPE}) AS fact_amount",
        "nullif(receipts, 0) AS receipt_count",
        f"CAST(change AS {TOTAL_TYPE}) AS amount_change",
    )


def daily_sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every revision of each date's sales with its validity interval, so past reports can be reproduced."""
    readers = (read_raw_sales, read_resent_sales, read_withdrawals)
    return sales_history(*(read(spark, source_dir) for read in readers))
