"""Aggregate and flag receipt versions. A version is the set of lines for one receipt on one accounting date.

Point-of-sale systems sometimes post a receipt on a second date with lines that sum to zero. These technical zero
versions are not sales and are excluded from the fact tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import pack_key, unpack_key
from tillhouse.model.blocks import task_count
from tillhouse.operators.layout import allow_skew_split
from tillhouse.operators.rows import conform_to_schema

VERSION_KEY = ("receipt_nk", "accounting_date")
VERSION_COLUMNS = (*VERSION_KEY, "exact_amount", "exact_qty")
VERSION_FLAGS = ("accounting_dates_count", "exclude_from_marts")
FACT_CONDITION = "accounting_date IS NOT NULL AND NOT exclude_from_marts"

# Aggregate expression for each measure. Every result can be re-aggregated: lines into partial aggregates,
# partial aggregates into versions, and versions into receipts.
_MEASURE_AGGREGATES = {
    "accounting_date": "max(accounting_date)",
    "opened_at": "min(opened_at)",
    "closed_at": "max(closed_at)",
    "order_type_id": "min(order_type_id)",
    "order_type_name": "coalesce(min_by(order_type_name, order_type_id), '')",
    "restaurant": "min(restaurant)",
    "guest_qty": "max(guest_qty)",
    "dish_qty": "sum(dish_qty)",
    "net_amount": "sum(net_amount)",
    "exact_amount": "sum(exact_amount)",
    "exact_qty": "sum(exact_qty)",
}


def roll_up(df: DataFrame, *keys: str, further: Sequence[Column] = ()) -> DataFrame:
    """Aggregate lines or earlier roll-ups by key into their measures, ``line_count`` and any ``further`` aggregates."""
    non_key_columns = set(df.columns) - set(keys)
    measures = [
        F.expr(f"{sql} AS {name}")
        for name, sql in _MEASURE_AGGREGATES.items()
        if name in non_key_columns
    ]
    line_count = (
        F.sum("line_count") if "line_count" in non_key_columns else F.count("*")
    )
    return df.groupBy(*keys).agg(*measures, line_count.alias("line_count"), *further)


def flag_versions(lines: DataFrame, *further: Column) -> DataFrame:
    """Aggregate ``lines`` into one row per version with ``roll_up`` and flag technical zero versions.

    Lines are aggregated before the window, so even the standing receipt (a hot key) contributes only one row per date.
    """
    return _add_flags(roll_up(lines, *VERSION_KEY, further=further))


def flag_blocked_versions(lines: DataFrame, source: DataFrame) -> DataFrame:
    """Like ``flag_versions``, for block-partitioned lines, keeping task size constant as ``source`` grows.

    With the session's fixed shuffle partition count, each task's sort would grow with the input. Lines are aggregated
    per block, then per version, so the standing receipt (a hot key) is still distributed by date. The result is
    partitioned by receipt.
    """
    num_partitions = task_count(lines.sparkSession, source.count())
    partial_sums = roll_up(lines, "block", *VERSION_KEY).drop("block")
    versions = conform_to_schema(
        roll_up(partial_sums.repartition(num_partitions, *VERSION_KEY), *VERSION_KEY),
        dict(partial_sums.dtypes),
    )
    return _add_flags(versions.repartition(num_partitions, "receipt_nk"))


def _add_flags(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        "*",
        "CAST(count(accounting_date) OVER (PARTITION BY receipt_nk) AS int) AS accounting_dates_count",
        "bool_or(exact_amount <> 0) OVER (PARTITION BY receipt_nk) AS has_nonzero_version",
    ).withColumn(
        "exclude_from_marts",
        F.expr(
            "accounting_dates_count > 1 AND has_nonzero_version AND exact_amount = 0 AND exact_qty = 0"
        ),
    )


def flag_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Add ``is_multi_date`` and ``exclude_from_marts`` to partial aggregates, which may have a few rows per version."""
    version_window = "OVER (PARTITION BY receipt_nk ORDER BY accounting_date RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    receipt_window = "OVER (PARTITION BY receipt_nk)"
    is_zero = "version_amount = 0 AND version_qty = 0"
    return (
        partial_sums.selectExpr(
            "*",
            f"sum(exact_amount) {version_window} AS version_amount",
            f"sum(exact_qty) {version_window} AS version_qty",
        )
        .selectExpr(
            "*",
            f"(min(accounting_date) {receipt_window} < max(accounting_date) {receipt_window}) IS TRUE AS is_multi_date",
            f"bool_or(version_amount <> 0) {receipt_window} AS has_nonzero_version",
        )
        .withColumn(
            "exclude_from_marts",
            F.expr(f"is_multi_date AND has_nonzero_version AND {is_zero}"),
        )
    )


def join_version_flags(
    lines: DataFrame, version_lines: DataFrame, condition: str
) -> DataFrame:
    """Left join ``VERSION_FLAGS`` for the versions in ``version_lines`` that meet ``condition``; other lines get nulls.

    Both inputs are partitioned by ``block``, so ``lines`` is not shuffled. Each block is joined to a small map of its
    flagged versions, so even a heavily skewed version stays distributed across blocks. The hash only routes versions
    to blocks; lines look up their flags by the full version key.
    """
    version_key = F.expr(
        "concat_ws('|', receipt_nk, CAST(unix_date(accounting_date) AS string))"
    )
    block_versions = version_lines.select("block", *VERSION_KEY).distinct()
    flagged_versions = (
        flag_versions(
            version_lines.select(*VERSION_COLUMNS).withColumn(
                "receipt_nk", pack_key("receipt_nk")
            )
        )
        .filter(condition)
        .withColumn("receipt_nk", unpack_key("rnk_", "receipt_nk"))
        .select(version_key.alias("version"), *VERSION_FLAGS)
    )
    flags_by_block = (
        block_versions.select("block", F.xxhash64(version_key).alias("digest"))
        .join(
            flagged_versions.withColumn("digest", F.xxhash64("version")).hint(
                "shuffle_hash"
            ),
            "digest",
        )
        .groupBy("block")
        .agg(
            F.map_from_entries(
                F.collect_set(F.struct("version", F.struct(*VERSION_FLAGS)))
            ).alias("_verdicts")
        )
    )
    flags = {
        name: F.try_element_at("_verdicts", version_key)[name] for name in VERSION_FLAGS
    }
    joined = lines.join(
        allow_skew_split(flags_by_block).hint("shuffle_hash"), "block", "left"
    )
    return joined.withColumns(flags).drop("_verdicts")


def get_fact_versions(lines: DataFrame) -> DataFrame:
    """Return the versions that belong in the fact tables, excluding undated and technical zero versions."""
    return flag_versions(lines).filter(FACT_CONDITION)
