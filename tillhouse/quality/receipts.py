"""Data quality checks for receipts: numbering, conflicting header values and negative lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import MICROS_PER_SECOND, micros_between
from tillhouse.functions.keys import receipt_line_id
from tillhouse.functions.measures import total
from tillhouse.model.inputs import read_fact_lines, read_typed_lines
from tillhouse.operators.layout import allow_skew_split, prevent_filter_pushdown
from tillhouse.operators.ordered import (
    consecutive_value_pairs,
    row_block,
    running_totals,
)
from tillhouse.operators.sieve import semi_join, split_by_candidate_keys
from tillhouse.storage.scratch import materialize

# Counter sales are booked on this receipt number, which is never closed and is outside the sequence.
STANDING_RECEIPT_NUMBER = 900

# Line columns that the receipt fact aggregates to a single value, keyed by the alias of their distinct count.
_HEADER_VALUES = {
    "date_count": "accounting_date",
    "closed_at_count": "closed_at",
    "order_type_count": "order_type_id",
    "guest_qty_count": "guest_qty",
}


def find_numbering_gaps(
    lines: DataFrame, standing_number: int = STANDING_RECEIPT_NUMBER
) -> DataFrame:
    """Return the gaps between each sheet's receipt numbers as ranges, without enumerating the missing numbers."""
    numbered = lines.filter(
        (F.col("receipt_number") > 0) & (F.col("receipt_number") != standing_number)
    )
    return (
        consecutive_value_pairs(numbered, ["source_sheet"], "receipt_number")
        .selectExpr("source_sheet", "lower + 1 AS gap_start", "upper - 1 AS gap_end")
        .withColumn("missing_count", F.expr("gap_end - gap_start + 1"))
        .filter("missing_count > 0")
    )


def receipt_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report gaps in each sheet's receipt numbering, which indicate lost or deleted receipts."""
    return find_numbering_gaps(read_typed_lines(spark, source_dir))


def find_reused_numbers(lines: DataFrame) -> DataFrame:
    """Find numbers shared by multiple receipts, with the minimum interval between their opening times."""
    natural_keys = lines.select("source_year", "receipt_number", "opened_at").filter(
        "receipt_number IS NOT NULL"
    )
    receipts = prevent_filter_pushdown(natural_keys.distinct())
    number_stats = receipts.groupBy("receipt_number").agg(
        F.count("*").alias("receipt_count"),
        F.min("opened_at").alias("first_opened_at"),
        F.max("opened_at").alias("last_opened_at"),
        (F.count("opened_at") > F.count_distinct("opened_at")).alias("has_equal_times"),
    )
    opening_times = receipts.filter("opened_at IS NOT NULL").withColumn(
        "instant", micros_between("TIMESTAMP_NTZ '1970-01-01'", "opened_at")
    )
    gaps = (
        consecutive_value_pairs(opening_times, ["receipt_number"], "instant")
        .groupBy("receipt_number")
        .agg(F.expr(f"min(upper - lower) DIV {MICROS_PER_SECOND} AS min_gap_seconds"))
    )
    return (
        number_stats.filter("receipt_count > 1")
        .join(gaps, "receipt_number", "left")
        .withColumn(
            "min_gap_seconds", F.expr("if(has_equal_times, 0, min_gap_seconds)")
        )
        .drop("has_equal_times")
    )


def receipt_number_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report reused receipt numbers and the minimum interval between uses."""
    return find_reused_numbers(read_typed_lines(spark, source_dir))


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Find receipts whose fact lines have more than one date, closing time, order type or guest count."""
    # Multiple distinct counts expand their input rows, so compute them only for the few conflicting receipts.
    has_conflict = F.greatest(
        *(F.min(column) != F.max(column) for column in _HEADER_VALUES.values())
    )
    conflicting_ids = (
        lines.groupBy("receipt_id")
        .agg(has_conflict.alias("disagrees"))
        .filter("disagrees")
    )
    candidates, _ = split_by_candidate_keys(lines, conflicting_ids, ["receipt_id"])
    variants = candidates.groupBy("receipt_id", *_HEADER_VALUES.values()).agg(
        F.count("*").alias("lines"), total("net_amount").alias("amount")
    )
    return (
        variants.groupBy("receipt_id")
        .agg(
            *(
                F.count_distinct(column).alias(name)
                for name, column in _HEADER_VALUES.items()
            ),
            F.sum("lines").alias("line_count"),
            total("amount").alias("net_amount"),
        )
        .filter(F.greatest(*_HEADER_VALUES) > 1)
    )


def receipt_header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report receipts whose lines conflict on columns that the receipt fact aggregates to a single value."""
    return find_header_conflicts(
        read_fact_lines(spark, source_dir, *_HEADER_VALUES.values(), "net_amount")
    )


def match_negative_lines(lines: DataFrame) -> DataFrame:
    """Match each negative fact line to the sale it reverses, if any.

    Among lines with the same match keys, the k-th negative line is paired with the k-th positive line.
    Joining on that sequence number avoids a many-to-many join within each group.
    """
    match_keys = [
        "receipt_id",
        "source_sheet",
        "accounting_date",
        "dish_name",
        "sold_amount",
        "sold_qty",
    ]
    nonzero_lines = lines.filter("net_amount <> 0").withColumns(
        {
            "is_negative": F.expr("net_amount < 0"),
            "sold_amount": F.abs("net_amount"),
            "sold_qty": F.expr("if(net_amount < 0, -dish_qty, dish_qty)"),
        }
    )
    negative_line_keys = allow_skew_split(
        nonzero_lines.filter("is_negative").select(match_keys).distinct()
    )
    candidates = materialize(semi_join(nonzero_lines, negative_line_keys, match_keys))
    numbered = running_totals(
        candidates,
        [*match_keys, "is_negative"],
        row_block("source_row_number"),
        ["source_row_number"],
        {"turn": F.lit(1)},
    ).withColumn("receipt_line_id", receipt_line_id())
    sales = numbered.filter("NOT is_negative").selectExpr(
        *match_keys, "running_turn", "receipt_line_id AS reversed_line_id"
    )
    return (
        numbered.filter("is_negative")
        .join(sales, [*match_keys, "running_turn"], "left")
        .selectExpr(
            "receipt_line_id",
            "receipt_id",
            "accounting_date",
            "net_amount",
            "reversed_line_id",
            """CASE WHEN reversed_line_id IS NOT NULL THEN 'reversal'
                    WHEN dish_qty = 0 THEN 'adjustment' ELSE 'unmatched' END AS kind""",
        )
    )


def match_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair each negative line with the sale it reverses, or classify it as an adjustment or unmatched."""
    lines = read_fact_lines(
        spark, source_dir, "receipt_number", "dish_name", "dish_qty", "net_amount"
    )
    return match_negative_lines(lines)
