"""The star schema: four dimensions, the line and receipt fact tables, and two data quality tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.keys import receipt_id, extract_restaurant
from tillhouse.model.lines import (
    add_dimension_ids,
    deduplicate_lines_in_blocks,
    classify_lines,
    deduplicate_lines,
)
from tillhouse.model.versions import (
    FACT_CONDITION,
    VERSION_COLUMNS,
    VERSION_FLAGS,
    VERSION_KEY,
    flag_blocked_versions,
    flag_partial_sums,
    join_version_flags,
    roll_up,
)
from tillhouse.operators.layout import prevent_filter_pushdown
from tillhouse.operators.rows import conform_to_schema
from tillhouse.storage.catalog import (
    DQ_MODIFIER_LINES,
    DQ_MULTI_DATE_LINES,
    FACT_RECEIPT,
    FACT_RECEIPT_LINE,
    NAME_COLUMNS,
    UNDATED_LINES,
)
from tillhouse.storage.warehouse import Table

RECEIPT_MEASURES = (
    "opened_at",
    "closed_at",
    "order_type_id",
    "guest_qty",
    "dish_qty",
    "net_amount",
)


def count_name_usage(lines: DataFrame) -> DataFrame:
    """Return the ``line_count`` for each combination of names in typed lines."""
    return lines.groupBy(*NAME_COLUMNS).agg(F.count("*").alias("line_count"))


def get_dimension_members(
    lines: DataFrame, name_columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return the distinct combinations of ``name_columns`` in typed lines, with their ids, for building dimensions.

    Names are deduplicated first, so each is classified and hashed once rather than once per line.
    """
    placeholder_columns = {
        name: F.lit("") for name in NAME_COLUMNS if name not in name_columns
    }
    return enrich_names(
        prevent_filter_pushdown(
            lines.withColumns(placeholder_columns).select(*NAME_COLUMNS).distinct()
        )
    )


def enrich_names(distinct_names: DataFrame) -> DataFrame:
    """Like ``get_dimension_members``, for name combinations that are already deduplicated."""
    return add_dimension_ids(classify_lines(distinct_names)).withColumn(
        "modifier_name", F.col("dish_name")
    )


def build_dimension(members: DataFrame, table: Table) -> DataFrame:
    """Build one dimension table from the output of ``get_dimension_members``."""
    return members.select(*table.columns).dropna(subset=table.key).distinct()


def _add_context(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "receipt_id": receipt_id(),
            "restaurant": extract_restaurant("source_sheet"),
            "accounting_month": year_month("accounting_date"),
        }
    )


def fact_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """Build the lines that count as sales directly from raw rows, with the requested ``enrich_raw_lines`` columns.

    Every line also has its sheet, row number, ``receipt_id``, ``restaurant``, ``accounting_date`` and
    ``accounting_month``.
    """
    lines = deduplicate_lines_in_blocks(raw, *VERSION_COLUMNS, *columns)
    flagged_lines = join_version_flags(lines, lines, "exclude_from_marts")
    fact_lines = flagged_lines.filter(
        "accounting_date IS NOT NULL AND exclude_from_marts IS NULL"
    )
    return _add_context(
        fact_lines.drop("exact_amount", "exact_qty", "block", *VERSION_FLAGS)
    )


def aggregate_fact_lines(raw: DataFrame, *keys: str) -> DataFrame:
    """Aggregate fact lines into ``line_count`` and ``net_amount`` by ``receipt_id``, ``accounting_date`` and ``keys``.

    Zero versions are filtered out after aggregation to avoid a line-level join. The keys should have low
    cardinality within a receipt, such as restaurant, line type or order type.
    """
    columns = (name for name in keys if name != "restaurant")
    lines = _add_context(
        deduplicate_lines(raw, *VERSION_COLUMNS, "net_amount", *columns)
    )
    partial_sums = flag_partial_sums(
        roll_up(
            lines.select(*VERSION_COLUMNS, "net_amount", *keys), *VERSION_KEY, *keys
        )
    )
    return partial_sums.filter(
        "accounting_date IS NOT NULL AND NOT exclude_from_marts"
    ).select(
        receipt_id().alias("receipt_id"),
        "accounting_date",
        *keys,
        "line_count",
        "net_amount",
    )


def fact_lines_from_staging(staging: DataFrame) -> DataFrame:
    """Return the same lines as ``fact_lines`` from the staging table, with all columns and no shuffle."""
    return _add_context(
        add_dimension_ids(
            staging.filter("accounting_date IS NOT NULL AND NOT exclude_from_marts")
        )
    )


def undated_lines(staging: DataFrame) -> DataFrame:
    """Return non-excluded lines that cannot be posted because they have no accounting date."""
    return staging.filter("accounting_date IS NULL AND NOT exclude_from_marts")


def line_fact(staging: DataFrame) -> DataFrame:
    """Build the line fact table from the staging table."""
    return to_line_fact(fact_lines_from_staging(staging))


def to_line_fact(lines: DataFrame) -> DataFrame:
    """Conform staged lines that already have dimension ids to the line fact schema."""
    flags = {
        "is_zero_amount": F.expr("net_amount = 0"),
        "is_negative_amount": F.expr("net_amount < 0"),
    }
    return conform_to_schema(
        lines.withColumns({"receipt_id": receipt_id(), **flags}),
        FACT_RECEIPT_LINE.columns,
    )


def roll_up_receipts(df: DataFrame) -> DataFrame:
    """Aggregate fact lines or non-excluded versions into one row per receipt."""
    return (
        roll_up(df, "receipt_nk")
        .withColumn("receipt_id", receipt_id())
        .withColumnsRenamed(
            {"dish_qty": "total_dish_qty", "net_amount": "total_net_amount"}
        )
    )


def build_receipts(raw: DataFrame, *columns: str) -> DataFrame:
    """Build receipts directly from raw rows, with ``restaurant`` and aggregates of the requested line columns.

    Filtering happens at the version level, so lines are aggregated once and never joined.
    """
    lines = deduplicate_lines_in_blocks(raw, *VERSION_COLUMNS, *columns).withColumn(
        "restaurant", extract_restaurant("source_sheet")
    )
    return roll_up_receipts(flag_blocked_versions(lines, raw).filter(FACT_CONDITION))


def receipts_from_staging(staging: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows as ``build_receipts`` from the staging table."""
    return roll_up_receipts(
        fact_lines_from_staging(staging).select(*VERSION_KEY, "restaurant", *columns)
    )


def staged_receipt_fact(staging: DataFrame) -> DataFrame:
    """Build the receipt fact table from the staging table."""
    return conform_to_schema(
        receipts_from_staging(staging, *RECEIPT_MEASURES), FACT_RECEIPT.columns
    )


def build_receipt_fact(raw: DataFrame) -> DataFrame:
    """Build the receipt fact table directly from raw rows."""
    return conform_to_schema(
        build_receipts(raw, *RECEIPT_MEASURES), FACT_RECEIPT.columns
    )


def multi_date_lines(staging: DataFrame) -> DataFrame:
    """Return all lines of receipts with multiple accounting dates, including excluded lines."""
    lines = staging.filter("accounting_dates_count > 1").withColumn(
        "receipt_id", receipt_id()
    )
    return conform_to_schema(lines, DQ_MULTI_DATE_LINES.columns)


def modifier_lines(lines: DataFrame) -> DataFrame:
    """Return all lines whose dish field contains a modifier, regardless of line type."""
    return conform_to_schema(
        lines.filter("is_modifier").withColumn("receipt_id", receipt_id()),
        DQ_MODIFIER_LINES.columns,
    )


# Tables derived per receipt from staged lines, each paired with its transformation.
DERIVED_TABLES = (
    (FACT_RECEIPT_LINE, line_fact),
    (FACT_RECEIPT, staged_receipt_fact),
    (DQ_MULTI_DATE_LINES, multi_date_lines),
    (DQ_MODIFIER_LINES, modifier_lines),
    (UNDATED_LINES, undated_lines),
)
