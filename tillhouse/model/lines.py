"""Row-level transformations for receipt lines: type casting, line classification and key generation.

These form a single projection with no shuffles or lookups, so they work in both batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import cells, keys
from tillhouse.model.blocks import deduplicate_in_blocks
from tillhouse.sources.tables import RAW_SALES_COLUMNS, SHEET_ROW_KEY

SALES_CELLS = {
    "accounting_date": cells.DATE,
    "receipt_number": cells.BIGINT,
    "opened_at": cells.TIMESTAMP,
    "opened_hour": cells.INT,
    "closed_at": cells.TIMESTAMP,
    "closed_hour": cells.INT,
    "dish_name": cells.NAME,
    "category_name": cells.NAME,
    "order_type_name": cells.NAME,
    "dish_qty": cells.AMOUNT_OR_ZERO,
    "guest_qty": cells.AMOUNT_OR_ZERO,
    "net_amount": cells.AMOUNT_OR_ZERO,
}

# Upper-case point-of-sale service categories mapped to their line types, followed by the modifier categories.
SERVICE_CATEGORIES = {
    "НАДБАВКА ЗА ОБСЛУЖИВАНИЕ": "service_charge",
    "АКЦИИ/ПОДАРКИ": "promotion",
    "СТАФФ": "staff",
    "МАРКЕТИНГ": "marketing",
}
MODIFIER_CATEGORIES = ("МОДИФИКАТОРЫ", "ДОПЫ")
# Kitchen notes are recorded as items whose name starts with a hyphen.
MODIFIER_NAME_PATTERN = r"^\s*-"

_EXACT_TO_ROUNDED_COLUMNS = {"exact_amount": "net_amount", "exact_qty": "dish_qty"}
# Columns that vary within a receipt, ordered by increasing cardinality.
_LINE_LEVEL_COLUMNS = (
    "exact_qty",
    "exact_amount",
    "dish_qty",
    "source_row_number",
    "net_amount",
    "category_name",
    "dish_name",
)


def typed_columns() -> dict[str, Column]:
    """Return the cast expression for each cell of a well-formed row.

    ``exact_amount`` and ``exact_qty`` keep precision beyond four decimal places, because a receipt version
    counts as zero only if it is zero before rounding.
    """
    exact_columns = {
        "exact_amount": cells.EXACT_AMOUNT.value("net_amount"),
        "exact_qty": cells.EXACT_AMOUNT.value("dish_qty"),
    }
    return {**cells.cast_cells(SALES_CELLS), **exact_columns}


def cast_lines(raw: DataFrame) -> DataFrame:
    """Drop rows with malformed cells and cast the rest to their target types."""
    return raw.filter(~cells.any_malformed(SALES_CELLS)).withColumns(typed_columns())


def find_malformed_rows(raw: DataFrame) -> DataFrame:
    """Return the distinct rows rejected by ``cast_lines``, with their raw values and malformed column names."""
    return add_malformed_columns(
        raw.filter(cells.any_malformed(SALES_CELLS))
        .select(*RAW_SALES_COLUMNS)
        .distinct()
    )


def add_malformed_columns(raw: DataFrame) -> DataFrame:
    """Add ``malformed_columns``, the names of the columns whose values cannot be cast."""
    return raw.withColumn(
        "malformed_columns", cells.malformed_cells(SALES_CELLS)["column_name"]
    )


def classify_lines(
    lines: DataFrame,
    service_categories: Mapping[str, str] = SERVICE_CATEGORIES,
    modifier_categories: Collection[str] = MODIFIER_CATEGORIES,
) -> DataFrame:
    """Add ``is_modifier`` and ``line_item_type``. A service category takes precedence over the modifier type."""
    category = F.col("_category")
    is_modifier = category.isin(*modifier_categories) | F.col("dish_name").rlike(
        MODIFIER_NAME_PATTERN
    )
    service_types = (
        F.when(category == name, line_type)
        for name, line_type in service_categories.items()
    )
    return (
        lines.withColumn("_category", F.upper("category_name"))
        .withColumn("is_modifier", is_modifier)
        .withColumn(
            "line_item_type",
            F.coalesce(*service_types, F.expr("if(is_modifier, 'modifier', 'dish')")),
        )
        .drop("_category")
    )


def add_keys(lines: DataFrame) -> DataFrame:
    """Add ``receipt_line_id`` and ``receipt_nk`` to typed lines."""
    return lines.withColumns(
        {
            "receipt_line_id": keys.receipt_line_id(),
            "receipt_nk": keys.receipt_natural_key(),
        }
    )


def add_raw_receipt_key(raw: DataFrame) -> DataFrame:
    """Add ``receipt_nk`` to raw rows, so whole receipts can be filtered before the more expensive full cast."""
    key_columns = {
        f"_{name}": SALES_CELLS[name].value(name)
        for name in ("receipt_number", "opened_at")
    }
    return (
        raw.withColumns(key_columns)
        .withColumn("receipt_nk", keys.receipt_natural_key(*key_columns))
        .drop(*key_columns)
    )


def add_dimension_ids(lines: DataFrame) -> DataFrame:
    """Add the foreign keys of all four dimensions to classified lines.

    A dimension member's id is a hash of its name, so ids are computed per row without joining the dimensions.
    """

    def build_member_id(condition: str, prefix: str, *key_columns: str) -> Column:
        return F.when(F.expr(condition), keys.hashed_key(prefix, *key_columns))

    item_key = ("dish_name", "category_id")
    return lines.withColumns(
        {
            "category_id": build_member_id(
                "category_name <> ''", "cat_", "category_name"
            ),
            "order_type_id": build_member_id(
                "order_type_name <> ''", "ot_", "order_type_name"
            ),
        }
    ).withColumns(
        {
            "dish_id": build_member_id(
                "line_item_type = 'dish' AND dish_name <> ''", "dish_", *item_key
            ),
            "modifier_id": build_member_id(
                "line_item_type = 'modifier' AND dish_name <> ''", "mod_", *item_key
            ),
        }
    )


def enrich_typed_lines(lines: DataFrame) -> DataFrame:
    """Add the line type, keys and dimension ids to typed lines."""
    return add_dimension_ids(add_keys(classify_lines(lines)))


def enrich_raw_lines(raw: DataFrame) -> DataFrame:
    """Derive all row-level columns for well-formed rows, without deduplicating. Spark prunes unused columns."""
    return enrich_typed_lines(cast_lines(raw))


def deduplicate_typed_lines(
    typed_lines: DataFrame, raw: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Apply ``deduplicate_in_blocks`` to selected columns of typed ``raw`` rows, laid out for shuffle compression.

    Receipt-level columns come first, and an exact value is shuffled only if it differs from the rounded value.
    """
    names = list(dict.fromkeys(columns))
    column_order = [name for name in names if name not in _LINE_LEVEL_COLUMNS] + [
        name for name in _LINE_LEVEL_COLUMNS if name in names
    ]
    column_pairs = [
        (exact, rounded)
        for exact, rounded in _EXACT_TO_ROUNDED_COLUMNS.items()
        if exact in names and rounded in names
    ]
    exact_or_null = {
        exact: F.expr(f"if({exact} = {rounded}, NULL, {exact})")
        for exact, rounded in column_pairs
    }
    lines = deduplicate_in_blocks(
        typed_lines.select(*column_order).withColumns(exact_or_null), raw
    )
    return lines.withColumns(
        {exact: F.coalesce(exact, rounded) for exact, rounded in column_pairs}
    ).select("block", *names)


def deduplicate_lines_in_blocks(raw: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated lines with their block, sheet, row number and the requested ``enrich_raw_lines`` columns.

    Only the selected columns are shuffled, and all branches of a query plan reuse the same scan and shuffle.
    """
    return deduplicate_typed_lines(
        enrich_raw_lines(raw), raw, (*SHEET_ROW_KEY, *columns)
    )


def deduplicate_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """Apply ``deduplicate_lines_in_blocks`` and drop the ``block`` column."""
    return deduplicate_lines_in_blocks(raw, *columns).drop("block")
