"""Warehouse table definitions, grouped by layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.measures import AMOUNT_TYPE, TOTAL_TYPE
from tillhouse.operators.rows import Schema
from tillhouse.sources.tables import (
    LINEAGE_COLUMNS,
    RAW_PLAN_COLUMNS,
    RAW_SALES_COLUMNS,
    SHEET_ROW_KEY,
    WITHDRAWAL_COLUMNS,
)
from tillhouse.storage.warehouse import Partitioning, Table


def _sheet_month() -> Column:
    """Derive 'yyyy-MM' from the sheet name's suffix, or 'other'. The value is stable across corrections to a row."""
    return F.expr(
        r"""CASE WHEN right(source_sheet, 7) RLIKE r'\d{2} \d{4}'
                 THEN concat(right(source_sheet, 4), '-', left(right(source_sheet, 7), 2)) ELSE 'other' END"""
    )


def by_month(name: str, column: str, rebalance: bool = True) -> Partitioning:
    """Partition by calendar month of ``column``, with nulls in a separate partition."""
    return Partitioning(
        name, lambda: F.coalesce(year_month(column), F.lit("none")), rebalance
    )


def by_day(name: str, column: str) -> Partitioning:
    """Partition by calendar day of ``column``, with nulls in a separate partition."""
    return Partitioning(
        name,
        lambda: F.expr(f"coalesce(CAST(CAST({column} AS date) AS string), 'none')"),
    )


BY_SHEET_MONTH = Partitioning("sheet_month", _sheet_month, rebalance=False)
BY_SHEET_MONTH_REBALANCED = Partitioning("sheet_month", _sheet_month)
BY_ACCOUNTING_MONTH = by_month("accounting_month", "accounting_date")
# Shuffling lines or receipts would take several times the space of their table, so they are not rebalanced on write.
BY_ACCOUNTING_MONTH_NO_REBALANCE = by_month(
    "accounting_month", "accounting_date", rebalance=False
)

# Spreadsheet-compatible CSV: header row, minimal quoting, embedded quotes doubled, whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

TYPED_LINE_COLUMNS = {
    **LINEAGE_COLUMNS,
    "accounting_date": "date",
    "receipt_number": "bigint",
    "opened_at": "timestamp_ntz",
    "opened_hour": "int",
    "closed_at": "timestamp_ntz",
    "closed_hour": "int",
    "dish_name": "string",
    "category_name": "string",
    "order_type_name": "string",
    "dish_qty": AMOUNT_TYPE,
    "guest_qty": AMOUNT_TYPE,
    "net_amount": AMOUNT_TYPE,
}
NAME_COLUMNS = ("dish_name", "category_name", "order_type_name")
# Hashed IDs can collide across billions of lines. Adding the sheet row key keeps the line key unique.
LINE_KEY = ("receipt_line_id", *SHEET_ROW_KEY)

RAW_SALES = Table(
    "raw",
    "sales_lines",
    "Till export rows as delivered, every cell still text.",
    {"file_name": "string", **RAW_SALES_COLUMNS, "origin": "string"},
    key=SHEET_ROW_KEY,
    partitioning=BY_SHEET_MONTH,
    stamp="loaded_at",
)
WITHDRAWALS = Table(
    "raw",
    "withdrawals",
    "The latest notice for each sheet row that was taken back, kept in case an older version of the row comes late.",
    WITHDRAWAL_COLUMNS,
    key=SHEET_ROW_KEY,
    partitioning=BY_SHEET_MONTH_REBALANCED,
)
RAW_PLAN = Table(
    "raw",
    "daily_plan",
    "Plan sheet rows as delivered, totals rows included; workbook tells apart the sheets that share a file.",
    {"file_name": "string", "workbook": "string", **RAW_PLAN_COLUMNS},
    stamp="loaded_at",
)

STAGING = Table(
    "stg",
    "sales_lines",
    "Typed, keyed and classified receipt lines, with technical zero versions flagged but kept.",
    {
        "receipt_line_id": "string",
        "receipt_nk": "string",
        **TYPED_LINE_COLUMNS,
        "line_item_type": "string",
        "is_modifier": "boolean",
        "accounting_dates_count": "int",
        "exclude_from_marts": "boolean",
        "dq_issue": "string",
    },
    key=LINE_KEY,
    partitioning=BY_SHEET_MONTH,
)
NAME_USAGE = Table(
    "stg",
    "name_usage",
    "How many staged lines have each combination of names; the dimensions hold the members that these name.",
    {**dict.fromkeys(NAME_COLUMNS, "string"), "line_count": "bigint"},
    key=NAME_COLUMNS,
)


def _staging_schema(*names: str) -> Schema:
    return {name: STAGING.columns[name] for name in names}


def _dimension_table(name: str, description: str, *columns: str) -> Table:
    return Table(
        "dwh", name, description, dict.fromkeys(columns, "string"), key=columns[:1]
    )


DIM_ORDER_TYPE = _dimension_table(
    "dim_order_type", "Ways of serving an order.", "order_type_id", "order_type_name"
)
DIM_CATEGORY = _dimension_table(
    "dim_category", "Menu and service categories.", "category_id", "category_name"
)
DIM_DISH = _dimension_table(
    "dim_dish",
    "Menu dishes by name and category.",
    "dish_id",
    "dish_name",
    "category_id",
)
DIM_MODIFIER = _dimension_table(
    "dim_modifier",
    "Options, add-ons and kitchen notes.",
    "modifier_id",
    "modifier_name",
    "category_id",
)
DIMENSIONS = (DIM_ORDER_TYPE, DIM_CATEGORY, DIM_DISH, DIM_MODIFIER)

FACT_RECEIPT_LINE = Table(
    "dwh",
    "fact_receipt_line",
    "One row per dated receipt line that is not part of a technical zero version.",
    {
        **dict.fromkeys(("receipt_line_id", "receipt_id"), "string"),
        **_staging_schema("accounting_date", "opened_at", "closed_at"),
        **dict.fromkeys(
            ("dish_id", "modifier_id", "category_id", "order_type_id"), "string"
        ),
        **_staging_schema(
            "dish_qty", "guest_qty", "net_amount", "line_item_type", "is_modifier"
        ),
        **dict.fromkeys(("is_zero_amount", "is_negative_amount"), "boolean"),
        **_staging_schema(*SHEET_ROW_KEY),
    },
    key=LINE_KEY,
    partitioning=BY_ACCOUNTING_MONTH_NO_REBALANCE,
    sort=("accounting_date", "receipt_id"),
)
FACT_RECEIPT = Table(
    "dwh",
    "fact_receipt",
    "One row per receipt, booked on the latest date of its lines.",
    {
        "receipt_id": "string",
        **_staging_schema("accounting_date", "opened_at", "closed_at"),
        "order_type_id": "string",
        "guest_qty": AMOUNT_TYPE,
        "total_dish_qty": TOTAL_TYPE,
        "total_net_amount": TOTAL_TYPE,
        "line_count": "bigint",
    },
    key=("receipt_id",),
    partitioning=BY_ACCOUNTING_MONTH_NO_REBALANCE,
    sort=("accounting_date",),
)
FACT_DAILY_PLAN_CHANNEL = Table(
    "dwh",
    "fact_daily_plan_channel",
    "The current plan for each date and sales channel, over all plan sheets; every row repeats its day's stated total.",
    {
        "plan_id": "string",
        "accounting_date": "date",
        "plan_channel": "string",
        "planned_amount": TOTAL_TYPE,
        "planned_total_amount": TOTAL_TYPE,
    },
    key=("plan_id",),
    partitioning=BY_ACCOUNTING_MONTH,
    sort=("accounting_date",),
)
FACTS = (FACT_RECEIPT_LINE, FACT_RECEIPT, FACT_DAILY_PLAN_CHANNEL)

DQ_MULTI_DATE_LINES = Table(
    "dq",
    "dq_multi_date_lines",
    "Every line of the receipts that stand on more than one accounting date.",
    {
        "receipt_id": "string",
        **_staging_schema(
            "receipt_number", "accounting_date", "opened_at", "closed_at", "dish_name"
        ),
        **_staging_schema(
            "dish_qty",
            "guest_qty",
            "net_amount",
            "exclude_from_marts",
            "dq_issue",
            *SHEET_ROW_KEY,
        ),
    },
    key=SHEET_ROW_KEY,
    partitioning=BY_SHEET_MONTH,
)
DQ_MODIFIER_LINES = Table(
    "dq",
    "dq_modifier_lines",
    "Every line whose dish field holds a modifier.",
    {
        "receipt_id": "string",
        **_staging_schema(
            "receipt_number",
            "accounting_date",
            "opened_at",
            "dish_name",
            "category_name",
        ),
        **_staging_schema("dish_qty", "net_amount", *SHEET_ROW_KEY),
    },
    key=SHEET_ROW_KEY,
    partitioning=BY_SHEET_MONTH,
)
ID_COLLISIONS = Table(
    "dq",
    "id_collisions",
    "Hashed ids that different rows of a table share by chance, as found by the latest build.",
    {"table_name": "string", "id": "string", "row_count": "bigint"},
)
CHECK_RESULTS = Table(
    "dq",
    "check_results",
    "How many rows failed each quality check in the latest build.",
    {
        "check_name": "string",
        "severity": "string",
        "failed_rows": "bigint",
        "comment": "string",
        "checked_at": "timestamp",
    },
    key=("check_name",),
    stamp="checked_at",
)

MART = Table(
    "mart",
    "daily_plan_fact",
    "Planned against actual sales per accounting date; a side that is unknown is null, not 0.",
    {
        "accounting_date": "date",
        **dict.fromkeys(
            ("planned_total_amount", "fact_amount", "plan_fact_delta"), TOTAL_TYPE
        ),
        "plan_completion_rate": "double",
        "receipt_count": "bigint",
    },
    key=("accounting_date",),
    partitioning=BY_ACCOUNTING_MONTH,
    sort=("accounting_date",),
)
SERVING_MART_COLUMNS = {
    name: "double" if sql_type == TOTAL_TYPE else sql_type
    for name, sql_type in MART.columns.items()
}
SERVING = Table(
    "serving",
    "daily_plan_fact",
    "The mart as dashboards read it; of several rows for one date, the latest publication holds.",
    {
        **SERVING_MART_COLUMNS,
        "digest": "string",
        "publication": "int",
        "loaded_at": "timestamp",
    },
    key=("accounting_date", "publication"),
    sort=("accounting_date",),
    stamp="loaded_at",
)

REJECTED_WORKBOOKS = Table(
    "quarantine",
    "workbooks",
    "Uploaded workbooks that were not extracted, and why.",
    {"file_name": "string", "status": "string", "missing": "string"},
)
_REJECTED_RECORD_COLUMNS = {
    "file_name": "string",
    "record_number": "bigint",
    "record": "string",
    "reason": "string",
}
REJECTED_SALES_RECORDS = Table(
    "quarantine",
    "sales_records",
    "Records of sales landing files that were not loaded; record 0 is the header of a file rejected whole.",
    _REJECTED_RECORD_COLUMNS,
)
REJECTED_PLAN_RECORDS = Table(
    "quarantine",
    "plan_records",
    "Records of plan landing files that were not loaded.",
    _REJECTED_RECORD_COLUMNS,
)
MALFORMED_SALES_ROWS = Table(
    "quarantine",
    "sales_rows",
    "Raw sales rows with a cell that cannot be typed.",
    {**RAW_SALES_COLUMNS, "malformed_columns": "array<string>"},
    key=SHEET_ROW_KEY,
    partitioning=BY_SHEET_MONTH_REBALANCED,
)
UNDATED_LINES = Table(
    "quarantine",
    "undated_lines",
    "Staged lines that would be facts but have no accounting date.",
    STAGING.columns,
    key=STAGING.key,
    partitioning=BY_SHEET_MONTH_REBALANCED,
)
UNUSED_PLAN_ROWS = Table(
    "quarantine",
    "plan_rows",
    "Raw plan rows that are malformed or superseded by a later row for the same date.",
    {**RAW_PLAN.columns, "reason": "string"},
)
MALFORMED_VALUES = Table(
    "quarantine",
    "malformed_values",
    "Each cell of the raw tables that cannot be typed, with its place and text.",
    {
        "source_table": "string",
        **_staging_schema(*SHEET_ROW_KEY),
        **dict.fromkeys(("column_name", "raw_value", "expected_type"), "string"),
    },
)
