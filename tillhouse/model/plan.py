"""Transform the sales plan from manually maintained wide sheets into one row per date and channel.

Raw plan rows may come from several sheets, identified by ``file_name`` and ``workbook``. Each sheet is cleaned
independently, then amounts are summed across sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import cells
from tillhouse.functions.keys import hashed_key
from tillhouse.operators.rows import conform_to_schema, latest_per_key
from tillhouse.sources.tables import PLAN_CHANNELS
from tillhouse.storage.catalog import FACT_DAILY_PLAN_CHANNEL

PLAN_AMOUNTS = ("planned_total_amount", *PLAN_CHANNELS)
PLAN_CELLS = {
    "accounting_date": cells.DATE,
    **dict.fromkeys(PLAN_AMOUNTS, cells.AMOUNT_OR_NULL),
}
REVISION_ORDER = ("loaded_at", "source_row_number")
_ORIGIN_COLUMNS = ("file_name", "workbook")


def _with_sheet(raw_plan: DataFrame) -> DataFrame:
    """Add ``sheet``. Rows with no file name or workbook belong to a single chain-wide sheet."""
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in _ORIGIN_COLUMNS
        if name not in raw_plan.columns
    }
    return raw_plan.withColumns(missing_columns).withColumn(
        "sheet", F.concat_ws("/", *_ORIGIN_COLUMNS)
    )


def cast_plan(raw_plan: DataFrame) -> DataFrame:
    """Drop malformed rows and cast the date and amount columns. Blank amounts stay null."""
    return raw_plan.filter(~cells.any_malformed(PLAN_CELLS)).withColumns(
        cells.cast_cells(PLAN_CELLS)
    )


def get_valid_rows(raw_plan: DataFrame) -> DataFrame:
    """Return typed rows that have a date, including superseded ones. This excludes totals rows and empty rows."""
    return cast_plan(raw_plan).filter("accounting_date IS NOT NULL")


def get_latest_rows(raw_plan: DataFrame) -> DataFrame:
    """Return the most recently loaded row per sheet and date, breaking ties by highest row number."""
    return latest_per_key(
        get_valid_rows(_with_sheet(raw_plan)),
        ["sheet", "accounting_date"],
        REVISION_ORDER,
    )


def get_unused_rows(raw_plan: DataFrame) -> DataFrame:
    """Return rejected raw plan rows with a ``reason`` of 'malformed' or 'superseded'."""
    reason = F.when(cells.any_malformed(PLAN_CELLS), "malformed").when(
        cells.DATE.value("accounting_date").isNotNull(), "superseded"
    )
    unmatched_rows = _with_sheet(raw_plan).join(
        get_latest_rows(raw_plan), ["sheet", *REVISION_ORDER], "left_anti"
    )
    return unmatched_rows.withColumn("reason", reason).filter("reason IS NOT NULL")


def plan_by_date(raw_plan: DataFrame) -> DataFrame:
    """Sum the plan across sheets into one wide row per date. An amount missing from every sheet is null."""
    return (
        get_latest_rows(raw_plan)
        .groupBy("accounting_date")
        .agg(*(F.sum(name).alias(name) for name in PLAN_AMOUNTS))
    )


def plan_by_channel(raw_plan: DataFrame) -> DataFrame:
    """Build the plan fact table: six rows per planned date, including null amounts."""
    return unpivot_channels(plan_by_date(raw_plan))


def unpivot_channels(typed_plan: DataFrame) -> DataFrame:
    """Unpivot each typed wide row into one row per channel, keyed by ``plan_id``."""
    unpivoted = typed_plan.unpivot(
        ["accounting_date", "planned_total_amount"],
        list(PLAN_CHANNELS),
        "plan_channel",
        "planned_amount",
    )
    with_plan_id = unpivoted.withColumn(
        "plan_id", hashed_key("plan_", "accounting_date", "plan_channel")
    )
    return conform_to_schema(with_plan_id, FACT_DAILY_PLAN_CHANNEL.columns)
