"""Incrementally update the receipt fact table and the mart from a stream of receipt lines.

A new line can change which versions of its receipt are retained, however old they are. Each batch therefore
appends its per-version aggregates to a ledger and resolves the affected receipts twice: without and with the
new aggregates. The difference is applied to the target table. Previously processed lines are never reread,
and ledger reads are limited to the dates on which the affected receipts were opened.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cells import any_malformed
from tillhouse.functions.measures import TOTAL_TYPE
from tillhouse.model.lines import (
    SALES_CELLS,
    enrich_typed_lines,
    add_malformed_columns,
    typed_columns,
)
from tillhouse.model.mart import adjust_mart, daily_sales
from tillhouse.model.plan import plan_by_date
from tillhouse.model.star import RECEIPT_MEASURES, roll_up_receipts
from tillhouse.model.versions import (
    VERSION_COLUMNS,
    VERSION_KEY,
    get_fact_versions,
    roll_up,
)
from tillhouse.operators.layout import cached
from tillhouse.operators.rows import conform_to_schema, diff_rows
from tillhouse.sources.tables import SHEET_ROW_KEY, read_raw_plan
from tillhouse.storage.catalog import (
    FACT_RECEIPT,
    MALFORMED_SALES_ROWS,
    MART,
    by_day,
    by_month,
)
from tillhouse.storage.compaction import compact
from tillhouse.storage.upsert import apply_changes
from tillhouse.storage.warehouse import Table, Warehouse, append, partition_of, replace
from tillhouse.streaming.runner import (
    StreamJob,
    deduplicate_sheet_rows,
    replay_raw_sales,
)


def _define_ledger_table(name: str, measures: Sequence[str]) -> Table:
    """Define a ledger table of per-batch aggregates for each receipt version.

    The opening time is part of the receipt key, so all entries for a receipt share one ``opened_date``.
    Files are sorted by that column so scans can skip the row groups and pages for the rest of the month.
    """
    column_types = {
        **FACT_RECEIPT.columns,
        "receipt_nk": "string",
        "opened_date": "date",
        **dict.fromkeys(("exact_amount", "exact_qty"), "decimal(38,18)"),
        **dict.fromkeys(("net_amount", "dish_qty"), TOTAL_TYPE),
    }
    return Table(
        "ledger",
        name,
        "What each streamed batch added to each receipt version.",
        {
            column: column_types[column]
            for column in (*VERSION_COLUMNS, "opened_date", *measures, "line_count")
        },
        partitioning=by_month("opened_month", "opened_date"),
        sort=("opened_date",),
    )


RECEIPT_LEDGER = _define_ledger_table("receipt_versions", RECEIPT_MEASURES)
MART_LEDGER = _define_ledger_table("mart_versions", ["net_amount"])
# The same table partitioned by day, so a late-arriving line rewrites one day instead of a whole month.
STREAMED_RECEIPTS = dataclasses.replace(
    FACT_RECEIPT, partitioning=by_day("accounting_day", "accounting_date")
)


def get_quarantine_table(ledger: Table) -> Table:
    """Return a per-stream quarantine table, so streams sharing a warehouse don't duplicate malformed rows."""
    return dataclasses.replace(
        MALFORMED_SALES_ROWS, name=f"sales_rows_of_{ledger.name}"
    )


def _prepare_ledger_rows(ledger: Table, raw: DataFrame) -> DataFrame:
    """Return deduplicated sheet rows with the ledger columns. Only malformed rows keep raw text, in ``malformed_row``."""
    malformed_row = F.when(any_malformed(SALES_CELLS), F.struct(*raw.columns))
    lines_df = enrich_typed_lines(
        raw.withColumns(
            {"malformed_row": malformed_row, "line_count": F.lit(1), **typed_columns()}
        )
    )
    dated_df = lines_df.withColumn("opened_date", F.to_date("opened_at"))
    return deduplicate_sheet_rows(
        dated_df.select(*SHEET_ROW_KEY, "malformed_row", *ledger.columns)
    )


def _update_ledger(
    warehouse: Warehouse, ledger: Table, target: Table, new_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to the ledger and return the affected receipts' retained versions before and after it."""
    if warehouse.has(target) and not warehouse.has(ledger):
        raise ValueError(
            f"{target.path} was built without this stream, which would miscount the rows already in it."
        )
    with cached(new_rows):
        valid_df = new_rows.filter("malformed_row IS NULL")
        malformed_df = new_rows.filter("malformed_row IS NOT NULL").select(
            "malformed_row.*"
        )
        quarantine_write = append(
            get_quarantine_table(ledger), add_malformed_columns(malformed_df)
        )
        new_folders, _ = warehouse.commit(
            append(ledger, roll_up(valid_df, *VERSION_KEY, "opened_date")),
            quarantine_write,
        )
    existing_folders = sorted(
        set(warehouse.folders(ledger, set(map(partition_of, new_folders))))
        - set(new_folders)
    )
    new_entries_df = ledger.read_files(warehouse.spark, new_folders)
    opened_dates = [
        day for (day,) in new_entries_df.select("opened_date").distinct().collect()
    ]
    date_filter = F.col("opened_date").isin([day for day in opened_dates if day]) | (
        F.isnull("opened_date") & (None in opened_dates)
    )
    existing_df = (
        ledger.read_files(warehouse.spark, existing_folders)
        .filter(date_filter)
        .join(new_entries_df, "receipt_nk", "left_semi")
    )
    compact(warehouse, ledger, get_quarantine_table(ledger))
    return get_fact_versions(existing_df), get_fact_versions(
        existing_df.unionByName(new_entries_df)
    )


def _update_receipts(warehouse: Warehouse, new_rows: DataFrame) -> None:
    before_df, after_df = (
        conform_to_schema(roll_up_receipts(versions_df), FACT_RECEIPT.columns)
        for versions_df in _update_ledger(
            warehouse, RECEIPT_LEDGER, FACT_RECEIPT, new_rows
        )
    )
    apply_changes(warehouse, STREAMED_RECEIPTS, diff_rows(before_df, after_df))


def _update_mart(warehouse: Warehouse, new_rows: DataFrame, plan: DataFrame) -> None:
    before_df, after_df = map(
        daily_sales, _update_ledger(warehouse, MART_LEDGER, MART, new_rows)
    )
    warehouse.commit(
        replace(
            MART, adjust_mart(warehouse.read_or_empty(MART), before_df, after_df, plan)
        )
    )


RECEIPT_UPSERTS = StreamJob(
    "receipt_upserts", partial(_prepare_ledger_rows, RECEIPT_LEDGER), _update_receipts
)


def build_mart_update_job(raw_plan_df: DataFrame) -> StreamJob:
    """Build the streaming job that updates the mart against a fixed plan. It must be the mart's only writer."""
    update = partial(_update_mart, plan=plan_by_date(raw_plan_df))
    return StreamJob(
        "daily_plan_fact", partial(_prepare_ledger_rows, MART_LEDGER), update
    )


def stream_receipt_upserts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw rows, upsert the receipts that each batch changes, and return the receipt fact table."""
    return replay_raw_sales(spark, source_dir, warehouse_dir, RECEIPT_UPSERTS).read(
        FACT_RECEIPT
    )


def stream_daily_plan_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw rows, update the plan-versus-actual mart after every batch, and return the mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_plan_df = read_raw_plan(spark, source_dir)
    if warehouse.has(MART_LEDGER):
        # The plan may have been revised since the last call, even if no new lines have arrived.
        mart_df = warehouse.read(MART)
        warehouse.commit(
            replace(
                MART,
                adjust_mart(
                    mart_df,
                    mart_df.limit(0),
                    mart_df.limit(0),
                    plan_by_date(raw_plan_df),
                ),
            )
        )
    return replay_raw_sales(
        spark, source_dir, warehouse.root, build_mart_update_job(raw_plan_df)
    ).read(MART)
