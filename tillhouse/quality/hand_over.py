"""Reconcile row and value counts for each extracted column between the landing folder and the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.rows import union_all
from tillhouse.plans.ingest import extract_workbooks, get_landing_dir, load_folder
from tillhouse.sources.csv_text import split_records, with_header
from tillhouse.sources.landing import PLAN_FILES, SALES_FILES
from tillhouse.sources.tables import (
    LINEAGE_COLUMNS,
    PLAN_CELL_NAMES,
    PLAN_TARGETS,
    SALES_CELL_NAMES,
    read_landing_files,
    read_workbook_files,
)
from tillhouse.sources.workbooks import DEFAULT_LAYOUT, WorkbookLayout
from tillhouse.storage.catalog import RAW_PLAN, RAW_SALES
from tillhouse.storage.warehouse import Warehouse


def _count_cells(
    df: DataFrame, sheet: Column, names: Column, values: Column
) -> DataFrame:
    """Count the ``rows`` and non-empty (``filled``) cells per ``sheet`` and ``column_name``."""
    cells = df.select(
        sheet.alias("sheet"),
        F.inline(F.arrays_zip(names, values)).alias("column_name", "value"),
    )
    non_empty_count = F.count_if(F.col("value") != "")
    return cells.groupBy("sheet", "column_name").agg(
        F.count("*").alias("rows"), non_empty_count.alias("filled")
    )


def _count_landing_cells(files: DataFrame, plan_sheet: str) -> DataFrame:
    def get_field(name: str) -> Column:
        return F.get("fields", F.array_position("header", name).cast("int") - 1)

    file_specs = (
        (SALES_FILES, get_field("source_sheet"), list(LINEAGE_COLUMNS)),
        (
            PLAN_FILES,
            F.concat_ws("/", get_field("file_name"), F.lit(plan_sheet)),
            ["file_name", "source_row_number"],
        ),
    )
    counts = []
    for kind, sheet, lineage_columns in file_specs:
        records = split_records(with_header(files.filter(kind.matches()))).filter(
            "place > 0"
        )
        cell_counts = _count_cells(records, sheet, F.col("header"), F.col("fields"))
        counts.append(cell_counts.filter(~F.col("column_name").isin(lineage_columns)))
    return union_all(counts)


def _count_raw_cells(warehouse: Warehouse, plan_sheet: str) -> DataFrame:
    def count_table_cells(
        df: DataFrame, sheet: Column, columns: Sequence[str]
    ) -> DataFrame:
        return _count_cells(df, sheet, F.lit(list(columns)), F.array(*columns))

    plan_sheet_key = F.concat_ws("/", "workbook", F.lit(plan_sheet))
    plan_counts = count_table_cells(
        warehouse.read(RAW_PLAN), plan_sheet_key, (*PLAN_CELL_NAMES, *PLAN_TARGETS)
    )
    return count_table_cells(
        warehouse.read(RAW_SALES), F.col("source_sheet"), SALES_CELL_NAMES
    ).union(plan_counts)


def reconcile_columns(
    warehouse: Warehouse, landing_dir: str, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compare landing and raw counts of rows and non-empty cells per workbook, sheet and column.

    ``raw_values`` is null for a column missing from the raw table, and excludes strings that are loaded as null.
    """
    landing_counts = _count_landing_cells(
        read_landing_files(warehouse.spark, landing_dir), layout.plan_sheet
    )
    raw_counts = (
        _count_raw_cells(warehouse, layout.plan_sheet)
        .groupBy("sheet")
        .agg(
            F.max("rows").alias("raw_rows"),
            F.expr(
                "map_from_entries(collect_list((column_name, filled))) AS raw_filled"
            ),
        )
    )
    return landing_counts.join(raw_counts, "sheet", "left").selectExpr(
        "regexp_replace(sheet, '/[^/]*$', '') AS file_name",
        "substring_index(sheet, '/', -1) AS sheet_name",
        "column_name",
        "rows AS landed_rows",
        "filled AS landed_values",
        "coalesce(raw_rows, 0) AS raw_rows",
        "try_element_at(raw_filled, column_name) AS raw_values",
    )


def extract_then_load_raw(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Extract workbooks twice to simulate a retry, load the landing folder, and reconcile every column."""
    warehouse = Warehouse(spark, warehouse_dir)
    for _ in range(2):
        extract_workbooks(warehouse, read_workbook_files(spark, source_dir), layout)
    load_folder(warehouse, get_landing_dir(warehouse))
    return reconcile_columns(warehouse, get_landing_dir(warehouse), layout)
