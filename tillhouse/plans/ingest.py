"""Extract uploaded workbooks to CSV landing files and load those files into the raw tables."""

from __future__ import annotations

import logging
import re
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.layout import cached
from tillhouse.operators.rows import Schema, conform_to_schema
from tillhouse.sources import landing, workbooks
from tillhouse.sources.csv_text import parse_records, with_header
from tillhouse.sources.landing import PLAN_FILES, SALES_FILES, LandingFileType
from tillhouse.sources.tables import (
    PLAN_RECORD_COLUMNS,
    SALES_RECORD_COLUMNS,
    read_landing_files,
    read_workbook_files,
)
from tillhouse.sources.workbooks import (
    DEFAULT_LAYOUT,
    PLAN_LANDING_COLUMNS,
    WorkbookLayout,
)
from tillhouse.storage import catalog, landing_folder
from tillhouse.storage.files import Folder
from tillhouse.storage.warehouse import Warehouse, replace

_LOG = logging.getLogger(__name__)

# Raw table and quarantine table for each landing file type.
_TABLES = {
    SALES_FILES.name: (catalog.RAW_SALES, catalog.REJECTED_SALES_RECORDS),
    PLAN_FILES.name: (catalog.RAW_PLAN, catalog.REJECTED_PLAN_RECORDS),
}


def get_landing_dir(warehouse: Warehouse) -> str:
    """Return the path of the warehouse's default landing directory."""
    return f"{warehouse.root}/landing"


def file_stem(file_type: LandingFileType, sheet_name: str) -> str:
    """Return the landing file stem for a sheet, e.g. 'sales_fact_2026_02' for 'факт 02 2026'."""
    return file_type.file_prefix + "_".join(reversed(re.findall("[0-9]+", sheet_name)))


def _write_sales(
    workbook_parts: DataFrame, layout: WorkbookLayout, output_dir: str
) -> list[landing_folder.PendingFiles]:
    stems = {sheet: file_stem(SALES_FILES, sheet) for sheet in layout.sales_sheets}
    stem = F.coalesce(
        *(
            F.when(F.col("source_sheet").endswith(f"/{sheet}"), name)
            for sheet, name in stems.items()
        )
    )
    return landing_folder.write_uniform(
        workbooks.sales_sheet_rows(workbook_parts, layout),
        stem,
        set(stems.values()),
        output_dir,
    )


def _write_plan(
    workbook_parts: DataFrame, layout: WorkbookLayout, output_dir: str
) -> list[landing_folder.PendingFiles]:
    plan_rows = workbooks.plan_sheet_rows(workbook_parts, layout)
    stem = file_stem(PLAN_FILES, layout.plan_sheet)
    return landing_folder.write_ragged(
        plan_rows, list(PLAN_LANDING_COLUMNS), stem, output_dir
    )


def extract_workbooks(
    warehouse: Warehouse,
    files: DataFrame,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
    landing_dir: str | None = None,
    *,
    sales: bool = True,
    plan: bool = True,
) -> None:
    """Extract the layout's sheets, overwriting their landing files and the rejected workbooks table.

    Each workbook is unpacked once. ``landing_dir`` defaults to the warehouse's landing directory.
    """
    folder = Folder(warehouse.spark, landing_dir or get_landing_dir(warehouse))
    with folder.working_child("_pending") as temp_dir, cached(
        workbooks.unpack_workbooks(files, layout)
    ) as workbook_parts:
        pending_files = (
            _write_sales(workbook_parts, layout, f"{temp_dir}/sales") if sales else []
        )
        pending_files += (
            _write_plan(workbook_parts, layout, f"{temp_dir}/plan") if plan else []
        )
        validation_report = workbooks.build_workbook_report(workbook_parts, layout)
        warehouse.commit(
            replace(
                catalog.REJECTED_WORKBOOKS,
                validation_report.filter("status <> 'accepted'"),
            )
        )
        landing_folder.publish_files(folder, pending_files)
    if rejected_count := warehouse.read(catalog.REJECTED_WORKBOOKS).count():
        _LOG.warning(
            "Rejected %d workbooks; table %s says why.",
            rejected_count,
            catalog.REJECTED_WORKBOOKS.path,
        )


def read_extracted_files(warehouse: Warehouse, layout: WorkbookLayout) -> DataFrame:
    """Read only this layout's files from the warehouse's landing directory, which may also contain other months."""
    stems = [file_stem(SALES_FILES, sheet) for sheet in layout.sales_sheets]
    files = read_landing_files(warehouse.spark, get_landing_dir(warehouse))
    return files.filter(
        F.substring_index("file_name", "-", 1).isin(
            *stems, file_stem(PLAN_FILES, layout.plan_sheet)
        )
    )


def parse_landing_records(
    files: DataFrame, file_type: LandingFileType, schema: Schema
) -> DataFrame:
    """Parse landing files of the given type, keeping values as written. Null markers such as 'NA' remain strings."""
    records = parse_records(with_header(files.filter(file_type.matches())), schema)
    return conform_to_schema(records.filter("record_number > 0"), schema)


def to_raw_rows(validated_records: DataFrame, file_type: LandingFileType) -> DataFrame:
    """Convert the records that passed validation to raw table rows."""
    return landing.accepted_records(validated_records, file_type).withColumn(
        "origin", F.lit("raw")
    )


def load_raw(
    warehouse: Warehouse, files: DataFrame, *file_types: LandingFileType
) -> None:
    """Atomically overwrite the raw and quarantine tables for ``file_types``.

    Raise ``FileNotFoundError`` if a type has no files and its raw table is not empty, since that most likely
    means the input directory is wrong.
    """
    with ExitStack() as cache_stack:
        writes = []
        for file_type in file_types:
            raw_table, quarantine_table = _TABLES[file_type.name]
            if warehouse.has(raw_table) and not warehouse.read(raw_table).isEmpty():
                _require_files(files, file_type)
            records = cache_stack.enter_context(
                cached(landing.validate_landing_records(files, file_type))
            )
            writes += [
                replace(raw_table, to_raw_rows(records, file_type)),
                replace(quarantine_table, landing.rejected_records(records)),
            ]
        warehouse.commit(*writes)


def load_folder(warehouse: Warehouse, landing_dir: str) -> None:
    """Overwrite both raw tables from a landing directory, which must contain both sales and plan files."""
    files = read_landing_files(warehouse.spark, landing_dir)
    for file_type in (SALES_FILES, PLAN_FILES):
        _require_files(files, file_type)
    load_raw(warehouse, files, SALES_FILES, PLAN_FILES)


def _require_files(files: DataFrame, file_type: LandingFileType) -> None:
    if files.select("file_name").filter(file_type.matches()).isEmpty():
        raise FileNotFoundError(
            f"There is no {file_type.file_prefix}* file to load; nothing was replaced."
        )


def check_workbooks(
    spark: SparkSession, source_dir: str, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Validate each uploaded workbook and report its rejection reason or row count."""
    return workbooks.build_workbook_report(
        workbooks.unpack_workbooks(read_workbook_files(spark, source_dir), layout),
        layout,
    )


def check_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing columns, unexpected columns and rejected records for each landing file."""
    return landing.build_landing_report(read_landing_files(spark, source_dir))


def prepare_sales_landing(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Extract the sales sheets of all accepted workbooks into CSV landing files, and return their records."""
    warehouse = Warehouse(spark, warehouse_dir)
    extract_workbooks(
        warehouse, read_workbook_files(spark, source_dir), layout, plan=False
    )
    return parse_landing_records(
        read_extracted_files(warehouse, layout), SALES_FILES, SALES_RECORD_COLUMNS
    )


def prepare_plan_landing(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Extract the plan sheets of all accepted workbooks into CSV landing files, and return their records."""
    warehouse = Warehouse(spark, warehouse_dir)
    extract_workbooks(
        warehouse, read_workbook_files(spark, source_dir), layout, sales=False
    )
    return parse_landing_records(
        read_extracted_files(warehouse, layout), PLAN_FILES, PLAN_LANDING_COLUMNS
    )


def load_raw_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw sales table with the accepted records of all sales landing files, and return them."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_raw(warehouse, read_landing_files(spark, source_dir), SALES_FILES)
    return warehouse.read(catalog.RAW_SALES).select(*SALES_RECORD_COLUMNS)


def load_raw_plan(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw plan table with the accepted records of all plan landing files, and return them."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_raw(warehouse, read_landing_files(spark, source_dir), PLAN_FILES)
    return warehouse.read(catalog.RAW_PLAN).select("file_name", *PLAN_RECORD_COLUMNS)
