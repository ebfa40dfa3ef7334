"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` in the source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.layout import ensure_parallelism
from tillhouse.operators.rows import Schema, conform_to_schema, empty_dataframe
from tillhouse.sources.csv_pieces import split_into_chunks
from tillhouse.storage.files import Folder
from tillhouse.storage.scans import read_in_splits
from tillhouse.storage.scratch import create_scratch_folder

# Column names for till export rows, plan sales channels and plan targets.
SALES_CELL_NAMES = (
    "accounting_date",
    "receipt_number",
    "opened_at",
    "opened_hour",
    "closed_at",
    "closed_hour",
    "dish_name",
    "category_name",
    "order_type_name",
    "dish_qty",
    "guest_qty",
    "net_amount",
)
PLAN_CHANNELS = (
    "restaurant",
    "banquet_own",
    "banquet_cb",
    "aggregator",
    "pickup",
    "delivery",
)
PLAN_CELL_NAMES = ("accounting_date", "planned_total_amount", *PLAN_CHANNELS)
PLAN_TARGETS = (
    "avg_check_restaurant",
    "avg_check_delivery",
    "avg_guest_restaurant",
    "avg_guest_delivery",
    "avg_guest_banquet",
)

SHEET_ROW_KEY = ("source_sheet", "source_row_number")
LINEAGE_COLUMNS = {
    "source_sheet": "string",
    "source_year": "int",
    "source_row_number": "bigint",
}
SALES_RECORD_COLUMNS = {**LINEAGE_COLUMNS, **dict.fromkeys(SALES_CELL_NAMES, "string")}
PLAN_RECORD_COLUMNS = {
    "source_row_number": "bigint",
    **dict.fromkeys((*PLAN_CELL_NAMES, *PLAN_TARGETS), "string"),
}
RAW_SALES_COLUMNS = {**SALES_RECORD_COLUMNS, "loaded_at": "timestamp"}
WITHDRAWAL_COLUMNS = {
    "source_sheet": "string",
    "source_row_number": "bigint",
    "loaded_at": "timestamp",
}
RAW_PLAN_COLUMNS = {**PLAN_RECORD_COLUMNS, "loaded_at": "timestamp"}
WORKBOOK_FILE_COLUMNS = {
    "file_name": "string",
    "content": "binary",
    "arrived_at": "timestamp",
}
LANDING_FILE_COLUMNS = {
    "file_name": "string",
    "content": "string",
    "arrived_at": "timestamp",
}
LANDING_CHUNK_COLUMNS = {**LANDING_FILE_COLUMNS, "earlier_records": "bigint"}
CHUNK_BYTES = 32 * 1024**2


def read_table(
    spark: SparkSession, source_dir: str, table_name: str, schema: Schema
) -> DataFrame:
    """Read an input table and conform it to ``schema``. Fails if the table or any column is missing."""
    return conform_to_schema(
        spark.read.parquet(f"{source_dir}/{table_name}.parquet"), schema
    )


def _read_sales(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    df = read_in_splits(
        spark, lambda reader: reader.parquet(f"{source_dir}/{table_name}.parquet")
    )
    return conform_to_schema(df, RAW_SALES_COLUMNS)


def read_raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read till export rows with cells as unparsed strings. Rows with the same sheet and row number are duplicates."""
    return ensure_parallelism(
        _read_sales(spark, source_dir, "raw_receipt_lines"),
        F.expr("shiftright(_metadata.row_index, 8)"),
    )


def read_resent_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read re-exported rows. A sheet row may have multiple versions, distinguished by ``loaded_at``."""
    return _read_sales(spark, source_dir, "resent_receipt_lines")


def read_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read tombstones that withdraw all versions of a sheet row up to ``loaded_at``. The table is optional."""
    if Folder(spark, source_dir).holds("withdrawn_receipt_lines.parquet"):
        return read_table(
            spark, source_dir, "withdrawn_receipt_lines", WITHDRAWAL_COLUMNS
        )
    return empty_dataframe(spark, WITHDRAWAL_COLUMNS)


def read_raw_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the chain-wide plan sheet with cells as unparsed strings."""
    return read_table(spark, source_dir, "raw_daily_plan", RAW_PLAN_COLUMNS)


def read_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the lookup table that maps order types to plan channels."""
    return read_table(
        spark,
        source_dir,
        "order_type_channels",
        {"order_type_name": "string", "plan_channel": "string"},
    )


def read_workbook_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read uploaded workbooks from the ``workbook_files`` table, falling back to the folder's XLSX files."""
    if Folder(spark, source_dir).holds("workbook_files.parquet"):
        return ensure_parallelism(
            read_table(spark, source_dir, "workbook_files", WORKBOOK_FILE_COLUMNS),
            "file_name",
        )
    return conform_to_schema(
        _list_files(spark, source_dir, "*.xlsx"), WORKBOOK_FILE_COLUMNS
    )


def read_landing_files(
    spark: SparkSession, source_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read landing files from the ``landing_files`` table, falling back to the folder's CSV files.

    A CSV file larger than ``chunk_bytes`` is split into chunks instead of being loaded as a single value. Each
    chunk is a row with the header, a subset of the records, and its record offset in ``earlier_records``.
    """
    if Folder(spark, source_dir).holds("landing_files.parquet"):
        files = ensure_parallelism(
            read_table(spark, source_dir, "landing_files", LANDING_FILE_COLUMNS),
            "file_name",
        )
        return files.selectExpr("*", "0L AS earlier_records")
    files = _list_files(spark, source_dir, "*.csv")
    small_files = files.filter(F.col("length") <= chunk_bytes).withColumn(
        "earlier_records", F.lit(0)
    )
    small_files = conform_to_schema(small_files, LANDING_CHUNK_COLUMNS)
    max_file_bytes = files.agg(F.max("length")).first()[0]
    if max_file_bytes <= chunk_bytes:
        return small_files
    large_file_chunks = _read_large_files(
        spark, source_dir, chunk_bytes, max_file_bytes
    )
    return small_files.unionByName(
        large_file_chunks.join(files.select("file_name", "arrived_at"), "file_name")
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Derive the path relative to ``folder`` from scan metadata, so filters on it prune files without opening them."""
    path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    return F.substr(
        path, F.lit(len(Folder(spark, folder).uri().rstrip("/")) + 2)
    ).alias("file_name")


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List matching files recursively, one row per file, named by relative path. Fails if none match."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    files = reader.load([folder] if Folder(spark, folder).exists() else [])
    if files.select("path").isEmpty():
        raise FileNotFoundError(
            f"{folder} holds neither a table of files nor any {pattern} file."
        )
    arrived_at = F.col("modificationTime").alias("arrived_at")
    return files.select(_relative_path(spark, folder), "content", "length", arrived_at)


def _read_large_files(
    spark: SparkSession, folder: str, chunk_bytes: int, max_file_bytes: int
) -> DataFrame:
    """Split files larger than ``chunk_bytes`` into chunks, staged in scratch storage for parallel parsing."""
    # File split size is a session-level setting, and this scan must not split files, so use a separate session.
    scan_session = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        scan_session.conf.set(f"spark.sql.files.{setting}", str(max_file_bytes))
    lines = (
        scan_session.read.text(
            folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        .filter(F.col("_metadata.file_size") > chunk_bytes)
        .select(_relative_path(spark, folder), F.make_valid_utf8("value").alias("line"))
    )
    scratch_path = f"{create_scratch_folder(spark, 'pieces')}/data"
    # The Parquet writer buffers 100 rows before checking their size, so keep chunks well below the limit.
    split_into_chunks(lines, max(1, chunk_bytes // 64)).write.parquet(scratch_path)
    return spark.read.parquet(scratch_path)
