"""Load sales landing files into the raw table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.layout import cached
from tillhouse.plans.ingest import to_raw_rows
from tillhouse.sources.landing import SALES_FILES, validate_records, rejected_records
from tillhouse.sources.tables import (
    LANDING_CHUNK_COLUMNS,
    SALES_RECORD_COLUMNS,
    read_landing_files,
)
from tillhouse.storage.catalog import RAW_SALES, REJECTED_SALES_RECORDS
from tillhouse.storage.compaction import compact
from tillhouse.storage.warehouse import Warehouse, append
from tillhouse.streaming.runner import StreamJob, replay

_FILE_CHUNK_KEY = ("file_name", "earlier_records")


def _deduplicate_sales_files(files: DataFrame) -> DataFrame:
    return (
        files.filter(SALES_FILES.matches())
        .fillna(0, "earlier_records")
        .dropDuplicates(list(_FILE_CHUNK_KEY))
    )


def _append_records(warehouse: Warehouse, files: DataFrame) -> None:
    with cached(validate_records(files, SALES_FILES)) as records_df:
        warehouse.commit(
            append(RAW_SALES, to_raw_rows(records_df, SALES_FILES)),
            append(REJECTED_SALES_RECORDS, rejected_records(records_df)),
        )
    compact(warehouse, RAW_SALES, REJECTED_SALES_RECORDS)


LANDING_INGEST = StreamJob(
    "landing_ingest",
    _deduplicate_sales_files,
    _append_records,
    LANDING_CHUNK_COLUMNS,
    _FILE_CHUNK_KEY,
)


def stream_landing_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each sales landing file to the raw table exactly once, in arrival order, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        warehouse, LANDING_INGEST, read_landing_files(spark, source_dir), "arrived_at"
    )
    return warehouse.read(RAW_SALES).select("file_name", *SALES_RECORD_COLUMNS)
