"""Readers that load the inputs of reports, audits and models from a source directory.

If the directory is a built warehouse, jobs scan the columns they need from its stored tables, so casting and
deduplication run only once, at build time. Otherwise the same rows are derived from the directory's raw
tables, with only the requested columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import star
from tillhouse.model.lines import deduplicate_lines, cast_lines
from tillhouse.model.mart import mart_from_raw
from tillhouse.model.plan import plan_by_channel
from tillhouse.model.staging import flagged_lines
from tillhouse.sources.tables import read_raw_plan, read_raw_sales
from tillhouse.storage.catalog import FACT_DAILY_PLAN_CHANNEL, MART, RAW_SALES, STAGING
from tillhouse.storage.warehouse import Warehouse


def read_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read raw sales rows, with cell values still as strings."""
    warehouse = Warehouse(spark, source_dir)
    return (
        warehouse.read(RAW_SALES)
        if warehouse.has(RAW_SALES)
        else read_raw_sales(spark, source_dir)
    )


def read_typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read typed lines that may contain duplicates, for jobs unaffected by them."""
    warehouse = Warehouse(spark, source_dir)
    return (
        warehouse.read(STAGING)
        if warehouse.has(STAGING)
        else cast_lines(read_raw_rows(spark, source_dir))
    )


def read_distinct_lines(
    spark: SparkSession, source_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated typed lines."""
    warehouse = Warehouse(spark, source_dir)
    return (
        warehouse.read(STAGING)
        if warehouse.has(STAGING)
        else deduplicate_lines(read_raw_rows(spark, source_dir), *columns)
    )


def read_staged_lines(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated typed lines with their receipt version flags."""
    warehouse = Warehouse(spark, source_dir)
    return (
        warehouse.read(STAGING)
        if warehouse.has(STAGING)
        else flagged_lines(read_raw_rows(spark, source_dir), *columns)
    )


def read_fact_lines(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Read the lines that count as sales. See ``star.fact_lines``."""
    warehouse = Warehouse(spark, source_dir)
    if warehouse.has(STAGING):
        return star.fact_lines_from_staging(warehouse.read(STAGING))
    return star.fact_lines(read_raw_rows(spark, source_dir), *columns)


def read_fact_sums(spark: SparkSession, source_dir: str, *keys: str) -> DataFrame:
    """Read partial aggregates of the fact lines, possibly several rows per key. See ``star.aggregate_fact_lines``."""
    warehouse = Warehouse(spark, source_dir)
    if warehouse.has(STAGING):
        return star.fact_lines_from_staging(warehouse.read(STAGING)).selectExpr(
            "*", "1L AS line_count"
        )
    return star.aggregate_fact_lines(read_raw_rows(spark, source_dir), *keys)


def read_receipts(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Read one row per receipt. See ``star.build_receipts``."""
    warehouse = Warehouse(spark, source_dir)
    if warehouse.has(STAGING):
        return star.receipts_from_staging(warehouse.read(STAGING), *columns)
    return star.build_receipts(read_raw_rows(spark, source_dir), *columns)


def read_plan_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the current plan per date and channel."""
    warehouse = Warehouse(spark, source_dir)
    if warehouse.has(FACT_DAILY_PLAN_CHANNEL):
        return warehouse.read(FACT_DAILY_PLAN_CHANNEL)
    return plan_by_channel(read_raw_plan(spark, source_dir))


def read_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read planned versus actual sales per date."""
    warehouse = Warehouse(spark, source_dir)
    if warehouse.has(MART):
        return warehouse.read(MART)
    return mart_from_raw(
        read_raw_rows(spark, source_dir), read_raw_plan(spark, source_dir)
    )
