"""Register warehouse tables as ``layer.table`` SQL views and build a data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.rows import union_all
from tillhouse.plans.build import build_warehouse
from tillhouse.sources.tables import read_raw_plan, read_raw_sales
from tillhouse.storage import catalog
from tillhouse.storage.files import Folder
from tillhouse.storage.warehouse import Table, Warehouse, replace

# Tables exposed to analysts, keyed by qualified SQL name.
PUBLIC_TABLES = {
    **{
        f"{table.layer}.{table.name}": table
        for table in (
            catalog.RAW_SALES,
            catalog.RAW_PLAN,
            catalog.STAGING,
            *catalog.DIMENSIONS,
            *catalog.FACTS,
        )
    },
    "dq.receipt_multi_accounting_date": catalog.DQ_MULTI_DATE_LINES,
    "dq.modifier_dish_lines": catalog.DQ_MODIFIER_LINES,
    "dq.check_results": catalog.CHECK_RESULTS,
    "mart.daily_plan_fact": catalog.MART,
}
_METADATA_COLUMNS = ("file_name", "workbook", "origin", "checked_at")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_snapshot_query(warehouse: Warehouse, root: str, table: Table) -> str:
    """Build a SQL query that reads only the folders in the table's current snapshot."""
    if folders := [
        folder.removeprefix(f"{warehouse.root}/") for folder in warehouse.folders(table)
    ]:
        return f"SELECT {', '.join(table.columns)} FROM parquet.`{root}/{{{','.join(folders)}}}`"
    null_columns = (
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"


def register_tables(warehouse: Warehouse) -> None:
    """Create a view with a description for each of the ``PUBLIC_TABLES`` in the session catalog. No data is copied.

    Views are pinned to the current snapshot, so register them again after a build or a correction.
    """
    spark = warehouse.spark
    root = Folder(spark, warehouse.root).uri()
    for name, table in PUBLIC_TABLES.items():
        comment = _sql_literal(f"The warehouse's {table.layer} layer.")
        location = _sql_literal(f"{root}/catalog/{table.layer}")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {table.layer} COMMENT {comment} LOCATION {location}"
        )
        query = _build_snapshot_query(warehouse, root, table)
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {_sql_literal(table.description)} AS {query}"
        )


def build_data_dictionary(spark: SparkSession) -> DataFrame:
    """Query the registered views and return one row per non-metadata column, with its data type and null count."""

    def describe_table(qualified_name: str) -> DataFrame:
        df = spark.table(qualified_name).drop(*_METADATA_COLUMNS)
        stat_exprs = (
            f"struct('{column}', '{sql_type}', count(*) - count({column}))"
            for column, sql_type in df.dtypes
        )
        table_stats = df.selectExpr(
            "count(*) AS row_count", f"array({', '.join(stat_exprs)}) AS columns"
        )
        layer, table_name = qualified_name.split(".")
        metadata = {
            "layer": layer,
            "table_name": table_name,
            "description": spark.catalog.getTable(qualified_name).description,
        }
        column_stats = table_stats.selectExpr(
            "row_count", "inline(columns) AS (column_name, data_type, null_count)"
        )
        return column_stats.withColumns(
            {column: F.lit(value) for column, value in metadata.items()}
        )

    return union_all(map(describe_table, PUBLIC_TABLES)).select(
        "layer",
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        "description",
    )


def register_warehouse_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse if needed, register SQL views for every layer, and return the data dictionary."""
    source = Warehouse(spark, source_dir)
    warehouse = source if source.has(catalog.MART) else Warehouse(spark, warehouse_dir)
    if not warehouse.has(catalog.RAW_SALES):
        provenance = {"file_name": F.lit(None), "origin": F.lit("raw")}
        warehouse.commit(
            replace(
                catalog.RAW_SALES,
                read_raw_sales(spark, source_dir).withColumns(provenance),
            )
        )
    if not warehouse.has(catalog.RAW_PLAN):
        provenance = {"file_name": F.lit(None), "workbook": F.lit(None)}
        warehouse.commit(
            replace(
                catalog.RAW_PLAN,
                read_raw_plan(spark, source_dir).withColumns(provenance),
            )
        )
    if not all(map(warehouse.has, PUBLIC_TABLES.values())):
        build_warehouse(
            warehouse,
            warehouse.read(catalog.RAW_SALES),
            warehouse.read(catalog.RAW_PLAN),
        )
    register_tables(warehouse)
    return build_data_dictionary(spark)
