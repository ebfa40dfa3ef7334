"""Audits of incoming data: raw value quality, timeliness and reconciliation across layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import cells
from tillhouse.functions.dates import year_month, utc_date
from tillhouse.functions.keys import extract_restaurant
from tillhouse.functions.measures import TOTAL_TYPE, safe_divide, total, sum_where
from tillhouse.model.blocks import sum_in_blocks
from tillhouse.model.inputs import read_raw_rows, read_typed_lines
from tillhouse.model.lines import (
    SALES_CELLS,
    add_keys,
    deduplicate_lines,
    typed_columns,
)
from tillhouse.model.plan import PLAN_CELLS
from tillhouse.model.staging import attach_version_flags
from tillhouse.model.versions import VERSION_COLUMNS
from tillhouse.operators.layout import allow_skew_split
from tillhouse.operators.rows import latest_per_key, union_all
from tillhouse.sources.tables import (
    SALES_CELL_NAMES,
    SHEET_ROW_KEY,
    read_raw_plan,
    read_resent_sales,
)
from tillhouse.storage.catalog import MALFORMED_VALUES
from tillhouse.storage.warehouse import Warehouse, replace


def list_malformed_values(raw_sales: DataFrame, raw_plan: DataFrame) -> DataFrame:
    """Return one row per unparseable cell in either raw table, with its source location and untrimmed value."""
    sources = (
        ("raw_receipt_lines", raw_sales, SALES_CELLS),
        ("raw_daily_plan", raw_plan.withColumn("source_sheet", F.lit("")), PLAN_CELLS),
    )
    return union_all(
        df.filter(cells.any_malformed(cell_types)).select(
            F.lit(table_name).alias("source_table"),
            *SHEET_ROW_KEY,
            F.inline(cells.malformed_cells(cell_types)),
        )
        for table_name, df, cell_types in sources
    ).distinct()


def quarantine_malformed_values(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return all unparseable cells so that they can be fixed at the source."""
    warehouse = Warehouse(spark, warehouse_dir)
    malformed_values = list_malformed_values(
        read_raw_rows(spark, source_dir), read_raw_plan(spark, source_dir)
    )
    warehouse.commit(replace(MALFORMED_VALUES, malformed_values))
    return warehouse.read(MALFORMED_VALUES)


def reconcile(raw_sales: DataFrame) -> DataFrame:
    """Count duplicate, malformed, excluded, undated and fact rows per sheet, and sum the staged net amounts.

    Malformed rows and duplicate counts are carried through the same plan, so the raw table is scanned only once.
    """
    typed_lines = add_keys(
        raw_sales.withColumns(
            {"is_malformed": cells.any_malformed(SALES_CELLS), **typed_columns()}
        )
    )
    occurrences = typed_lines.selectExpr(
        *SHEET_ROW_KEY, *VERSION_COLUMNS, "net_amount", "is_malformed", "1L AS count"
    )
    line_counts = sum_in_blocks(occurrences, raw_sales, "count")
    row_status = F.expr(
        """CASE WHEN is_malformed THEN 'malformed' WHEN exclude_from_marts THEN 'excluded'
                WHEN accounting_date IS NULL THEN 'undated' ELSE 'fact' END"""
    )
    staged_statuses = ("excluded", "undated", "fact")
    # Referencing the count on both sides of the join keeps their plans identical, so Spark reuses the shuffle.
    staged_lines = line_counts.filter("NOT is_malformed AND count > 0")
    return (
        attach_version_flags(line_counts, staged_lines)
        .groupBy("source_sheet")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            *(
                F.count_if(row_status == status).alias(f"{status}_rows")
                for status in ("malformed", *staged_statuses)
            ),
            sum_where(row_status != "malformed", "net_amount").alias("staged_amount"),
            *(
                sum_where(row_status == status, "net_amount").alias(f"{status}_amount")
                for status in staged_statuses
            ),
        )
    )


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each sheet's row counts and amounts from the raw layer to the line fact table."""
    return reconcile(read_raw_rows(spark, source_dir))


def profile_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Compute null, blank, padded and distinct counts, maximum length and most frequent value per string column.

    All metrics are derived from one frequency table, built in a single pass over all columns.
    """
    frequencies = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    count_conditions = {
        "row_count": "true",
        "null_count": "value IS NULL",
        "blank_count": "trim(value) = ''",
        "padded_count": "trim(value) NOT IN ('', value)",
    }
    return (
        union_all([frequencies, column_names_df])
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
            F.expr(
                "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .withColumns(
            {"top_value": F.col("top.value"), "top_count": -F.col("top.rarity")}
        )
        .drop("top")
    )


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the raw sales columns before type casting."""
    return profile_columns(read_raw_rows(spark, source_dir), SALES_CELL_NAMES)


def summarise_arrival_delays(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and net amounts by restaurant, month and arrival delay bucket.

    The delay is the number of days from the accounting date to the load date. Undated lines are excluded.
    """
    delay_class = F.expr(
        """CASE WHEN delay < 0 THEN 'early' WHEN delay <= 1 THEN 'on_time'
                WHEN delay <= 7 THEN 'within_week' ELSE 'later' END"""
    )
    monthly_line_count = F.sum("line_count").over(
        Window.partitionBy("restaurant", "accounting_month")
    )
    return (
        lines.filter("accounting_date IS NOT NULL")
        .withColumn("delay", F.datediff(utc_date("loaded_at"), "accounting_date"))
        .groupBy(
            extract_restaurant("source_sheet").alias("restaurant"),
            year_month("accounting_date").alias("accounting_month"),
            delay_class.alias("delay_class"),
        )
        .agg(
            F.count("*").alias("line_count"),
            total("net_amount").alias("net_amount"),
            F.max("delay").alias("max_delay_days"),
        )
        .withColumn("line_share", safe_divide("line_count", monthly_line_count))
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile late-arriving data per restaurant to help decide when daily totals can be treated as complete."""
    raw_sales = read_raw_rows(spark, source_dir)
    return summarise_arrival_delays(
        deduplicate_lines(raw_sales, "accounting_date", "loaded_at", "net_amount")
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return groups of typed lines that differ only in row number, with the net amount added by the duplicates."""
    duplicate_groups = (
        lines.groupBy("source_sheet", "source_year", *SALES_CELL_NAMES)
        .agg(
            F.min("source_row_number").alias("source_row_number"),
            F.max("source_row_number").alias("last_row_number"),
            F.count_distinct("source_row_number").alias("copies"),
        )
        .filter("copies > 1")
    )
    return add_keys(duplicate_groups).selectExpr(
        "source_sheet",
        "source_row_number AS first_row_number",
        "last_row_number",
        "copies",
        "receipt_nk",
        "accounting_date",
        "dish_name",
        "net_amount",
        f"CAST(net_amount * (copies - 1) AS {TOTAL_TYPE}) AS surplus_amount",
    )


def repeated_line_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report identical lines on different rows of a sheet, which may have been entered or exported twice."""
    return find_duplicate_lines(read_typed_lines(spark, source_dir))


def find_changed_cells(raw_sales: DataFrame, resent_sales: DataFrame) -> DataFrame:
    """Return one row per cell that differs between a raw row and the latest resent version that supersedes it."""

    def pack_cells(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *SHEET_ROW_KEY, F.struct(*SALES_CELL_NAMES, "loaded_at").alias(struct_name)
        )

    old_rows = pack_cells(
        allow_skew_split(
            raw_sales.join(resent_sales, list(SHEET_ROW_KEY), "left_semi")
        ),
        "old",
    ).distinct()
    new_rows = pack_cells(
        latest_per_key(resent_sales, SHEET_ROW_KEY, ["loaded_at"]), "new"
    )
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in SALES_CELL_NAMES
    )
    return (
        old_rows.join(new_rows, list(SHEET_ROW_KEY))
        .filter("new.loaded_at >= old.loaded_at")
        .selectExpr(
            *SHEET_ROW_KEY,
            f"stack({len(SALES_CELL_NAMES)}, {stack_args}) AS (column_name, old_value, new_value)",
            "new.loaded_at AS resent_at",
        )
        .filter("NOT old_value <=> new_value")
    )


def resent_cell_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return an audit trail of the cells changed by re-exports, with their old and new values."""
    return find_changed_cells(
        read_raw_rows(spark, source_dir), read_resent_sales(spark, source_dir)
    )
