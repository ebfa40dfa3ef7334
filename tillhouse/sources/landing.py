"""Validation rules for loading records from landing CSV files into the raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import cells
from tillhouse.operators.layout import prevent_filter_pushdown
from tillhouse.operators.rows import Schema, union_all
from tillhouse.sources.csv_text import parse_records, with_header
from tillhouse.sources.tables import PLAN_RECORD_COLUMNS, SALES_RECORD_COLUMNS

# Missing-value markers written by spreadsheet and dataframe tools.
NULL_WORDS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_INTEGERS = {"int": cells.INT, "bigint": cells.BIGINT}


@dataclass(frozen=True)
class LandingFileType:
    """A landing file type: its file name prefix, schema and required lineage columns.

    If ``names_workbook`` is set, an optional ``file_name`` column outside the schema is loaded as ``workbook``.
    """

    name: str
    file_prefix: str
    columns: Schema
    lineage: tuple[str, ...]
    needs_every_column: bool
    names_workbook: bool = False

    def matches(self) -> Column:
        """Return a predicate for whether the base name of ``file_name`` starts with this type's prefix."""
        return F.substring_index("file_name", "/", -1).startswith(self.file_prefix)


SALES_FILES = LandingFileType(
    "sales",
    "sales_fact_",
    SALES_RECORD_COLUMNS,
    ("source_sheet", "source_year", "source_row_number"),
    needs_every_column=True,
)
PLAN_FILES = LandingFileType(
    "plan",
    "daily_plan_",
    PLAN_RECORD_COLUMNS,
    ("source_row_number",),
    needs_every_column=False,
    names_workbook=True,
)


def _join_sorted(names: Column) -> Column:
    return F.array_join(F.sort_array(names), "|")


def validate_records(files: DataFrame, file_type: LandingFileType) -> DataFrame:
    """Parse and validate every record in ``files``, adding a rejection ``reason`` that is null for valid records."""
    expected_columns = F.lit(list(file_type.columns))
    files_with_header = with_header(files).withColumns(
        {
            "missing_columns": _join_sorted(F.array_except(expected_columns, "header")),
            "extra_columns": _join_sorted(F.array_except("header", expected_columns)),
        }
    )
    records = parse_records(
        files_with_header,
        (
            [*file_type.columns, "file_name"]
            if file_type.names_workbook
            else file_type.columns
        ),
        NULL_WORDS,
    )
    records = records.withColumns(
        {
            name: _INTEGERS[dtype].value_or_null(name)
            for name, dtype in file_type.columns.items()
            if dtype in _INTEGERS
        }
    )
    lacks_required_columns = F.lit(file_type.needs_every_column) & (
        F.col("missing_columns") != ""
    )
    reason = (
        F.when(lacks_required_columns, F.expr("concat('file lacks ', missing_columns)"))
        .when(F.expr("record_number = 0"), None)
        .when(F.expr("field_count > size(header)"), "surplus fields")
    )
    for name in file_type.lineage:
        reason = reason.when(F.isnull(name), f"no valid {name}")
    return prevent_filter_pushdown(records.withColumn("reason", reason))


def validate_landing_records(files: DataFrame, file_type: LandingFileType) -> DataFrame:
    """Run ``validate_records`` on the landing files whose names match ``file_type``."""
    return validate_records(files.filter(file_type.matches()), file_type)


def accepted_records(records: DataFrame, file_type: LandingFileType) -> DataFrame:
    """Return valid records as raw rows with their source ``file_name``, without deduplicating."""
    workbook_columns = ["file_name AS workbook"] if file_type.names_workbook else []
    accepted = records.filter("record_number > 0 AND reason IS NULL")
    return accepted.selectExpr(
        *workbook_columns, "landing_file AS file_name", *file_type.columns
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rows to quarantine: raw rejected records, plus the header of each file rejected as a whole."""
    rejected = records.filter("reason IS NOT NULL")
    return rejected.selectExpr(
        "landing_file AS file_name", "record_number", "record", "reason"
    )


def build_landing_report(files: DataFrame) -> DataFrame:
    """Return one row per landing file with its type, missing and extra columns, and record counts."""
    reports = [
        validate_landing_records(files, file_type)
        .withColumns(
            {"file_name": F.col("landing_file"), "kind": F.lit(file_type.name)}
        )
        .groupBy("file_name", "kind", "missing_columns", "extra_columns")
        .agg(
            F.expr("count_if(record_number > 0) AS record_count"),
            F.expr(
                "count_if(record_number > 0 AND reason IS NOT NULL) AS rejected_count"
            ),
        )
        for file_type in (SALES_FILES, PLAN_FILES)
    ]
    unmatched_files = files.filter(
        ~(SALES_FILES.matches() | PLAN_FILES.matches())
    ).selectExpr("file_name", "'other' AS kind")
    return union_all([*reports, unmatched_files])
