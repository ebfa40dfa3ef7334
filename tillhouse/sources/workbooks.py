"""Validate uploaded workbooks and extract their sales and plan sheets.

Python only parses cells, one workbook at a time in each task. Validation, header mapping and lineage are
Spark expressions. Every chunk includes its workbook's headers, so no join or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse.operators.rows import conform_to_schema
from tillhouse.sources.csv_text import field_at, header_positions
from tillhouse.sources.tables import SALES_RECORD_COLUMNS
from tillhouse.sources.xlsx import UnreadableWorkbookError, read_sheets

# Mappings from sheet header to warehouse column name.
SALES_HEADERS = {
    "Учетный день": "accounting_date",
    "Номер чека": "receipt_number",
    "Время открытия": "opened_at",
    "Час открытия": "opened_hour",
    "Время закрытия": "closed_at",
    "Час закрытия": "closed_hour",
    "Блюдо": "dish_name",
    "Категория блюда": "category_name",
    "Тип заказа": "order_type_name",
    "Количество блюд": "dish_qty",
    "Количество гостей": "guest_qty",
    "Сумма со скидкой, р.": "net_amount",
}
PLAN_HEADERS = {
    "Учетный день": "accounting_date",
    "План на день": "planned_total_amount",
    "Ресторан": "restaurant",
    "БАНКЕТ НАШ": "banquet_own",
    "Банкет C&B": "banquet_cb",
    "Агрегатор": "aggregator",
    "Самовывоз": "pickup",
    "Доставка": "delivery",
}
PLAN_LANDING_COLUMNS = {
    "file_name": "string",
    "source_row_number": "bigint",
    **dict.fromkeys(PLAN_HEADERS.values(), "string"),
}

_ROWS_PER_CHUNK = 5_000
_CHUNK_SCHEMA = """file_name string,
            sheets map<string, struct<header: array<string>, row_count: bigint>>,
            sheet_name string, first_row bigint, rows array<array<string>>"""


@dataclass(frozen=True)
class WorkbookLayout:
    """The sheets that a workbook must have: sales sheets with their years, and one plan sheet."""

    sales_sheets: Mapping[str, int]
    plan_sheet: str
    sales_header_row: int = 1
    plan_header_row: int = 2

    @classmethod
    def for_month(cls, year: int, month: int) -> WorkbookLayout:
        """Return the layout of a monthly upload: the month's sales, its prior-year sales and its plan."""
        return cls(
            {f"факт {month:02d} {y}": y for y in (year, year - 1)},
            f"план {month:02d} {year}",
        )

    @property
    def header_rows(self) -> dict[str, int]:
        """The 1-based header row number of each sheet."""
        return {
            **dict.fromkeys(self.sales_sheets, self.sales_header_row),
            self.plan_sheet: self.plan_header_row,
        }


DEFAULT_LAYOUT = WorkbookLayout.for_month(2026, 2)


def unpack_workbooks(
    files_df: DataFrame, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse workbooks into bounded chunks, with the validation result in the ``status`` and ``missing`` columns.

    Each workbook yields one metadata chunk with a null ``sheet_name``, followed by chunks of its sheets' data rows.
    """
    header_rows = layout.header_rows
    schema = to_arrow_schema(DataType.fromDDL(_CHUNK_SCHEMA))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                for chunk in _iter_chunks(content.as_py(), header_rows):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_name": name.as_py(), **chunk}], schema
                    )

    return _add_status(
        files_df.select("file_name", "content").mapInArrow(
            parse_batches, _CHUNK_SCHEMA
        ),
        layout,
    )


def _iter_chunks(content: bytes, header_rows: Mapping[str, int]) -> Iterator[dict]:
    try:
        sheets = read_sheets(content, header_rows)
    except UnreadableWorkbookError:
        yield {"sheets": None}
        return
    metadata = {}
    for name, rows in sheets.items():
        header_row = header_rows[name]
        metadata[name] = {
            "header": rows[header_row - 1] if len(rows) >= header_row else [],
            "row_count": len(rows[header_row:]),
        }
    yield {"sheets": metadata}
    for name, rows in sheets.items():
        for start in range(header_rows[name], len(rows), _ROWS_PER_CHUNK):
            chunk_rows = rows[start : start + _ROWS_PER_CHUNK]
            yield {
                "sheets": metadata,
                "sheet_name": name,
                "first_row": start + 1,
                "rows": chunk_rows,
            }


def _add_status(chunks_df: DataFrame, layout: WorkbookLayout) -> DataFrame:
    sheets = F.col("sheets")
    expected = F.lit(list(SALES_HEADERS))
    missing_sheets = F.array_except(F.lit(list(layout.header_rows)), F.map_keys(sheets))
    missing_headers = F.concat(
        *(
            F.array_except(expected, sheets[name]["header"])
            for name in layout.sales_sheets
        )
    )
    is_missing_sheet = F.size(missing_sheets) > 0
    is_missing_header = F.size(missing_headers) > 0
    status = (
        F.when(sheets.isNull(), "unreadable")
        .when(is_missing_sheet, "missing_sheet")
        .when(is_missing_header, "missing_header")
        .otherwise("accepted")
    )
    missing = F.when(is_missing_sheet, missing_sheets).when(
        is_missing_header, F.array_distinct(missing_headers)
    )
    return chunks_df.withColumns(
        {"status": status, "missing": F.array_join(F.sort_array(missing), "|")}
    )


def build_workbook_report(
    chunks_df: DataFrame, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per workbook, with either its rejection reason or its sales and plan row counts."""

    def count_rows(sheet_names: Iterable[str]) -> Column:
        return F.when(
            F.col("status") == "accepted",
            sum(F.col("sheets")[name]["row_count"] for name in sheet_names),
        )

    return chunks_df.where("sheet_name IS NULL").select(
        "file_name",
        "status",
        "missing",
        count_rows(layout.sales_sheets).alias("sales_rows"),
        count_rows([layout.plan_sheet]).alias("plan_rows"),
    )


def _accepted_chunks(
    chunks_df: DataFrame, sheet_names: Iterable[str], headers: Iterable[str]
) -> DataFrame:
    header = F.expr("sheets[sheet_name].header")
    accepted_df = chunks_df.where(
        (F.col("status") == "accepted") & F.col("sheet_name").isin(*sheet_names)
    )
    return accepted_df.withColumns(
        {"header": header, "positions": header_positions(header, headers)}
    )


def _explode_numbered_rows(chunks_df: DataFrame) -> DataFrame:
    exploded_df = chunks_df.select("*", F.posexplode("rows").alias("offset", "fields"))
    return exploded_df.withColumn("source_row_number", F.expr("first_row + offset"))


def sales_sheet_rows(
    chunks_df: DataFrame, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the sales rows of accepted workbooks, with warehouse column names and lineage columns."""
    years = F.map_from_arrays(
        F.lit(list(layout.sales_sheets)), F.lit(list(layout.sales_sheets.values()))
    )
    sales_df = _explode_numbered_rows(
        _accepted_chunks(chunks_df, layout.sales_sheets, SALES_HEADERS)
    ).withColumns(
        {
            "source_sheet": F.concat_ws("/", "file_name", "sheet_name"),
            "source_year": years[F.col("sheet_name")],
            **{
                column: field_at(index)
                for index, column in enumerate(SALES_HEADERS.values())
            },
        }
    )
    return conform_to_schema(sales_df, SALES_RECORD_COLUMNS)


def _deduplicate_headers(headers: Column) -> Column:
    """Append the first unused suffix ('.1', '.2', ...) to each duplicate or reserved header name."""
    reserved = F.lit([*PLAN_LANDING_COLUMNS, *PLAN_HEADERS])

    def append_unique_name(names: Column, header: Column) -> Column:
        used = F.concat(reserved, names)
        suffixed = F.transform(
            used, lambda _, index: F.concat_ws(".", header, index + 1)
        )
        first_unused = F.array_except(suffixed, used)[0]
        return F.array_append(
            names,
            F.when(F.array_contains(used, header), first_unused).otherwise(header),
        )

    return F.aggregate(headers, F.array().cast("array<string>"), append_unique_name)


def plan_sheet_rows(
    chunks_df: DataFrame, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return accepted workbooks' plan rows: mapped columns, then other named columns as name and value arrays."""
    named_positions = "filter(transform(header, (name, index) -> index + 1), p -> header[p - 1] IS NOT NULL)"
    plan_chunks_df = (
        _accepted_chunks(chunks_df, [layout.plan_sheet], PLAN_HEADERS)
        .withColumn("further", F.expr(f"array_except({named_positions}, positions)"))
        .withColumn(
            "further_names",
            _deduplicate_headers(F.expr("transform(further, p -> header[p - 1])")),
        )
    )
    return _explode_numbered_rows(plan_chunks_df).select(
        "file_name",
        "source_row_number",
        *(
            field_at(index).alias(column)
            for index, column in enumerate(PLAN_HEADERS.values())
        ),
        "further_names",
        F.expr("transform(further, p -> get(fields, p - 1)) AS further_values"),
    )
