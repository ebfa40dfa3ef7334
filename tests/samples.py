"""Builders for test input rows and files. All data, including the malformed cells, is synthetic."""

from __future__ import annotations

import csv
import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unicodedata import normalize
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import tables
from tillhouse.sources.workbooks import PLAN_HEADERS, SALES_HEADERS

LOADED_AT = datetime(2026, 2, 2, 5, tzinfo=timezone.utc)
NBSP = "\N{NO-BREAK SPACE}"
SCHEMAS = {
    "raw_receipt_lines": tables.RAW_SALES_COLUMNS,
    "resent_receipt_lines": tables.RAW_SALES_COLUMNS,
    "withdrawn_receipt_lines": tables.WITHDRAWAL_COLUMNS,
    "raw_daily_plan": tables.RAW_PLAN_COLUMNS,
    "order_type_channels": {"order_type_name": "string", "plan_channel": "string"},
    "workbook_files": tables.WORKBOOK_FILE_COLUMNS,
    "landing_files": tables.LANDING_FILE_COLUMNS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_sales_row(row_number: int, **overrides: object) -> dict:
    """Build a raw sales row for one soup on receipt 1 of 1 February 2026, with optional column overrides."""
    return {
        "source_sheet": "r1/факт 02 2026",
        "source_year": 2026,
        "source_row_number": row_number,
        "accounting_date": "2026-02-01",
        "receipt_number": "1",
        "opened_at": "2026-02-01 12:00:00",
        "opened_hour": "12",
        "closed_at": "2026-02-01 13:00:00",
        "closed_hour": "13",
        "dish_name": "Суп",
        "category_name": "Супы",
        "order_type_name": "В зале",
        "dish_qty": "1",
        "guest_qty": "2",
        "net_amount": "100",
        "loaded_at": LOADED_AT,
        **overrides,
    }


def make_plan_row(
    row_number: int, plan_date: str | None, planned: str | None, **overrides: object
) -> dict:
    return {
        "source_row_number": row_number,
        "accounting_date": plan_date,
        "planned_total_amount": planned,
        "loaded_at": LOADED_AT,
        **overrides,
    }


def make_file_rows(contents: Mapping[str, str | bytes]) -> list[dict]:
    """Build one row per file, with arrival times one hour apart."""
    return [
        {
            "file_name": name,
            "content": content,
            "arrived_at": LOADED_AT + timedelta(hours=index),
        }
        for index, (name, content) in enumerate(contents.items())
    ]


def make_sales_csv(rows: Iterable[dict]) -> str:
    """Serialise raw rows as the CSV content of a sales landing file."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, tables.SALES_RECORD_COLUMNS, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "raw_receipt_lines"
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_source(source_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows.get(table_name, [])),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def make_edge_case_sales(count: int, seed: int) -> list[dict]:
    """Generate sales rows from low-cardinality values to force shared dates, offsetting amounts, ties and key collisions."""
    rng = random.Random(seed)
    timestamps = [
        "2026-03-08 02:30:00",
        "2026-03-08T02:30",
        "2025-11-02 01:30:00.250",
        "2026-02-01 23:59:59.999999 ",
    ]
    timestamps += [
        "2026-02-02",
        "2026-02-02 04:00:00",
        "2026-02-02 08:00:00.000001",
        None,
        " 2026-02-01",
        "01.02.2026",
    ]
    dates = [
        "2026-01-31",
        "2026-02-01 00:00:00",
        "2026-02-28",
        "2025-02-02",
        "2024-02-29",
        "2026-03-01",
        None,
        "",
    ]
    receipt_numbers = [
        "900",
        " 007",
        "7",
        "+8",
        "-3",
        "0",
        None,
        *map(str, [2**22 - 1, 2**22 + 2, 2**63 - 1, *range(20, 50)]),
    ]
    receipts = [
        {
            "source_year": rng.choice([2025, 2026]),
            "receipt_number": rng.choice(receipt_numbers),
            "opened_at": rng.choice(timestamps),
        }
        for _ in range(count // 5)
    ]
    name_variants = ["Чай", "чай", normalize("NFD", "Чай"), "Чаи", "Ча"]
    values_by_column = {
        "source_sheet": ["x1/факт 02 2026", "x1/extra", "no folder 01 2026", "/"],
        "accounting_date": dates,
        "closed_at": timestamps,
        "opened_hour": ["2", " 23 ", "", None],
        "dish_name": [
            *name_variants,
            " Суп ",
            NBSP,
            "\t- лёд",
            "– соус",
            "🍵",
            "",
            None,
        ],
        "category_name": ["Супы", "Супы", "супы", "допы", "Стафф", "*", "", None],
        "order_type_name": [
            "В зале",
            "в зале",
            "Банкет в зале",
            "Свой курьер",
            "",
            None,
        ],
        "dish_qty": ["1", "1", "-1", "0", "0", "", "0,333", "0.00004"],
        "guest_qty": ["2", "2", "0", "-1", None],
        "net_amount": [
            "100",
            "100.0",
            "-100",
            "0",
            None,
            "1e-06",
            "12,00005",
            "-.00005",
            "9999999999.9999",
        ],
    }
    malformed_values = {
        "accounting_date": "2026-02-30",
        "closed_at": "2026-02-01 24:00",
        "opened_hour": "8 ч",
        "net_amount": "1 0",
    }
    rows = []
    for index in range(count):
        overrides = {
            column: rng.choice(values) for column, values in values_by_column.items()
        }
        overrides |= receipts[0] if index % 3 == 0 else rng.choice(receipts)
        overrides |= dict(
            rng.sample(sorted(malformed_values.items()), rng.choice([0] * 30 + [1, 2]))
        )
        rows.append(
            make_sales_row(
                index * 1000,
                **overrides,
                loaded_at=LOADED_AT + timedelta(hours=rng.choice([-50, -5, -3, 200])),
            )
        )
    return rows + rng.choices(rows, k=count // 10)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_rows = make_edge_case_sales(900, seed)
    resent_by_key = {}
    for sampled_row in rng.sample(raw_rows, 150):
        target_row = rng.choice(raw_rows)
        version_key = {
            "source_sheet": target_row["source_sheet"],
            "source_row_number": target_row["source_row_number"]
            + rng.choice([0, 0, 0, 1]),
            "loaded_at": target_row["loaded_at"]
            + timedelta(days=rng.choice([-1, 0, 1, 2])),
        }
        resent_by_key[tuple(version_key.values())] = sampled_row | version_key
    plan_rows = [
        make_plan_row(70_000, "2024-02-29", "0", restaurant="0"),
        make_plan_row(
            70_001,
            "2026-02-28",
            " 10,00005",
            pickup="10",
            avg_check_restaurant="много",
            avg_guest_banquet="1e3",
        ),
        make_plan_row(
            70_002, "2026-02-28", "20", loaded_at=LOADED_AT - timedelta(days=1)
        ),
        make_plan_row(70_003, "2026-13-01", "5", delivery="?"),
        make_plan_row(140_000, "Итого", "30.01"),
        make_plan_row(140_001, " Всего ", None),
        make_plan_row(140_002, "Итого 2026", "1"),
        make_plan_row(140_003, "2027-05-31", None),
    ]
    withdrawals = [
        row | {"loaded_at": row["loaded_at"] + timedelta(days=rng.choice([-1, 0, 1]))}
        for row in rng.choices(raw_rows, k=80)
        + rng.choices([*resent_by_key.values()], k=40)
        + [make_sales_row(7)]
    ]
    return {
        "raw_receipt_lines": raw_rows,
        "resent_receipt_lines": [*resent_by_key.values()] * 2,
        "withdrawn_receipt_lines": withdrawals,
        "raw_daily_plan": plan_rows,
    }


class RawXmlCell(str):
    """A cell's XML attributes and content, written verbatim."""


def _render_cell(address: str, value: object, shared_strings: list[str]) -> str:
    if isinstance(value, RawXmlCell):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, str):
        shared_strings.append(value)
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
    if isinstance(value, datetime):
        return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def build_xlsx(
    sheets: Mapping[str, Sequence[Sequence[object]]],
    properties: str = "",
    compression: int = 0,
) -> bytes:
    """Build an XLSX file. Style 1 is a built-in date format, 2 a custom one, and 3 a number format with literal text."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []
    parts, sheets_xml = {}, ""
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = ""
        for row_number, row in enumerate(rows, start=1):
            values_by_address = {
                f"{_column_letters(col_index)}{row_number}": value
                for col_index, value in enumerate(row)
                if value is not None
            }
            cells = [
                _render_cell(address, value, shared_strings)
                for address, value in values_by_address.items()
            ]
            rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>' if cells else ""
        part_name = f"sheet{len(sheets) - index}"
        parts[part_name] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="{part_name}"/>'
        )
    strings_xml = "".join(
        f"<si><t>{escape(text, {chr(13): '&#13;'})}</t></si>" for text in shared_strings
    )
    parts["sharedStrings"] = f"<sst {main_xmlns}>{strings_xml}</sst>"
    parts["styles"] = (
        f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd.mm.yyyy hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
        '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
    )
    rels_xml = "".join(
        f'<Relationship Id="{name}" Type="{rels_ns}/{"worksheet" if "sheet" in name else name}" Target="{name}.xml"/>'
        for name in parts
    )
    parts["workbook"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for name, text in parts.items():
            archive.writestr(f"xl/{name}.xml", text)
    return buffer.getvalue()


def make_sheet_row(**overrides: object) -> list[object]:
    """Return the twelve cell values from ``make_sales_row`` in sales header order."""
    row = make_sales_row(0, **overrides)
    return [row[column] for column in SALES_HEADERS.values()]


def make_upload_sheets(
    sales: Sequence[Sequence] = (), plan: Sequence[Sequence] = ()
) -> dict[str, list]:
    """Build the three sheets of a valid workbook, adding the given rows to the 2026 sales and plan sheets."""
    return {
        "план 02 2026": [[], list(PLAN_HEADERS), *plan],
        "факт 02 2026": [list(SALES_HEADERS), *sales],
        "факт 02 2025": [list(SALES_HEADERS)],
    }
