"""Tests for workbook validation and extraction. All workbooks, including the corrupt ones, are synthetic."""

import csv
import zipfile
from datetime import date, datetime
from pathlib import Path

import pytest
from tests.samples import (
    RawXmlCell,
    make_file_rows,
    make_sheet_row,
    make_upload_sheets,
    write_source,
    build_xlsx,
)
from tillhouse.plans import ingest
from tillhouse.quality.hand_over import extract_then_load_raw
from tillhouse.sources.tables import read_workbook_files
from tillhouse.sources.workbooks import PLAN_HEADERS, SALES_HEADERS, WorkbookLayout
from tillhouse.sources.xlsx import UnreadableWorkbookError, read_sheets
from tillhouse.storage import catalog

EDGE_CASE_TEXTS = [
    'a,"b"',
    '"',
    "back\\",
    '\\"',
    "a\nb",
    "cr\rlf\r\n",
    "end\r",
    "  padded ",
    " ",
    "NA",
    "#x",
    "🍵" * 9000,
]


def write_workbook_source(folder, **workbooks):
    files = {f"{name}.xlsx": content for name, content in workbooks.items()}
    return write_source(folder / "source", workbook_files=make_file_rows(files))


def read_csv_files(warehouse, prefix=""):
    """Return the records of each non-empty landing CSV, scanning the directory as an external reader would."""
    files = []
    for path in Path(warehouse.root, "landing").rglob(f"{prefix}*.csv"):
        with path.open(encoding="utf-8", newline="") as stream:
            files.append(list(csv.DictReader(stream)))
    return list(filter(None, files))


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (450.0, "450"),
        (1e-6, "0.000001"),
        (1e21, "1000000000000000000000"),
        (-0.0, "0"),
        (2**63 - 1, str(2**63 - 1)),
        (RawXmlCell("><v>0.10000000000000001</v>"), "0.1"),
        (RawXmlCell('s="3"><v>12.5</v>'), "12.5"),
        (RawXmlCell('s="2"><v>46054.5</v>'), "2026-02-01 12:00:00"),
        (RawXmlCell('s="1"><v>1</v>'), "1900-01-01 00:00:00"),
        (RawXmlCell('s="1"><v>3501000001</v>'), "3501000001"),
        (datetime(2026, 2, 1, 23, 59, 59, 700000), "2026-02-02 00:00:00"),
        (datetime(2026, 2, 1, 8, 0, 0, 300000), "2026-02-01 08:00:00"),
        (
            RawXmlCell(
                't="inlineStr"><is><r><t>Чай </t></r><r><t>с мёдом</t></r><rPh><t>hint</t></rPh></is>'
            ),
            "Чай с мёдом",
        ),
        (RawXmlCell('t="str"><f>A1</f><v>a_x000D_b</v>'), "a\rb"),
        (RawXmlCell('t="e"><v>#DIV/0!</v>'), "#DIV/0!"),
        (RawXmlCell('t="b"><v>1</v>'), "TRUE"),
        (
            RawXmlCell('t="d" s="1"><v>2026-02-01T12:00:00.700Z</v>'),
            "2026-02-01 12:00:01",
        ),
        (RawXmlCell('t="d"><v>2026-02-01</v>'), "2026-02-01 00:00:00"),
        (RawXmlCell('t="d"><v>08:30:00</v>'), "1899-12-30 08:30:00"),
        (RawXmlCell('t="d"><v>soon</v>'), "soon"),
    ],
)
def test_converts_cell_to_text(cell, text):
    assert read_sheets(build_xlsx({"sheet": [[None, cell]]}), ["sheet"]) == {
        "sheet": [[None, text]]
    }


def test_dates_use_workbook_date_system():
    content = build_xlsx(
        {"sheet": [[RawXmlCell('s="1"><v>1</v>')]]},
        properties='<workbookPr date1904="1"/>',
    )
    assert read_sheets(content, ["sheet"]) == {"sheet": [["1904-01-02 00:00:00"]]}


def test_chunked_parsing_reads_all_rows_of_large_sheet():
    rows = [[f"{number:060d}", str(number)] for number in range(70_000)]
    assert read_sheets(build_xlsx({"sheet": rows}), ["sheet"]) == {"sheet": rows}


def test_corruption_raises_only_unreadable_workbook_error():
    content = build_xlsx(make_upload_sheets([make_sheet_row()]))
    for offset in range(len(content)):
        try:
            read_sheets(
                content[:offset]
                + bytes([content[offset] ^ 0x0C])
                + content[offset + 1 :],
                make_upload_sheets(),
            )
        except UnreadableWorkbookError:
            continue
    with pytest.raises(UnreadableWorkbookError):
        read_sheets(content[:-40], make_upload_sheets())


def test_corrupt_zip_members_do_not_affect_other_workbooks(spark, tmp_path):
    def make_corrupt_workbook(compression):
        content = bytearray(
            build_xlsx(make_upload_sheets([make_sheet_row()]), compression=compression)
        )
        content[70:90] = b"\xff" * 20
        return bytes(content)

    codecs = {
        "deflate": zipfile.ZIP_DEFLATED,
        "bzip2": zipfile.ZIP_BZIP2,
        "lzma": zipfile.ZIP_LZMA,
    }
    source = write_workbook_source(
        tmp_path,
        good=build_xlsx(make_upload_sheets()),
        **{name: make_corrupt_workbook(codec) for name, codec in codecs.items()},
    )
    statuses = {
        row.file_name: row.status
        for row in ingest.check_workbooks(spark, source).collect()
    }
    assert statuses == {
        "good.xlsx": "accepted",
        **{f"{name}.xlsx": "unreadable" for name in codecs},
    }


def test_validates_each_workbook_independently(spark, tmp_path):
    valid_sheets = make_upload_sheets(
        [make_sheet_row(), [], make_sheet_row(), [""]], [["Итого", 5]]
    )
    headers = list(SALES_HEADERS)
    source = write_workbook_source(
        tmp_path,
        good=build_xlsx({"notes": [["x"]], **valid_sheets}),
        bare=build_xlsx({**make_upload_sheets(), "план 02 2026": []}),
        cut=build_xlsx(valid_sheets)[:300],
        sheetless=build_xlsx({"факт 02 2026": [], "Факт 02 2025": []}),
        headless=build_xlsx(
            {
                **valid_sheets,
                "факт 02 2026": [headers[1:]],
                "факт 02 2025": [["Номер чека ", *headers[2:]]],
            }
        ),
    )
    assert sorted(map(tuple, ingest.check_workbooks(spark, source).collect())) == [
        ("bare.xlsx", "accepted", None, 0, 0),
        ("cut.xlsx", "unreadable", None, None, None),
        ("good.xlsx", "accepted", None, 3, 1),
        ("headless.xlsx", "missing_header", "Номер чека|Учетный день", None, None),
        ("sheetless.xlsx", "missing_sheet", "план 02 2026|факт 02 2025", None, None),
    ]


def test_sales_text_round_trips_through_landing_files(spark, tmp_path, warehouse):
    edge_case_rows = [
        make_sheet_row(dish_name=text, net_amount=text) for text in EDGE_CASE_TEXTS
    ]
    sheets = make_upload_sheets([*edge_case_rows, [], [None] * 30 + [1]])
    sheets["факт 02 2025"] = [
        ["Смена", *reversed(SALES_HEADERS), "Блюдо"],
        [1, *reversed(make_sheet_row()), "second"],
    ]
    source = write_workbook_source(tmp_path, a=build_xlsx(sheets), broken=b"")
    prior_year_row, *rows = sorted(
        ingest.prepare_sales_landing(spark, source, warehouse.root).collect()
    )

    assert list(prior_year_row) == ["a.xlsx/факт 02 2025", 2025, 2, *make_sheet_row()]
    assert [row.source_row_number for row in rows] == list(
        range(2, len(EDGE_CASE_TEXTS) + 4)
    )
    assert (
        [row.dish_name for row in rows]
        == [row.net_amount for row in rows]
        == [*EDGE_CASE_TEXTS, None, None]
    )
    files = sorted(read_csv_files(warehouse), key=len)
    assert [{record["source_year"] for record in records} for records in files] == [
        {"2025"},
        {"2026"},
    ]
    assert [record["dish_name"] for record in files[1]] == [*EDGE_CASE_TEXTS, "", ""]
    assert warehouse.read(catalog.REJECTED_WORKBOOKS).collect() == [
        ("broken.xlsx", "unreadable", None)
    ]

    replacement = write_workbook_source(
        tmp_path, b=build_xlsx(make_upload_sheets([make_sheet_row()]))
    )
    assert ingest.prepare_sales_landing(spark, replacement, warehouse.root).count() == 1
    assert len(read_csv_files(warehouse)) == 1


def test_large_sheet_preserves_row_numbers(spark, tmp_path):
    source = write_workbook_source(
        tmp_path,
        long=build_xlsx(
            make_upload_sheets([[None, number] for number in range(2, 12_000)])
        ),
    )
    sales_df = ingest.prepare_sales_landing(spark, source)
    assert (
        sales_df.filter("source_row_number = receipt_number").count()
        == sales_df.count()
        == 11_998
    )


def test_plan_files_preserve_extra_columns_with_headers(spark, tmp_path, warehouse):
    note_headers = [f"note {number}" for number in range(200)]
    headers = [
        "Ресторан",
        "Учетный день",
        None,
        "Ресторан",
        "Ресторан",
        "pickup",
        "Ресторан.1",
        'a,"b"',
        "A",
        "a",
    ]
    narrow_sheet = [
        ["title"],
        headers,
        [1.5, " Итого", "unheaded", *"123456", "x\ny"],
        [],
        [2],
    ]
    wide_sheet = [[], [*PLAN_HEADERS, *note_headers], [None] * 8 + note_headers]
    workbooks = {
        name: build_xlsx({**make_upload_sheets(), "план 02 2026": rows})
        for name, rows in (("a", narrow_sheet), ("b", wide_sheet))
    }
    rows = sorted(
        ingest.prepare_plan_landing(
            spark, write_workbook_source(tmp_path, **workbooks), warehouse.root
        ).collect()
    )

    assert [row[:5] for row in rows] == [
        ("a.xlsx", 3, " Итого", None, "1.5"),
        ("a.xlsx", 4, None, None, None),
        ("a.xlsx", 5, None, None, "2"),
        ("b.xlsx", 3, None, None, None),
    ]
    wide_file, narrow_file = sorted(
        read_csv_files(warehouse, "daily_plan_2026_02"), key=len
    )
    assert list(wide_file[0].items())[10:] == list(zip(note_headers, note_headers))
    extra_headers = [
        "Ресторан.1",
        "Ресторан.2",
        "pickup.1",
        "Ресторан.1.1",
        'a,"b"',
        "A",
        "a",
    ]
    assert list(narrow_file[0].items())[10:] == list(
        zip(extra_headers, [*"123456", "x\ny"])
    )


def test_landing_files_can_be_loaded_in_separate_step(spark, tmp_path, warehouse):
    def make_workbook(sales_row_count, extra_header):
        plan = [[], ["Учетный день", extra_header], ["2026-02-01", 1500]]
        return build_xlsx(
            {
                **make_upload_sheets([make_sheet_row()] * sales_row_count),
                "план 02 2026": plan,
            }
        )

    landing_dir = Path(ingest.get_landing_dir(warehouse))
    landing_dir.mkdir(parents=True)
    (landing_dir / "notes.txt").write_text("not ours")
    for workbooks in (
        {name: make_workbook(2, name) for name in "abc"},
        {"a": make_workbook(3, "avg_check_restaurant")},
    ):
        ingest.extract_workbooks(
            warehouse,
            read_workbook_files(spark, write_workbook_source(tmp_path, **workbooks)),
        )
    assert sorted(map(len, read_csv_files(warehouse))) == [1, 3]
    assert (landing_dir / "notes.txt").read_text() == "not ours"
    assert ingest.load_raw_sales(spark, str(landing_dir)).count() == 3
    assert [
        row.avg_check_restaurant
        for row in ingest.load_raw_plan(spark, str(landing_dir)).collect()
    ] == ["1500"]


def test_reconciles_every_column_from_landing_to_raw(spark, tmp_path):
    plan = [
        [],
        ["Ресторан", "Ресторан", "avg_check_restaurant"],
        [1, 2, "NA"],
        [None, " ", 3],
    ]
    sheets = {
        **make_upload_sheets([make_sheet_row(), [], make_sheet_row(dish_name="NULL")]),
        "план 02 2026": plan,
    }
    rows = extract_then_load_raw(
        spark,
        write_workbook_source(tmp_path, **{"юг/a": build_xlsx(sheets), "broken": b""}),
    ).collect()
    assert len(rows) == 12 + 8 + 2 and {row.file_name for row in rows} == {"юг/a.xlsx"}
    assert {row[1:] for row in rows} >= {
        ("факт 02 2026", "dish_name", 3, 2, 3, 1),
        ("план 02 2026", "restaurant", 2, 1, 2, 1),
        ("план 02 2026", "pickup", 2, 0, 2, 0),
        ("план 02 2026", "Ресторан.1", 2, 2, 2, None),
        ("план 02 2026", "avg_check_restaurant", 2, 2, 2, 1),
    }


def test_reads_workbooks_from_directory_with_custom_month(spark, tmp_path, warehouse):
    ingest.prepare_sales_landing(
        spark,
        write_workbook_source(
            tmp_path, february=build_xlsx(make_upload_sheets([make_sheet_row()]))
        ),
        warehouse.root,
    )
    sheets = {
        name.replace("02 20", "11 20"): rows
        for name, rows in make_upload_sheets([make_sheet_row()]).items()
    }
    folder = tmp_path / "выгрузка 1"
    (folder / "юг").mkdir(parents=True)
    (folder / "юг" / "кафе 100%.xlsx").write_bytes(build_xlsx(sheets))
    november_layout = WorkbookLayout.for_month(2026, 11)
    [row] = ingest.prepare_sales_landing(
        spark, str(folder), warehouse.root, november_layout
    ).collect()
    assert row.source_sheet == "юг/кафе 100%.xlsx/факт 11 2026"
    assert (
        len(read_csv_files(warehouse, "sales_fact_2026_02"))
        == len(read_csv_files(warehouse, "sales_fact_2026_11"))
        == 1
    )


def test_validation_row_counts_match_extracted_rows(spark, medium_source):
    accepted = (
        ingest.check_workbooks(spark, medium_source)
        .filter("status = 'accepted'")
        .collect()
    )
    assert (
        ingest.prepare_sales_landing(spark, medium_source).count()
        == sum(row.sales_rows for row in accepted)
        > 0
    )
    assert (
        ingest.prepare_plan_landing(spark, medium_source).count()
        == sum(row.plan_rows for row in accepted)
        > 0
    )
