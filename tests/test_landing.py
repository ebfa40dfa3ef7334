"""Test CSV landing file ingestion against Python's CSV reader. The malformed files are synthetic."""

import csv
import io
import random
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql_definition
from tests.samples import (
    LOADED_AT,
    make_file_rows,
    create_df,
    make_sales_row,
    make_sales_csv,
    write_source,
)
from tillhouse.plans import ingest
from tillhouse.reports.plan_fact import restaurant_plan_fact
from tillhouse.sources.csv_text import parse_records, with_header
from tillhouse.sources.landing import NULL_WORDS, PLAN_FILES, SALES_FILES
from tillhouse.sources.tables import SALES_RECORD_COLUMNS, read_landing_files
from tillhouse.storage import catalog
from tillhouse.streaming.ingest import stream_landing_ingest

BOM = "\N{BYTE ORDER MARK}"
SALES_HEADER = ",".join(SALES_RECORD_COLUMNS)
EDGE_CASE_FILES = {
    "a/sales_fact_1.csv": (
        f'{BOM}\r\n{SALES_HEADER},dish_name\r\ns,2026,2,NA, NA ,"",,,,"a,""b""\r\n\r\nc"\r\n\r\n{SALES_HEADER}\r\n'
        f's,2026,3\ns,2026,3\ns,2026,4{"," * 14}\nNULL,2026,5\ns,2026.0,6\ns,2026,\n \ns,2026,7,5" pie,"open'
    ),
    "a/b/sales_fact_short.csv": "source_sheet,source_year,source_row_number,Смена,,Смена\ns,2026,2\n",
    "sales_fact_empty.csv": "",
    "a/sales_fact_header.csv": SALES_HEADER,
    "a/daily_plan_1.csv": f'{BOM}"pickup",source_row_number,Чек\n1,3,9\n,4\nn/a,x\n1,5,9,9\n1,3,9',
    "b/daily_plan_unnumbered.csv": "accounting_date\n2026-02-01\n",
    "sales_fact_/readme.csv": "a,b\n1,2\n",
}


def reference_parse_file(content, kind):
    """Parse a file with Python's CSV reader and return its header, accepted rows and total record count."""
    header, *records = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix(BOM), newline=""))
        if row
    ] or [[]]
    accepted = []
    for fields in records:
        by_name = dict(reversed(list(zip(header, fields))))
        row = {
            name: None if by_name.get(name) in ("", *NULL_WORDS) else by_name.get(name)
            for name in kind.columns
        }
        for name in {"source_year", "source_row_number"} & set(row):
            row[name] = (
                int(row[name]) if re.fullmatch(r"\d+", row[name] or "") else None
            )
        has_valid_header = set(kind.columns) <= set(header) or kind is PLAN_FILES
        if (
            has_valid_header
            and len(fields) <= len(header)
            and None not in map(row.get, kind.lineage)
        ):
            accepted.append(tuple(row.values()))
    return header, accepted, len(records)


def filter_files_by_kind(files, kind):
    return {
        name: content
        for name, content in files.items()
        if name.split("/")[-1].startswith(kind.file_prefix)
    }


def reference_rows(files, kind):
    return [
        (name, *row)
        for name, content in filter_files_by_kind(files, kind).items()
        for row in reference_parse_file(content, kind)[1]
    ]


def count_rows(rows):
    return Counter(map(tuple, rows))


@pytest.fixture(scope="module")
def files(medium_source):
    file_rows = pq.read_table(f"{medium_source}/landing_files.parquet").to_pylist()
    return {row["file_name"]: row["content"] for row in file_rows} | EDGE_CASE_FILES


@pytest.fixture(scope="module")
def source(files, tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("landing"), landing_files=make_file_rows(files)
    )


def test_parser_matches_csv_reader_on_random_text(spark):
    rng = random.Random(1)
    tokens = ['"', '""', ",", "\n", "\r\n", "я", " ", "\\"]
    texts = {
        str(number): "x,y,z\n" + "".join(rng.choices(tokens, k=30))
        for number in range(300)
    }
    texts["long"] = 'x,y,z\n"' + 'a""\n' * 30_000 + '",' + "b," * 30_000
    records_df = parse_records(
        with_header(create_df(spark, make_file_rows(texts), "landing_files")), "xyz"
    )
    expected = [
        (name, number, len(row), *((field or None) for field in (row + ["", ""])[:3]))
        for name, text in texts.items()
        for number, row in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]
    actual = records_df.select(
        "landing_file", "record_number", "field_count", *"xyz"
    ).collect()
    assert count_rows(actual) == count_rows(expected)


def test_sales_records_are_loaded_or_quarantined(spark, files, source, warehouse):
    loaded = ingest.load_raw_sales(spark, source, warehouse.root).collect()
    assert count_rows(loaded) == count_rows(
        row[1:] for row in reference_rows(files, SALES_FILES)
    )
    assert warehouse.read(catalog.RAW_SALES).filter("loaded_at IS NULL").isEmpty()
    rejected = sorted(warehouse.read(catalog.REJECTED_SALES_RECORDS).collect())
    assert [
        row.reason for row in rejected if row.file_name == "a/sales_fact_1.csv"
    ] == [
        "no valid source_year",
        "surplus fields",
        "no valid source_sheet",
        "no valid source_year",
        "no valid source_row_number",
        "no valid source_year",
    ]
    rejected_files = {row.file_name for row in rejected if row.record_number == 0}
    assert rejected_files & set(EDGE_CASE_FILES) == {
        "a/b/sales_fact_short.csv",
        "sales_fact_empty.csv",
    }


def test_plan_records_are_loaded_with_missing_columns_as_null(spark, files, source):
    assert count_rows(ingest.load_raw_plan(spark, source).collect()) == count_rows(
        reference_rows(files, PLAN_FILES)
    )


def test_validation_report_covers_every_file(spark, files, source):
    expected = {name: (name, "other", None, None, None, None) for name in files}
    for kind in (SALES_FILES, PLAN_FILES):
        for name, content in filter_files_by_kind(files, kind).items():
            header, accepted, count = reference_parse_file(content, kind)
            missing = set(kind.columns) - set(header)
            extra = set(header) - set(kind.columns)
            schema_diff = ("|".join(sorted(missing)), "|".join(sorted(extra)))
            expected[name] = (
                name,
                kind.name,
                *schema_diff,
                count,
                count - len(accepted),
            )
    assert count_rows(
        ingest.check_landing_files(spark, source).collect()
    ) == count_rows(expected.values())


def test_stream_ingests_each_file_exactly_once_across_runs(
    spark, tmp_path, files, source, warehouse
):
    initial_source = write_source(
        tmp_path / "first", landing_files=make_file_rows(files)[::2]
    )
    stream_landing_ingest(spark, initial_source, warehouse.root)
    for _ in range(2):
        loaded = stream_landing_ingest(spark, source, warehouse.root).collect()
        assert count_rows(loaded) == count_rows(reference_rows(files, SALES_FILES))
    assert warehouse.mark("stream/landing_ingest") == 5
    assert not warehouse.read(catalog.REJECTED_SALES_RECORDS).isEmpty()


def test_loads_landing_files_from_directory(spark, tmp_path):
    for name, content in EDGE_CASE_FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    expected_sales = count_rows(
        row[1:] for row in reference_rows(EDGE_CASE_FILES, SALES_FILES)
    )
    assert (
        count_rows(ingest.load_raw_sales(spark, str(tmp_path)).collect())
        == expected_sales
    )
    assert count_rows(
        ingest.load_raw_plan(spark, str(tmp_path)).collect()
    ) == count_rows(reference_rows(EDGE_CASE_FILES, PLAN_FILES))


def test_files_of_another_kind_are_not_read(spark, tmp_path):
    for name in ("daily_plan_1.csv", "sales_fact_1.csv"):
        (tmp_path / name).write_text("source_row_number\n3\n")
    # Write an invalid checksum so that any read of the sales file fails.
    (tmp_path / ".sales_fact_1.csv.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")
    assert ingest.load_raw_plan(spark, str(tmp_path)).count() == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest.load_raw_sales(spark, str(tmp_path))


def test_chunked_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(2)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "\n", "я", "\r"]
    texts = {
        f"юг 1+%/{number}.csv": "x,y,z\n" + "".join(rng.choices(tokens, k=400)) + "."
        for number in range(20)
    }
    texts |= EDGE_CASE_FILES | {"long.csv": "x,y,z\n" + '1,"2\n\n",3\n' * 3000}
    for name, content in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    whole_df, chunked_df = (
        read_landing_files(spark, str(tmp_path), limit) for limit in (10**6, 200)
    )
    assert (
        chunked_df.filter("file_name = 'long.csv'")
        .agg(F.max(F.length("content")))
        .first()[0]
        < 200
    )
    assert_same_rows(
        *(parse_records(with_header(files), "xyz") for files in (chunked_df, whole_df))
    )


def test_failed_load_leaves_both_raw_tables_unchanged(spark, warehouse):
    def create_landing_df(*sales):
        files = {
            "sales_fact_1.csv": make_sales_csv(sales),
            "daily_plan_1.csv": "source_row_number\n3\n",
        }
        return create_df(spark, make_file_rows(files), "landing_files").repartition(1)

    ingest.load_raw(
        warehouse, create_landing_df(make_sales_row(2)), SALES_FILES, PLAN_FILES
    )
    failing_content = F.when(
        PLAN_FILES.matches(), F.raise_error("file_name")
    ).otherwise(F.col("content"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        ingest.load_raw(
            warehouse,
            create_landing_df(make_sales_row(2), make_sales_row(3)).withColumn(
                "content", failing_content
            ),
            SALES_FILES,
            PLAN_FILES,
        )
    assert (
        warehouse.read(catalog.RAW_SALES).count(),
        warehouse.read(catalog.RAW_PLAN).count(),
    ) == (1, 1)


def test_load_without_matching_files_does_not_truncate_raw_table(
    spark, tmp_path, warehouse
):
    def write_single_file_source(name):
        return write_source(
            tmp_path / name,
            landing_files=make_file_rows({name: make_sales_csv([make_sales_row(2)])}),
        )

    ingest.load_raw_sales(
        spark, write_single_file_source("sales_fact_1.csv"), warehouse.root
    )
    with pytest.raises(FileNotFoundError, match="sales_fact_"):
        ingest.load_raw_sales(
            spark, write_single_file_source("part-1.csv"), warehouse.root
        )
    with pytest.raises(FileNotFoundError, match="daily_plan_"):
        ingest.load_folder(warehouse, write_single_file_source("sales_fact_2.csv"))
    assert [row.file_name for row in warehouse.read(catalog.RAW_SALES).collect()] == [
        "sales_fact_1.csv"
    ]


def test_restaurants_are_ranked_by_plan_completion_rate(spark, tmp_path):
    def make_plan_csv(*records):
        return "source_row_number,accounting_date,planned_total_amount\n" + "\n".join(
            records
        )

    def make_restaurant_sales_csv(restaurant, *amounts):
        return make_sales_csv(
            make_sales_row(
                2, source_sheet=f"{restaurant}/факт 02 2026", net_amount=amount
            )
            for amount in amounts
        )

    landing_files = {
        # Only exact duplicates are dropped; the same row number with a differently formatted amount is a separate line.
        "a/sales_fact_1.csv": make_restaurant_sales_csv("a", "100", "100", "100.0"),
        "a/daily_plan_1.csv": make_plan_csv(
            "3,2026-02-01,900", "4,2026-02-01,", "4,2026-02-01,400", "4,2026-02-01,50"
        ),
        "b/sales_fact_1.csv": make_restaurant_sales_csv("b", "50"),
        "b/daily_plan_1.csv": make_plan_csv(
            "3,2026-02-01,100", "4,2026-02-01,нет", "5,2026-02-02,70"
        ),
        "c/sales_fact_1.csv": make_restaurant_sales_csv("c", "-10"),
        "c/daily_plan_1.csv": make_plan_csv("3,2026-02-01,100"),
        "d/sales_fact_1.csv": make_restaurant_sales_csv("d", "30"),
    }
    rows = restaurant_plan_fact(
        spark, write_source(tmp_path, landing_files=make_file_rows(landing_files))
    ).collect()
    assert sorted(rows) == [
        ("a", date(2026, 2, 1), 400, 200, -200, 0.5, 1, 1),
        ("b", date(2026, 2, 1), 100, 50, -50, 0.5, 1, 1),
        ("b", date(2026, 2, 2), 70, None, None, None, None, None),
        ("c", date(2026, 2, 1), 100, -10, -110, -0.1, 1, 3),
        ("d", date(2026, 2, 1), None, 30, None, None, 1, None),
    ]


def test_restaurant_sales_and_ranks_match_brute_force(
    spark, tmp_path, files, medium_source
):
    source_files = {
        name: content for name, content in files.items() if name not in EDGE_CASE_FILES
    }
    sales = [
        dict(zip(SALES_RECORD_COLUMNS, row[1:]), loaded_at=LOADED_AT)
        for row in reference_rows(source_files, SALES_FILES)
    ]
    actual_df = restaurant_plan_fact(spark, medium_source).withColumnRenamed(
        "fact_amount", "net_amount"
    )
    expected = run_sql_definition(
        write_source(tmp_path, raw_receipt_lines=sales), "restaurant_days"
    )
    assert_same_rows(actual_df.select(expected.column_names).dropna(), expected)
    ranked_rows = (
        actual_df.select("accounting_date", "plan_completion_rate", "completion_rank")
        .dropna(thresh=2)
        .collect()
    )
    assert ranked_rows
    for day, rate, rank in ranked_rows:
        assert rank == 1 + sum(
            other_day == day and other_rate > rate
            for other_day, other_rate, _ in ranked_rows
        )
