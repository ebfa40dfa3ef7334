"""Streaming results match batch results in any arrival order, and streams recover from crashes around a commit."""

import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql_definition
from tests.samples import (
    create_arrow_table,
    create_df,
    make_edge_case_tables,
    make_plan_row,
    make_sales_row,
    write_source,
)
from tillhouse.model.star import build_receipt_fact
from tillhouse.storage import catalog
from tillhouse.storage.warehouse import Table, partition_of, replace
from tillhouse.streaming import facts, monitors, runner, trading


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes rows to the inbox and runs the stream until all available data is processed."""
    inbox = Path(tmp_path, "inbox")
    file_counter = count()
    inbox.mkdir()

    def run_batch(job, rows):
        pq.write_table(
            create_arrow_table("raw_receipt_lines", rows),
            inbox / f"{next(file_counter)}.parquet",
        )
        runner.start(warehouse, job, str(inbox)).awaitTermination()

    return run_batch


@pytest.mark.parametrize(
    ("definition", "make_job", "table"),
    [
        (
            "checks_by_load_date",
            lambda plan_df: monitors.QUALITY_CHECKS,
            monitors.DAILY_CHECKS,
        ),
        (
            "multi_date_alerts",
            lambda plan_df: monitors.ALERTS,
            monitors.MULTI_DATE_ALERTS,
        ),
        ("hourly_sales", lambda plan_df: trading.HOURS, trading.HOURLY_SALES),
        (
            "trading_sessions",
            lambda plan_df: trading.SESSIONS,
            trading.TRADING_SESSIONS,
        ),
    ],
)
def test_out_of_order_and_overlapping_batches_match_batch_result(
    spark, tmp_path, warehouse, deliver, definition, make_job, table
):
    tables = make_edge_case_tables(seed=5)
    rows = random.Random(5).sample(
        tables["raw_receipt_lines"], len(tables["raw_receipt_lines"])
    )
    job = make_job(create_df(spark, tables["raw_daily_plan"], "raw_daily_plan"))
    for batch in (rows[:500], rows[100:200], rows[400:]):
        deliver(job, batch)
    expected = run_sql_definition(
        write_source(tmp_path / "source", **tables), definition
    )
    assert_same_rows(warehouse.read(table).select(expected.column_names), expected)


def test_rerun_picks_up_revised_plan(spark, tmp_path, warehouse):
    for plan_amount in (400, 500):
        plan = [make_plan_row(3, "2026-02-01", str(plan_amount))]
        source = write_source(
            tmp_path / "source",
            raw_receipt_lines=[make_sales_row(2)],
            raw_daily_plan=plan,
        )
        assert facts.stream_daily_plan_fact(spark, source, warehouse.root).first()[
            1:3
        ] == (plan_amount, 100)


@pytest.mark.parametrize(
    ("job", "periods"),
    [
        (facts.RECEIPT_UPSERTS, {"2026-02", "2026-02-10"}),
        (trading.SESSIONS, {"2026-02"}),
    ],
)
def test_micro_batch_reads_only_affected_partitions(deliver, job, periods):
    def make_sale_on(row_number, day):
        return make_sales_row(
            row_number,
            accounting_date=day,
            opened_at=f"{day} 12:00",
            closed_at=f"{day} 13:00",
        )

    deliver(
        job,
        [
            make_sale_on(row_number, day)
            for row_number, day in enumerate(["2025-12-10", "2026-02-09", "2026-02-10"])
        ],
    )
    with patch.object(
        Table, "read_files", autospec=True, side_effect=Table.read_files
    ) as read_files:
        deliver(job, [make_sale_on(9, "2026-02-10")])
    assert {
        partition_of(folder)
        for call in read_files.call_args_list
        for folder in call.args[2]
    } == periods


def test_extends_session_spanning_multiple_months(warehouse, deliver):
    times = [datetime(2025, 11, 30) + timedelta(hours=4 * step) for step in range(420)]
    deliver(
        trading.SESSIONS,
        [
            make_sales_row(row_number, closed_at=str(time))
            for row_number, time in enumerate(times[:-1])
        ],
    )
    deliver(trading.SESSIONS, [make_sales_row(999, closed_at=str(times[-1]))])
    assert [row[1:4] for row in warehouse.read(trading.TRADING_SESSIONS).collect()] == [
        (times[0], times[-1], 420)
    ]


def test_zero_version_is_retracted_and_restored(spark, warehouse, deliver):
    job = facts.build_mart_update_job(
        create_df(spark, [make_plan_row(3, "2026-03-01", "5")], "raw_daily_plan")
    )
    january = date(2026, 1, 31)
    february = date(2026, 2, 1)
    march = date(2026, 3, 1)
    steps = [
        (
            make_sales_row(
                2, accounting_date="2026-01-31", net_amount="0", dish_qty="0"
            ),
            {january: 0, march: None},
        ),
        (make_sales_row(3), {february: 100, march: None}),
        (
            make_sales_row(4, accounting_date="2026-01-31", net_amount="7"),
            {january: 7, february: 100, march: None},
        ),
    ]
    for row, expected in steps:
        deliver(job, [row])
        assert {
            day.accounting_date: day.fact_amount
            for day in warehouse.read(catalog.MART).collect()
        } == expected


@pytest.mark.parametrize("committed", [False, True])
def test_crash_recovery_processes_rows_exactly_once(warehouse, deliver, committed):
    original_store_once = runner.store_once

    def simulate_crash(*args):
        if committed:
            original_store_once(*args)
        raise OSError("The application died.")

    with patch.object(runner, "store_once", simulate_crash), pytest.raises(
        StreamingQueryException
    ):
        deliver(
            facts.RECEIPT_UPSERTS,
            [
                make_sales_row(2, accounting_date="2026-01-31"),
                make_sales_row(3, dish_qty="?"),
            ],
        )
    deliver(
        facts.RECEIPT_UPSERTS,
        [
            make_sales_row(2, accounting_date="2026-01-31"),
            make_sales_row(3, dish_qty="?"),
            make_sales_row(4),
        ],
    )
    [receipt] = warehouse.read(catalog.FACT_RECEIPT).collect()
    assert (receipt.accounting_date, receipt.line_count) == (date(2026, 2, 1), 2)
    assert warehouse.read(facts.get_quarantine_table(facts.RECEIPT_LEDGER)).count() == 1


def test_alert_is_raised_when_second_accounting_date_arrives(warehouse, deliver):
    for day, expected in ((1, []), (2, [2]), (3, [3])):
        deliver(
            monitors.ALERTS, [make_sales_row(day, accounting_date=f"2026-02-0{day}")]
        )
        assert [
            row.accounting_dates_count
            for row in warehouse.read(monitors.MULTI_DATE_ALERTS).collect()
        ] == expected


def test_late_arriving_line_merges_sessions_across_months(warehouse, deliver):
    deliver(
        trading.SESSIONS,
        [
            make_sales_row(2, closed_at="2026-01-31 20:00"),
            make_sales_row(3, closed_at="2026-02-01 04:00"),
        ],
    )
    assert warehouse.read(trading.TRADING_SESSIONS).count() == 2
    deliver(trading.SESSIONS, [make_sales_row(4, closed_at="2026-02-01 00:00")])
    [session] = warehouse.read(trading.TRADING_SESSIONS).collect()
    assert session[1:4] == (datetime(2026, 1, 31, 20), datetime(2026, 2, 1, 4), 3)


def test_rejects_checkpoint_out_of_sync_with_tables(warehouse, deliver):
    warehouse.commit(marks={f"stream/{monitors.ALERTS.name}": 7})
    with pytest.raises(
        StreamingQueryException, match="at batch 0, but its tables at 7"
    ):
        deliver(monitors.ALERTS, [make_sales_row(2)])


def test_rejects_streaming_into_batch_built_table(spark, warehouse, deliver):
    warehouse.commit(
        replace(
            catalog.FACT_RECEIPT,
            build_receipt_fact(create_df(spark, [make_sales_row(2)])),
        )
    )
    with pytest.raises(StreamingQueryException, match="built without this stream"):
        deliver(facts.RECEIPT_UPSERTS, [make_sales_row(3)])
