"""End-to-end CLI tests, from loading landing files to querying the warehouse."""

import pytest

from tests.samples import make_file_rows, make_sales_row, make_sales_csv, write_source
from tillhouse import cli
from tillhouse.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_passes_parameters_and_writes_the_result(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        raw_receipt_lines=[
            make_sales_row(2),
            make_sales_row(3, accounting_date="2026-01-20"),
        ],
    )
    run_args = [
        "run",
        "daily_sales_in_period",
        "--source",
        source,
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main([*run_args, "--set", "start=2026-01-01"])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
    for setting, message in (
        ("begin=2026-01-01", "no parameter begin"),
        ("start=soon", "Cannot read"),
    ):
        with pytest.raises(SystemExit, match=message):
            cli.main([*run_args, "--set", setting])


def test_load_build_and_query(tmp_path, warehouse, capsys):
    files = {
        "r1/sales_fact_2026_02.csv": make_sales_csv(
            [make_sales_row(2), make_sales_row(3)]
        ),
        "r1/daily_plan_2026_02.csv": "source_row_number,accounting_date,planned_total_amount\n3,2026-02-01,1600\n",
    }
    source = write_source(tmp_path / "source", landing_files=make_file_rows(files))
    warehouse_args = ["--warehouse", warehouse.root]
    cli.main(["load", "--source", source, *warehouse_args])
    cli.main(["build", *warehouse_args])
    cli.main(["compact", *warehouse_args])
    cli.main(["tables", *warehouse_args])
    cli.main(
        [
            "sql",
            "SELECT plan_completion_rate FROM serving_daily_plan_fact",
            *warehouse_args,
        ]
    )
    stdout = capsys.readouterr().out
    assert "dwh/fact_receipt: One row per receipt" in stdout and "0.125" in stdout
    assert "Rewrote 0 partitions of dwh/fact_receipt_line." in stdout
