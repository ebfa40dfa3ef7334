"""The command line: run a job by name, or extract, load, build, publish, follow, compact and query a warehouse."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.jobs import JOBS
from tillhouse.plans.build import build_warehouse, summarise_build
from tillhouse.plans.ingest import extract_workbooks, load_folder
from tillhouse.plans.publish import publish_mart
from tillhouse.quality.constraints import ConstraintViolation
from tillhouse.session import build_session
from tillhouse.sources.tables import read_workbook_files
from tillhouse.sources.workbooks import DEFAULT_LAYOUT, WorkbookLayout
from tillhouse.storage.catalog import FACT_RECEIPT_LINE, RAW_PLAN, RAW_SALES, STAGING
from tillhouse.storage.compaction import TARGET_FILE_BYTES, compact_small_files
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import facts, ingest, monitors, runner, trading

_STREAMS: dict[str, Callable[[Warehouse], runner.StreamJob]] = {
    "landing_ingest": lambda warehouse: ingest.LANDING_INGEST,
    "daily_plan_fact": lambda warehouse: facts.build_mart_update_job(
        warehouse.read(RAW_PLAN)
    ),
    "receipt_upserts": lambda warehouse: facts.RECEIPT_UPSERTS,
    "quality_checks": lambda warehouse: monitors.QUALITY_CHECKS,
    "multi_date_alerts": lambda warehouse: monitors.ALERTS,
    "hourly_sales": lambda warehouse: trading.HOURS,
    "trading_sessions": lambda warehouse: trading.SESSIONS,
}
_COMPACTABLE_TABLES = {
    table.path: table for table in (RAW_SALES, STAGING, FACT_RECEIPT_LINE)
}
# Parsers for job parameters, keyed by the type of the parameter's default value.
_PARSERS: dict[type, Callable[[str], Any]] = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    WorkbookLayout: lambda month: WorkbookLayout.for_month(*map(int, month.split("-"))),
}


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=60)


def _list_jobs(args: Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: Namespace) -> None:
    job = JOBS[args.job]
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }
    raw_options = dict(setting.partition("=")[::2] for setting in args.set)
    if args.warehouse:
        raw_options["warehouse_dir"] = args.warehouse
    options = {}
    for name, raw_value in raw_options.items():
        if name not in defaults:
            raise SystemExit(
                f"{args.job} has no parameter {name}; it takes: {', '.join(defaults) or 'none'}"
            )
        try:
            options[name] = _PARSERS.get(type(defaults[name]), str)(raw_value)
        except (TypeError, ValueError) as error:
            raise SystemExit(f"Cannot read {raw_value!r} as {name}: {error}") from error
    _write_or_show(job(build_session(), args.source, **options), args)


def _extract(args: Namespace) -> None:
    warehouse = _open_warehouse(args)
    extract_workbooks(
        warehouse,
        read_workbook_files(warehouse.spark, args.source),
        args.month,
        args.landing,
    )


def _load(args: Namespace) -> None:
    load_folder(_open_warehouse(args), args.source)


def _build(args: Namespace) -> None:
    warehouse = _open_warehouse(args)
    build_warehouse(
        warehouse,
        warehouse.read(RAW_SALES),
        warehouse.read(RAW_PLAN),
        resume=args.resume,
    )
    summarise_build(warehouse).show()


def _publish(args: Namespace) -> None:
    warehouse = _open_warehouse(args)
    publish_mart(warehouse, Warehouse(warehouse.spark, args.serving or args.warehouse))


def _run_stream(args: Namespace) -> None:
    warehouse = _open_warehouse(args)
    runner.start(
        warehouse, _STREAMS[args.stream](warehouse), args.inbox, args.every
    ).awaitTermination()


def _compact(args: Namespace) -> None:
    compacted_partitions = compact_small_files(
        _open_warehouse(args), _COMPACTABLE_TABLES[args.table], args.file_bytes
    )
    print(
        f"Rewrote {len(compacted_partitions)} partitions of {args.table}.",
        *compacted_partitions,
    )


def _list_tables(args: Namespace) -> None:
    warehouse = _open_warehouse(args)
    if args.unused:
        print(*warehouse.unused_folders(), sep="\n")
        return
    for table in warehouse.tables():
        print(
            f"{table.path}: {table.description}",
            *warehouse.folders(table),
            sep="\n    ",
        )


def _run_sql(args: Namespace) -> None:
    warehouse = _open_warehouse(args)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    warehouse_opts, source_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the warehouse folder"
    )
    source_opts.add_argument(
        "--source",
        required=True,
        help="a folder of input tables, workbooks or landing files",
    )
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="without --output, how many rows to print"
    )

    def add_command(
        name: str, handler: Callable, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", _list_jobs, "list the jobs")
    run = add_command("run", _run_job, "run one job", source_opts, output_opts)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "--warehouse",
        help="where a job that stores tables keeps them; scratch space by default",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    extract = add_command(
        "extract",
        _extract,
        "turn uploaded workbooks into CSV landing files",
        source_opts,
        warehouse_opts,
    )
    extract.add_argument(
        "--landing",
        help="the folder for the files; 'landing' within the warehouse by default",
    )
    extract.add_argument(
        "--month",
        type=_PARSERS[WorkbookLayout],
        default=DEFAULT_LAYOUT,
        help="of upload, as yyyy-MM",
    )
    add_command(
        "load",
        _load,
        "replace both raw tables from CSV landing files",
        source_opts,
        warehouse_opts,
    )
    build = add_command(
        "build",
        _build,
        "rebuild every layer from the stored raw tables",
        warehouse_opts,
    )
    build.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the last build finished",
    )
    publish = add_command(
        "publish",
        _publish,
        "replace the serving table with the stored mart",
        warehouse_opts,
    )
    publish.add_argument("--serving", help="a separate folder for the serving table")
    follow = add_command(
        "follow",
        _run_stream,
        "stream the Parquet files that arrive in a folder",
        warehouse_opts,
    )
    follow.add_argument("stream", choices=_STREAMS)
    follow.add_argument("--inbox", required=True, help="the folder to watch")
    follow.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    compact = add_command(
        "compact", _compact, "merge the small files of a stored table", warehouse_opts
    )
    compact.add_argument(
        "--table", choices=_COMPACTABLE_TABLES, default=FACT_RECEIPT_LINE.path
    )
    compact.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the file size to aim for",
    )
    tables = add_command(
        "tables",
        _list_tables,
        "list the stored tables and their current folders",
        warehouse_opts,
    )
    tables.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that no table uses any more",
    )
    sql = add_command(
        "sql",
        _run_sql,
        "query the stored tables, named <layer>_<table>",
        warehouse_opts,
        output_opts,
    )
    sql.add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    try:
        args.handler(args)
    except (FileNotFoundError, ConstraintViolation) as error:
        raise SystemExit(f"tillhouse: {error}") from error
