"""Command-line interface to build a lake, incrementally update a table, or run a built-in query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from genestrata.catalog import QUERIES
from genestrata.operators.cleaning import drop_empty_columns
from genestrata.plans.context import Run
from genestrata.plans.medallion import CORE_TASKS, TASKS, RunFailedError, run_tasks
from genestrata.plans.refresh import REFRESH_JOBS, RefreshWindow
from genestrata.session import build_session
from genestrata.settings import QUERY_SETTINGS, Settings
from genestrata.sources.csv_export import write_csv
from genestrata.sources.files import WithLake, open_raw
from genestrata.sources.lake import Lake
from genestrata.streaming.feeds import read_input_stream
from genestrata.streaming.jobs import STREAM_JOBS
from genestrata.studies.bronze import to_table
from genestrata.studies.jobs import BRONZE


def _build_settings(
    options: argparse.Namespace, defaults: Settings | None = None
) -> Settings:
    cli_values = {
        field.name: getattr(options, field.name, None) for field in fields(Settings)
    }
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(defaults or Settings(), **overrides)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _run_command(options: argparse.Namespace) -> int:
    settings = _build_settings(options)
    print(
        f"To resume this run, repeat the command with --ingested-at {settings.ingested_at}"
    )
    run = Run.open(build_session(options.master), options.data, options.lake, settings)
    try:
        outcomes = run_tasks(run, options.tasks)
    except RunFailedError as exc:
        outcomes = exc.outcomes
    for name, outcome in outcomes.items():
        print(f"{name}: {outcome.state} {outcome.report or outcome.error or ''}")
    return int(any(outcome.error for outcome in outcomes.values()))


def _refresh_command(options: argparse.Namespace) -> int:
    raw_source = open_raw(build_session(options.master), options.data)
    window = RefreshWindow(options.since, options.until)
    REFRESH_JOBS[options.name](
        raw_source, options.table, window, _build_settings(options)
    )
    return 0


def _stream(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    job = STREAM_JOBS[options.name]
    start_query = job.prepare(spark, options.data, _build_settings(options))
    stream_df = read_input_stream(
        spark, options.inbox, job.feed, options.max_bytes_per_batch
    )
    start_query(
        stream_df, job.table(spark, options.table), every=options.every
    ).awaitTermination()
    return 0


def _output_result(df: DataFrame, options: argparse.Namespace) -> int:
    if options.parquet:
        df.write.parquet(options.parquet)
    elif options.csv:
        write_csv(df, options.csv)
    else:
        df.show()
    return 0


def _query_command(options: argparse.Namespace) -> int:
    query = QUERIES[options.name]
    settings = _build_settings(options, QUERY_SETTINGS)
    query_kwargs = {} if settings == QUERY_SETTINGS else {"settings": settings}
    if query_kwargs and "settings" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} takes no settings")
    source = WithLake(options.data, options.lake) if options.lake else options.data
    return _output_result(
        query(build_session(options.master), source, **query_kwargs), options
    )


def _table(options: argparse.Namespace) -> int:
    df = to_table(
        Lake(build_session(options.master), options.lake).read(BRONZE), options.name
    )
    return _output_result(
        drop_empty_columns(df) if options.drop_empty_columns else df, options
    )


def _folders_command(options: argparse.Namespace) -> int:
    lake = Lake(build_session(options.master), options.lake)
    for table in lake.tables():
        folders = (
            lake.log(table).superseded_folders()
            if options.superseded
            else [lake.path(table)]
        )
        for folder in folders:
            print(f"{table}: {folder}")
    return 0


def _list_command(_options: argparse.Namespace) -> int:
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    format_group = output_parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--parquet", help="new folder for the result; by default it is shown"
    )
    format_group.add_argument("--csv", help="new folder for the result as CSV")

    bool_flag = argparse.BooleanOptionalAction
    job_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    job_parser.add_argument(
        "--data", required=True, help="folder of landed files or tables"
    )
    job_parser.add_argument(
        "--ingested-at", help="time stamp of the run; by default now"
    )
    job_parser.add_argument(
        "--target-species", help="species whose experiments are ingested"
    )
    job_parser.add_argument("--atlas-base-url", help="base address of download paths")
    job_parser.add_argument("--taxon", type=int, help="species of the interactions")
    job_parser.add_argument(
        "--required-score", type=int, help="least interaction score, 0 to 1000"
    )
    job_parser.add_argument(
        "--include-neighbors", action=bool_flag, help="keep edges to unstudied genes"
    )

    parser = argparse.ArgumentParser(prog="genestrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[job_parser], help="write the tables of a lake"
    )
    run_parser.set_defaults(command=_run_command)
    run_parser.add_argument("--lake", required=True, help="folder for the layers")
    run_parser.add_argument(
        "--tasks", nargs="+", choices=TASKS, default=list(CORE_TASKS)
    )
    run_parser.add_argument(
        "--csv-files", help="raw files to ingest, such as 'NOS*.csv'; by default all"
    )
    run_parser.add_argument(
        "--max-experiments", type=int, help="search hits to ingest; by default all"
    )
    run_parser.add_argument(
        "--max-cells-per-experiment", type=int, help="by default all"
    )
    run_parser.add_argument(
        "--match-null-ids", action=bool_flag, help="pair up rows without a gene id"
    )
    run_parser.add_argument(
        "--multiline-csv", action=bool_flag, help="let quoted cells hold line breaks"
    )
    run_parser.add_argument(
        "--multiline-matrices", action=bool_flag, help="likewise in expression matrices"
    )
    run_parser.add_argument(
        "--gene-buckets", type=int, help="of the silver study and panel tables"
    )
    run_parser.add_argument(
        "--strict", action=bool_flag, help="fail on files left without rows"
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[job_parser], help="merge new input into a table"
    )
    refresh_parser.set_defaults(command=_refresh_command)
    refresh_parser.add_argument("name", choices=REFRESH_JOBS)
    refresh_parser.add_argument("--table", required=True, help="folder of the table")
    refresh_parser.add_argument(
        "--since", type=_parse_timestamp, help="UTC time of the last refresh, if any"
    )
    refresh_parser.add_argument(
        "--until",
        type=_parse_timestamp,
        help="leave what arrived from then on for later",
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[job_parser], help="follow a feed with a table"
    )
    stream_parser.set_defaults(command=_stream)
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which raw rows land as Parquet"
    )
    stream_parser.add_argument(
        "--table", required=True, help="folder of the table and of its progress"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; by default catch up and end"
    )
    stream_parser.add_argument(
        "--max-bytes-per-batch", type=int, help="by default all that has landed"
    )

    query_parser = subparsers.add_parser(
        "query", parents=[job_parser, output_parser], help="run a ready-made query"
    )
    query_parser.set_defaults(command=_query_command)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--lake", help="take the silver tables from here instead of the raw data"
    )

    table_parser = subparsers.add_parser(
        "table", parents=[session_parser, output_parser], help="read one bronze file"
    )
    table_parser.set_defaults(command=_table)
    table_parser.add_argument("name", help="name of the raw CSV file")
    table_parser.add_argument("--lake", required=True, help="folder of the layers")
    table_parser.add_argument("--drop-empty-columns", action="store_true")

    folders_parser = subparsers.add_parser(
        "folders", parents=[session_parser], help="show where each table lies"
    )
    folders_parser.set_defaults(command=_folders_command)
    folders_parser.add_argument("--lake", required=True, help="folder of the layers")
    folders_parser.add_argument(
        "--superseded", action="store_true", help="show what may be deleted"
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_command
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("genestrata").setLevel(logging.INFO)
    return options.command(options)
