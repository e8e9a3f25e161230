"""The command line: the scheduled jobs, and any plan by its name."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.config import read_config
from meterflow.jobs.backfill import run_database_backfill
from meterflow.jobs.lookup import lookup_in_database, lookup_reading_in_database
from meterflow.jobs.scan_log import FileScanLog
from meterflow.jobs.sync import run_sync, write_run_report
from meterflow.plans import catalog
from meterflow.schedule import DEFAULT_START, INTERVAL_MINUTES, Schedule
from meterflow.session import build_session
from meterflow.sinks.database_target import DatabaseTarget
from meterflow.sinks.file_target import FileTarget, quarantine_table
from meterflow.sinks.scratch import store
from meterflow.sources.database_source import DatabaseSource
from meterflow.sources.files import ParquetCatalog, read_parquet
from meterflow.streaming.inbox import MAX_BATCH_BYTES, LandingZone
from meterflow.streaming.intervals import StreamingSyncJob, iter_schedules

# Parsers for plan options, keyed by type annotation.
_OPTION_TYPES = {
    "int": int,
    "float": float,
    "str": str,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using ``spark``, defaulting to the session provided by spark-submit."""
    args = build_parser().parse_args(argv)
    args.command(spark or build_session(args.master), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit has not named one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    sync_parser = add_command("sync", _sync)
    stream_parser = add_command("stream-sync", _stream_sync)
    for job_parser in (sync_parser, stream_parser):
        job_parser.add_argument(
            "--source", required=True, help="folder of the source's tables"
        )
        job_parser.add_argument(
            "--roster", required=True, help="Parquet table of the meters to load"
        )
        job_parser.add_argument(
            "--target", required=True, help="folder of the target's tables"
        )
        job_parser.add_argument(
            "--checkpoints", help="Parquet table that a new target starts from"
        )
        job_parser.add_argument(
            "--quarantine", action="store_true", help="set unwritable rows aside"
        )
        _add_schedule_arguments(job_parser)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the two feeds arrive"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, default=MAX_BATCH_BYTES, help="limit for each feed"
    )

    db_sync_parser = add_command("sync-database", _sync_database)
    lookup_parser = add_command("lookup-database", _lookup_database)
    for job_parser in (
        db_sync_parser,
        lookup_parser,
        add_command("backfill-database", _backfill_database),
    ):
        job_parser.add_argument(
            "--config", required=True, help="JSON file of connections and names"
        )
    db_sync_parser.add_argument(
        "--out-dir", required=True, help="folder for reports and quarantine"
    )
    _add_schedule_arguments(db_sync_parser)
    request_group = lookup_parser.add_mutually_exclusive_group(required=True)
    request_group.add_argument("--reading", nargs=2, metavar=("METER_ID", "START_DATE"))
    request_group.add_argument("--requests", help="Parquet table of requests")
    _add_result_argument(lookup_parser)

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "--target", required=True, help="folder of the target's tables"
    )
    compact_parser.add_argument(
        "--max-folders", type=int, default=96, help="appends allowed per month"
    )

    plan_subparsers = add_command("run", _run_plan).add_subparsers(
        required=True, metavar="PLAN"
    )
    for name, plan in catalog().items():
        summary = inspect.getdoc(plan).splitlines()[0]
        _add_plan_arguments(
            plan_subparsers.add_parser(name, help=summary, description=summary), plan
        )
    return parser


def _add_result_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--result", help="folder for the result; default: show its first rows"
    )


def _add_schedule_arguments(parser: argparse.ArgumentParser) -> None:
    parse_datetime = datetime.fromisoformat
    parser.add_argument("--clock", type=parse_datetime, help="default: now")
    parser.add_argument("--default-start", type=parse_datetime, default=DEFAULT_START)
    parser.add_argument("--lag-minutes", type=int, default=INTERVAL_MINUTES)


def _get_plan_options(plan: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(plan).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_plan_arguments(parser: argparse.ArgumentParser, plan: Callable) -> None:
    parser.set_defaults(plan=plan)
    parser.add_argument("--data", required=True, help="folder of tables")
    _add_result_argument(parser)
    for option in _get_plan_options(plan):
        if isinstance(option.default, Schedule):
            _add_schedule_arguments(parser)
        else:
            converter = _OPTION_TYPES[option.annotation.removesuffix(" | None")]
            flag = f"--{option.name.replace('_', '-')}"
            parser.add_argument(flag, type=converter, default=option.default)


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(
        args.clock or datetime.now(), args.default_start, lag_minutes=args.lag_minutes
    )


def _read_roster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_parquet(spark, args.roster, schemas.METERS, verify=True)


def _build_target(spark: SparkSession, args: argparse.Namespace) -> FileTarget:
    initial_checkpoints = args.checkpoints and read_parquet(
        spark, args.checkpoints, schemas.CHECKPOINTS, True
    )
    return FileTarget(spark, args.target, initial_checkpoints)


def _show_totals(report: DataFrame) -> None:
    totals = report.groupBy("status").agg(
        F.count("*"), F.sum("n_rows"), F.sum("n_rejected")
    )
    totals.toDF("status", "meters", "rows", "rejected").show()


def _write_or_show_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        store(result, args.result)
    else:
        result.show(truncate=False)


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the due wide rows from Parquet tables into a Parquet target."""
    scan_log = FileScanLog(spark, f"{args.target}/scan_log", args.source)
    source = ParquetCatalog(spark, args.source, verify=True).source
    schedule = _build_schedule(args)
    target = _build_target(spark, args)
    quarantine = target.quarantine if args.quarantine else None
    run = run_sync(
        source, _read_roster(spark, args), target, schedule, quarantine, log=scan_log
    )
    _show_totals(write_run_report(run.report, f"{args.target}/reports", schedule))


def _stream_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync from arriving files every quarter hour, or just once if a clock is given."""

    def read_codes() -> DataFrame:
        return ParquetCatalog(spark, args.source, verify=True).codes

    schedule = _build_schedule(args)
    target = _build_target(spark, args)
    quarantine = target.quarantine if args.quarantine else None
    read_roster = partial(_read_roster, spark, args)
    job = StreamingSyncJob(
        spark, args.target, read_roster, read_codes, target, quarantine
    )
    readings = LandingZone(spark, args.inbox, args.batch_bytes).stream()
    job.run(readings, [schedule] if args.clock else iter_schedules(schedule))


def _sync_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the due wide rows from a source database into a target's month tables."""
    config = read_config(spark, args.config)
    schedule = _build_schedule(args)
    source = DatabaseSource(config.source, config.source_tables)
    target = DatabaseTarget(config.target, config.target_tables)
    quarantine = quarantine_table(spark, f"{args.out_dir}/quarantine")
    run = run_sync(source, target.read_roster(), target, schedule, quarantine)
    _show_totals(write_run_report(run.report, f"{args.out_dir}/reports", schedule))


def _lookup_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up imported energy in a source database, at one instant or for a table of requests."""
    config = read_config(spark, args.config)
    source = DatabaseSource(config.source, config.source_tables)
    if args.reading:
        _write_or_show_result(lookup_reading_in_database(source, *args.reading), args)
    else:
        requests = read_parquet(
            spark, args.requests, schemas.LOOKUP_REQUESTS, verify=True
        )
        _write_or_show_result(lookup_in_database(source, requests), args)


def _backfill_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the missing contract accounts of a target database's roster, in place."""
    config = read_config(spark, args.config)
    outcomes = run_database_backfill(
        config.source,
        config.source_tables,
        config.target,
        config.target_tables.account_roster,
    )
    outcomes.groupBy("outcome").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the files of many runs, and list the folders that a Parquet target no longer uses."""
    target = FileTarget(spark, args.target)
    for table in (target.intervals, target.quarantine, target.checkpoints):
        table.compact(args.max_folders)
        for folder in table.unused_folders():
            print(f"{table.path}/{folder}")


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan over a folder of tables."""
    options = {
        option.name: (
            _build_schedule(args)
            if option.name == "schedule"
            else getattr(args, option.name)
        )
        for option in _get_plan_options(args.plan)
    }
    _write_or_show_result(args.plan(spark, args.data, **options), args)
