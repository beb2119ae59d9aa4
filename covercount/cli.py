"""The command line: publish reports, follow a change feed, or run any named query."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from covercount.plans.backfill import backfill_reports
from covercount.plans.daily_report import run_daily_report
from covercount.plans.history import build_monthly_history
from covercount.report.archive import ReportArchive
from covercount.session import build_session
from covercount.sources.database import Database
from covercount.sources.extract import Extract
from covercount.sources.schemas import Source
from covercount.streaming.feeds import read_feed
from covercount.streaming.jobs import JOBS

QUERY_PACKAGES = ("report", "plans", "quality", "analytics", "models", "streaming")

_SOURCE_HELP = (
    "folder of an extract, or a JDBC URL with the login in DB_USER and DB_PASSWORD"
)


def discover_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name.

    Defaults to ``QUERY_PACKAGES`` when no packages are given.
    """
    modules = [
        importlib.import_module(f"covercount.{name}.queries")
        for name in packages or QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate so that schedulers see a non-zero exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("covercount").setLevel(logging.INFO)
    args.run(build_session(f"covercount {args.command}"), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="covercount", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _report)
    report.add_argument("--source", required=True, help=_SOURCE_HELP)
    report.add_argument(
        "--output", required=True, help="folder or bucket to publish under"
    )
    report.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )
    report.add_argument(
        "--ignore-case", action="store_true", help="also ignores accents"
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("--source", required=True, help=_SOURCE_HELP)
    backfill.add_argument(
        "--output", required=True, help="folder or bucket to publish under"
    )
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)

    history = add_command("history", _history)
    history.add_argument(
        "--reports", required=True, help="the --output of earlier reports"
    )
    history.add_argument("--as-of", type=date.fromisoformat, default=date.today())

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the feed's files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for this job's tables and progress"
    )
    stream.add_argument(
        "--source", help=f"for jobs that start from a table: {_SOURCE_HELP}"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--source", required=True, help="folder of an extract")
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    for command in (report, backfill, stream):
        command.add_argument(
            "--connections", type=int, default=8, help="per database table"
        )
        command.add_argument(
            "--split-by", action="append", default=[], metavar="TABLE=COLUMN"
        )
    for result_cmd in (history, stream, query):
        result_cmd.add_argument(
            "--save", help="new folder for the whole result; else show a preview"
        )
    return parser


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the daily report; print its file name and summary."""
    source = _create_source(spark, args)
    run_date = args.run_time.date()
    name = run_daily_report(source, args.output, args.run_time, args.ignore_case)
    published = ReportArchive(spark, args.output).read(run_date, run_date)
    print(name, published.select("report.insight").first()[0], sep="\n")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing reports for a date range; print their file names."""
    for name in backfill_reports(
        _create_source(spark, args), args.output, args.first, args.last
    ):
        print(name)


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """List changes in monthly totals across the retained reports."""
    _write_or_show(
        build_monthly_history(ReportArchive(spark, args.reports), args.as_of), args.save
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job that consumes a change feed."""
    job = JOBS[args.job]
    changes = read_feed(spark, args.landing, job.feed, args.files_per_batch)
    source = _create_source(spark, args) if args.source else None
    job.start(changes, args.output, source, args.every).awaitTermination()
    _write_or_show(job.read(spark, args.output), args.save)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over an extract."""
    query = discover_queries()[args.name]
    params = dict(_parse_query_param(query, assignment) for assignment in args.set)
    _write_or_show(query(spark, args.source, **params), args.save)


def _parse_query_param(
    query: Callable[..., DataFrame], assignment: str
) -> tuple[str, str | date]:
    """Parse ``NAME=VALUE`` for an optional query parameter.

    The value is parsed as a date or datetime if the default is one, and otherwise stays a string.
    """
    name, _, text = assignment.partition("=")
    defaults = {
        parameter.name: parameter.default
        for parameter in inspect.signature(query).parameters.values()
        if parameter.default is not parameter.empty
    }
    if name not in defaults:
        raise SystemExit(f"{query.__name__} can set {sorted(defaults)}, not {name!r}")
    return name, (
        defaults[name].fromisoformat(text) if isinstance(defaults[name], date) else text
    )


def _create_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return Extract(spark, args.source)
    creds = os.getenv("DB_USER", ""), os.getenv("DB_PASSWORD", "")
    split_by = dict(assignment.partition("=")[::2] for assignment in args.split_by)
    return Database(
        spark, args.source, *creds, partitions=args.connections, split_by=split_by
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
