"""Load, maintain and query content-analytics warehouses."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from inspect import signature

from pyspark.sql import SparkSession

from dwellmark import schemas
from dwellmark.functions.times import utc_now
from dwellmark.jobs import (
    erasure,
    flat_load,
    marts,
    migration,
    reports,
    sketches,
    star_load,
)
from dwellmark.jobs.housekeeping import compact_partitions
from dwellmark.jobs.nightly import run_nightly
from dwellmark.jobs.quarantine import quarantine_crawlers
from dwellmark.operators.automation import BURST_CONTENTS, BURST_SPAN
from dwellmark.operators.cleaning import MissingColumns
from dwellmark.operators.quality import ConstraintViolation
from dwellmark.operators.requests import DEFAULT_REFERRER
from dwellmark.plans.catalog import QUERIES
from dwellmark.session import build_session
from dwellmark.sources.csv_files import MalformedCsv
from dwellmark.sources.streams import read_file_stream
from dwellmark.streaming import audience, content, ingest, journeys
from dwellmark.warehouse import ConcurrentChange, Warehouse, flat, star

SUITES = {
    "core": reports.core_kpis,
    "application": reports.application_metrics,
    "advanced": reports.advanced_analytics,
}
REFRESH_JOBS = {"mart": marts.refresh_flat_mart, "dau": marts.refresh_dau}
STREAMING_JOBS = {
    "dau": audience.track_dau,
    "retention": audience.track_retention,
    "mart": content.track_daily_mart,
    "hourly-ctr": content.track_hourly_ctr,
    "trending": content.track_trending,
    "visits": journeys.track_visits,
    "attribution": journeys.track_attribution,
}
STREAMED_TABLES = (
    *(
        flat.EVENTS,
        flat.REJECTED_REQUESTS,
        flat.USER_DAYS,
        flat.VIEWERS,
        flat.MART_COUNTS,
        flat.MART,
        star.FACTS,
    ),
    *(
        content.MART,
        content.HOURLY_CTR,
        journeys.VISITS,
        journeys.IMPRESSIONS,
        journeys.ATTRIBUTED_CLICKS,
    ),
    audience.DAU,
)
# Faults in the input or the request, which need no stack trace.
EXPECTED_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    MalformedCsv,
    MissingColumns,
    ConstraintViolation,
    ConcurrentChange,
    reports.UnknownKpi,
)

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def load_star(spark: SparkSession, args: argparse.Namespace) -> int:
    """Clean a raw folder of CSV extracts and load it into a star warehouse. Exits with 1 if a write is refused."""
    return _print_load_report(
        star_load.load_star(Warehouse(spark, args.warehouse), args.raw_dir, args.at)
    )


def load_flat(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a raw folder strictly into a flat warehouse and update its mart. Exits with 1 if a file is refused."""
    counts = flat_load.load_flat(
        Warehouse(spark, args.warehouse), args.raw_dir, args.at
    )
    print(json.dumps(asdict(counts)))
    return int(counts.refused_files > 0)


def nightly(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run load-star, bring the star mart up to date and publish category KPIs. Exits with 1 if a write is refused."""
    return _print_load_report(
        run_nightly(
            Warehouse(spark, args.warehouse), args.raw_dir, args.at, args.output
        )
    )


def build_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the daily content mart of a flat warehouse from all history."""
    marts.build_flat_mart(
        Warehouse(spark, args.warehouse),
        args.at,
        flat.SLIM_MART if args.slim else flat.MART,
    )


def refresh_star_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the daily content mart of a star warehouse, or only the days with newly loaded facts."""
    marts.refresh_star_mart(
        Warehouse(spark, args.warehouse), args.at, args.loaded_since
    )


def store_sketches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the daily user and viewer sketches of a flat warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    sketches.store_user_sketches(warehouse, args.days)
    sketches.store_viewer_sketches(warehouse, args.days)


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the events of a flat warehouse that a star warehouse lacks into it."""
    events = Warehouse(spark, args.flat_warehouse).read(flat.EVENTS)
    inserted = migration.migrate_flat_events(
        Warehouse(spark, args.warehouse), events, args.at
    )
    print(json.dumps({"inserted_rows": inserted}))


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the events of crawler sessions out of a flat warehouse's log, and correct its daily tables."""
    span = timedelta(seconds=args.seconds)
    print(
        json.dumps(
            asdict(
                quarantine_crawlers(
                    Warehouse(spark, args.warehouse), args.at, span, args.contents
                )
            )
        )
    )


def erase_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a warehouse's successor without the users in a Parquet table of user_id. Then dispose of the old one."""
    source = Warehouse(spark, args.warehouse)
    successor = Warehouse(spark, args.successor)
    print(
        json.dumps(
            erasure.erase_users(
                source, spark.read.parquet(args.user_ids), successor, args.at
            )
        )
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite what streams have scattered over many small folders. Run it while they pause."""
    compact_partitions(
        Warehouse(spark, args.warehouse), STREAMED_TABLES, args.max_folders
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a suite of reports, each as a table of the output folder."""
    print(
        json.dumps(
            list(
                SUITES[args.suite](
                    Warehouse(spark, args.warehouse), args.as_of, args.output
                )
            )
        )
    )


def ingest_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the posted requests that land in a folder and append them to a flat warehouse."""
    requests = read_file_stream(
        spark, args.landing_dir, schemas.INPUT_TABLES["live_requests"], args.format
    )
    refreshes = [REFRESH_JOBS[name] for name in args.refresh]
    warehouse = Warehouse(spark, args.warehouse)
    ingest.ingest_requests(
        requests, warehouse, refreshes, args.default_referrer, args.interval
    ).awaitTermination()


def ingest_extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the raw events that land in a folder and append them to a star warehouse."""
    raw_events = read_file_stream(
        spark, args.landing_dir, schemas.INPUT_TABLES["raw_events"], args.format
    )
    ingest.load_star_events(
        raw_events, Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a metric's table current from the flat events that land in a folder."""
    options = (
        {} if args.lateness_days is None else {"lateness_days": args.lateness_days}
    )
    if options and args.metric != "dau":
        raise SystemExit("Only dau takes --lateness-days")
    events = read_file_stream(
        spark, args.landing_dir, schemas.FACT_USER_EVENTS, args.format
    )
    warehouse = Warehouse(spark, args.warehouse)
    STREAMING_JOBS[args.metric](
        events, warehouse, interval=args.interval, **options
    ).awaitTermination()


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a warehouse table or published report."""
    tables = Warehouse(spark, args.warehouse).snapshot()
    if args.table not in (names := sorted(tables.table_names())):
        raise SystemExit(
            f"{args.warehouse} has no table {args.table}. It has: {', '.join(names)}"
        )
    tables.read(args.table).show(args.rows)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or write one KPI of a warehouse, or a ready-made query over a folder of Parquet tables."""
    run = QUERIES[args.name]
    warehouse = Warehouse(spark, args.folder)
    report_date = signature(run).parameters.get("as_of")
    if args.as_of and not report_date:
        raise SystemExit(f"{args.name} has no report date")
    if warehouse.snapshot().version:
        result = reports.kpi(warehouse, args.name, args.as_of)
    elif report_date and (args.as_of or report_date.default):
        result = run(spark, args.folder, as_of=args.as_of or utc_now().date())
    else:
        result = run(spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand for each of the functions above."""
    parser = argparse.ArgumentParser(prog="dwellmark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.description = command.__doc__
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path)
        return options

    def add_writer(command: Command, *paths: str) -> argparse.ArgumentParser:
        options = add(command, *paths)
        options.add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=utc_now(),
            help="stamp rows with this time",
        )
        return options

    def add_stream(command: Command) -> argparse.ArgumentParser:
        options = add(command, "landing_dir", "warehouse")
        options.add_argument("--format", choices=["parquet", "json"], default="parquet")
        options.add_argument(
            "--interval",
            help='keep running, with a batch every such interval, e.g. "1 minute"',
        )
        return options

    add_writer(load_star, "raw_dir", "warehouse")
    add_writer(load_flat, "raw_dir", "warehouse")
    add_writer(nightly, "raw_dir", "warehouse", "output")
    add_writer(build_mart, "warehouse").add_argument("--slim", action="store_true")
    add_writer(refresh_star_mart, "warehouse").add_argument(
        "--loaded-since", type=datetime.fromisoformat
    )
    add_writer(migrate, "flat_warehouse", "warehouse")
    add_writer(erase_users, "warehouse", "user_ids", "successor")
    add(store_sketches, "warehouse").add_argument(
        "--days", type=date.fromisoformat, nargs="+"
    )
    add(compact, "warehouse").add_argument(
        "--max-folders", type=int, default=32, help="leave tidier periods alone"
    )

    options = add_writer(quarantine, "warehouse")
    options.add_argument(
        "--contents",
        type=int,
        default=BURST_CONTENTS,
        help="a crawler opens at least so many",
    )
    options.add_argument(
        "--seconds",
        type=float,
        default=BURST_SPAN.total_seconds(),
        help="within this time",
    )

    options = add(report, "warehouse", "output")
    options.add_argument("--suite", choices=SUITES, required=True)
    options.add_argument("--as-of", type=date.fromisoformat, default=utc_now().date())

    options = add_stream(ingest_requests)
    options.add_argument(
        "--refresh",
        choices=REFRESH_JOBS,
        nargs="+",
        default=[],
        help="tables to update with each batch",
    )
    options.add_argument("--default-referrer", default=DEFAULT_REFERRER)
    add_stream(ingest_extracts)
    options = add_stream(track)
    options.add_argument("--metric", choices=STREAMING_JOBS, required=True)
    options.add_argument(
        "--lateness-days",
        type=int,
        help="close a day of dau after so many, to bound the state",
    )

    add(show, "warehouse", "table").add_argument("--rows", type=int, default=20)
    options = add(query)
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    options.add_argument(
        "folder", help="a warehouse, or a folder of tables called NAME.parquet"
    )
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the report date, if it has one; default: today",
    )
    options.add_argument("--output", help="a new folder for the result")
    options.add_argument("--rows", type=int, default=20)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("dwellmark")
    log.setLevel(logging.INFO)
    try:
        return (
            args.command(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1


def _print_load_report(report: Sequence[star_load.StageCounts]) -> int:
    print(json.dumps([asdict(counts) for counts in report]))
    return int(any(counts.status != star_load.Status.WRITTEN for counts in report))
