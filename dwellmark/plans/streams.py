"""Queries that run a streaming job until its input table is exhausted and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dwellmark import schemas
from dwellmark.functions.times import time_literal, utc_now
from dwellmark.jobs import marts
from dwellmark.operators.audience import get_latest_days
from dwellmark.operators.dimensions import with_event_type
from dwellmark.plans.workspace import (
    read_flat_events,
    create_temp_star_warehouse,
    create_temp_warehouse,
)
from dwellmark.sources.tables import TableReader
from dwellmark.streaming import audience, content, ingest, journeys
from dwellmark.streaming.replay import replay_in_order
from dwellmark.warehouse import Table, Warehouse, flat, star


def ingest_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live requests into an empty flat event log and return the stored events."""
    events = _ingest_into_empty_log(spark, data_dir).read(flat.EVENTS)
    return events.selectExpr(
        "source_row AS request_id", *schemas.FACT_USER_EVENTS.names
    )


def rejected_live_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live requests rejected during ingestion, with the request body and rejection reason."""
    return _ingest_into_empty_log(spark, data_dir).read(flat.REJECTED_REQUESTS)


def live_dau_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 days of daily active users across both stored and live events."""
    warehouse = create_temp_warehouse(
        spark, data_dir, flat.USERS, flat.CONTENTS, flat.EVENTS
    )
    with warehouse.change() as txn:
        marts.refresh_dau(txn)
    requests = TableReader(spark, data_dir).stream("live_requests")
    ingest.ingest_requests(requests, warehouse, [marts.refresh_dau]).awaitTermination()
    return get_latest_days(warehouse.read(flat.DAU))


def live_events_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart from the stored events, then refresh it with live events. ``is_new`` flags inserted rows."""
    warehouse = create_temp_warehouse(
        spark, data_dir, flat.USERS, flat.CONTENTS, flat.EVENTS
    )
    built_at = utc_now()
    marts.build_flat_mart(warehouse, built_at)
    requests = TableReader(spark, data_dir).stream("live_requests")
    ingest.ingest_requests(
        requests, warehouse, [marts.refresh_flat_mart]
    ).awaitTermination()
    is_new = col("created_at") != time_literal(built_at)
    return warehouse.read(flat.MART).withColumn("is_new", is_new).drop("created_at")


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw events into the star warehouse in file order and return the newly inserted facts."""
    warehouse = create_temp_star_warehouse(
        spark, data_dir, *star.DIMENSIONS, star.FACTS
    )
    before = warehouse.snapshot()
    raw_events = TableReader(spark, data_dir)["raw_events"]
    replay_in_order(
        raw_events,
        ["load_ts", "line_no"],
        lambda stream: ingest.load_star_events(stream, warehouse),
    )
    after = warehouse.snapshot()
    return with_event_type(
        after.added_since(before, star.FACTS), after.read(star.EVENT_TYPES)
    ).selectExpr(
        "event_id",
        "source_row AS line_no",
        "event_ts",
        "event_date",
        "user_sk",
        "content_sk",
        "session_id",
        "event_type",
        "dwell_seconds",
        "device_type",
        "referrer",
        "metadata",
    )


def stream_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily active users, with no limit on event lateness."""
    return _run_tracking_job(spark, data_dir, audience.track_dau, audience.DAU)


def stream_dau_bounded_state(
    spark: SparkSession, data_dir: str, lateness_days: int = 3
) -> DataFrame:
    """Count daily active users in event_id order, evicting state for days beyond the allowed lateness."""
    warehouse = create_temp_warehouse(spark, data_dir)
    events = read_flat_events(spark, data_dir).select(
        "event_id", "event_date", "user_id"
    )
    replay_in_order(
        events,
        ["event_id"],
        lambda stream: audience.track_dau(stream, warehouse, lateness_days),
    )
    return warehouse.read(audience.DAU)


def stream_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and revisiting users per day, updating the counts as late events arrive."""
    return _run_tracking_job(
        spark, data_dir, audience.track_retention, audience.RETENTION
    )


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily content mart from the event stream."""
    return _run_tracking_job(
        spark, data_dir, content.track_daily_mart, content.MART
    ).drop("created_at")


def stream_hourly_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR per hour and traffic source."""
    return _run_tracking_job(
        spark, data_dir, content.track_hourly_ctr, content.HOURLY_CTR
    )


def stream_trending_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 content items by score for each sliding 24-hour window."""
    return _run_tracking_job(spark, data_dir, content.track_trending, content.TRENDING)


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits by inactivity gap rather than by client session ID."""
    return _run_tracking_job(spark, data_dir, journeys.track_visits, journeys.VISITS)


def stream_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the impression that led to it."""
    clicks = _run_tracking_job(
        spark, data_dir, journeys.track_attribution, journeys.ATTRIBUTED_CLICKS
    )
    return clicks.select(
        "click_id", "click_ts", "impression_id", "impression_ts", "referrer"
    )


def _ingest_into_empty_log(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_temp_warehouse(spark, data_dir, flat.USERS, flat.CONTENTS)
    ingest.ingest_requests(
        TableReader(spark, data_dir).stream("live_requests"), warehouse
    ).awaitTermination()
    return warehouse


def _run_tracking_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
    table: Table,
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, data_dir)
    job(
        TableReader(spark, data_dir).stream("fact_user_events"), warehouse
    ).awaitTermination()
    return warehouse.read(table)
