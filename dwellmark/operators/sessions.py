"""Session and visit analytics.

A session is identified by user_id and session_id. Sessions can be arbitrarily large, so nothing here collects a
session's events or applies a window function to them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from dwellmark.functions.measures import count_events, is_event_type, ratio, sum_columns
from dwellmark.functions.times import time_bucket
from dwellmark.operators.ordering import add_global_row_number
from dwellmark.runtime import materialize
from dwellmark.vocabulary import ENGAGEMENT_EVENT_TYPES, FUNNEL, UNKNOWN_SESSION

SESSION_KEY = ["user_id", "session_id"]
# A journey is a user's events for one content item within one session.
JOURNEY_KEY = [*SESSION_KEY, "content_id"]
VISIT_GAP = timedelta(minutes=30)


def filter_known_sessions(events: DataFrame) -> DataFrame:
    """Keep events whose session_id is not the ``UNKNOWN_SESSION`` placeholder."""
    return events.filter(col("session_id") != UNKNOWN_SESSION)


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its start and end times, first referrer and device, and funnel counts."""
    dwell = when(is_event_type(FUNNEL.dwell), col("dwell_seconds"))
    metrics = {
        "events": count("*"),
        "contents": count_distinct("content_id"),
        "impressions": count_events("impression"),
        "clicks": count_events("click"),
        "engagements": count_events(*ENGAGEMENT_EVENT_TYPES),
        "dwell_seconds": coalesce(F.sum(dwell), lit(0)),
    }
    return (
        filter_known_sessions(events)
        .groupBy(SESSION_KEY)
        .agg(
            F.min(struct("event_ts", "event_id", "referrer", "device_type")).alias(
                "entry"
            ),
            F.max("event_ts").alias("ended_at"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .selectExpr(
            *SESSION_KEY,
            "entry.event_ts AS started_at",
            "ended_at",
            "entry.referrer AS entry_referrer",
            "entry.device_type",
            *metrics,
        )
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the journeys per day that progress through impression, click, view start and view end, in that order.

    Equal timestamps count as in order. The first pass finds each journey's first impression and last view end. The
    second finds the first click after that impression and the last view start before that view end. A journey is
    complete if that click is not later than that view start.
    """
    journey_events = filter_known_sessions(events).filter(isnotnull("content_id"))
    journeys = materialize(
        journey_events.filter(is_event_type("impression", "view_end"))
        .groupBy(JOURNEY_KEY)
        .agg(
            F.min("event_id").alias("journey_id"),
            F.min(_timestamp_if_type("impression")).alias("shown_at"),
            F.max(_timestamp_if_type("view_end")).alias("last_end"),
        )
        .filter("shown_at IS NOT NULL")
    )
    # Group by journey_id rather than the join key so that Spark can still split skewed partitions in the join.
    step_times = (
        journey_events.filter(is_event_type("click", "view_start"))
        .join(journeys, JOURNEY_KEY)
        .groupBy("journey_id", "shown_at")
        .agg(
            F.min(
                when(expr("event_ts >= shown_at"), _timestamp_if_type("click"))
            ).alias("clicked_at"),
            F.max(_timestamp_if_type("view_start")).alias("last_start"),
            F.max(
                when(expr("event_ts <= last_end"), _timestamp_if_type("view_start"))
            ).alias("last_ended_start"),
        )
    )
    event_date = col("shown_at").cast("date").alias("event_date")
    step_counts = step_times.groupBy(event_date).agg(
        count("clicked_at").alias("clicked"),
        expr("count_if(clicked_at <= last_start) AS started"),
        expr("count_if(clicked_at <= last_ended_start) AS completed"),
    )
    return (
        journeys.groupBy(event_date)
        .agg(count("*").alias("journeys"))
        .join(step_counts, "event_date", "left")
        .fillna(0)
        .withColumn("conversion_rate", ratio("completed", "journeys"))
        .orderBy("event_date")
    )


def click_transitions(events: DataFrame) -> DataFrame:
    """Count (as ``weight``) consecutive clicks within a session from ``source`` to a different ``target``.

    Clicks get a global row number and are self-joined on consecutive numbers, which avoids skew even when one
    session contains most of the clicks.
    """
    sort_cols = [*SESSION_KEY, "event_ts", "event_id"]
    clicks = filter_known_sessions(events).filter(
        is_event_type("click") & isnotnull("content_id")
    )
    numbered_clicks, _ = add_global_row_number(
        clicks.select(*sort_cols, "content_id"), sort_cols
    )
    source_clicks = numbered_clicks.selectExpr(
        "position + 1 AS position", *SESSION_KEY, "content_id AS source"
    )
    target_clicks = numbered_clicks.selectExpr(
        "position", *SESSION_KEY, "content_id AS target"
    )
    return (
        source_clicks.join(target_clicks, ["position", *SESSION_KEY])
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def build_visit_fragments(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Pre-aggregate events per user and time bucket. Buckets are ``gap`` wide, so a fragment never spans two visits."""
    return (
        events.groupBy("user_id", time_bucket(col("event_ts"), gap).alias("slot"))
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            count("*").alias("events"),
            count_events("click").alias("clicks"),
        )
        .drop("slot")
    )


def merge_visits(fragments: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge each user's fragments or visits that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_prev_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("after_pause", col("started_at") > max_prev_end + gap)
        .withColumn("visit", count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("events", "clicks"),
        )
        .drop("visit")
    )


def _timestamp_if_type(event_type: str) -> Column:
    return when(is_event_type(event_type), col("event_ts"))
