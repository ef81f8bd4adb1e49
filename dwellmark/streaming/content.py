"""Streaming content and traffic metrics over flat events. None uses a watermark, so late events are never dropped."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    desc,
    isnotnull,
    lit,
    localtimestamp,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from dwellmark.functions.measures import is_event_type, score
from dwellmark.operators.marts import aggregate_with_viewers, with_rates
from dwellmark.operators.ordering import top_per_group
from dwellmark.operators.traffic import click_counts, with_ctr
from dwellmark.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from dwellmark.streaming.distinct import deduplicate_locally
from dwellmark.streaming.sink import start_upsert_stream, start_stream
from dwellmark.vocabulary import FUNNEL, VIEWER_EVENT_TYPES
from dwellmark.warehouse import Change, Grain, Table, Warehouse, flat, newest_per

# Separate from the batch-loaded mart, whose metrics the streaming totals would otherwise overwrite.
MART = replace(flat.MART, name="streamed_content_daily")
HOURLY_CTR = Table(
    "hourly_ctr",
    schema(
        hour_start=TIMESTAMP_NTZ,
        referrer=STRING,
        impressions=LONG,
        clicks=LONG,
        ctr=DOUBLE,
    ),
    key=("hour_start", "referrer"),
    time="hour_start",
    grain=Grain.DAY,
    qualify=newest_per("hour_start", "referrer"),
)
TRENDING = Table(
    "trending_contents",
    schema(
        window_start=TIMESTAMP_NTZ, place=LONG, content_id=LONG, ranking_score=DOUBLE
    ),
    key=("window_start", "place"),
)


def track_daily_mart(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update ``MART`` incrementally, without rereading events.

    Streaming aggregations do not support distinct counts, so views are deduplicated to one marker row per user,
    content item and day, and the markers are counted alongside the events. The state also tracks each row's
    creation time.
    """
    events = events.dropna(subset=["content_id"]).withColumnRenamed(
        "event_date", "stat_date"
    )
    views = events.filter(is_event_type(*VIEWER_EVENT_TYPES)).select(*flat.VIEWERS.key)
    timestamped_events = events.withColumn(
        "seen_at", convert_timezone(None, lit("UTC"), localtimestamp())
    )
    counts = aggregate_with_viewers(
        timestamped_events,
        deduplicate_locally(views).dropDuplicates(),
        F.min("seen_at").alias("created_at"),
    )
    return start_upsert_stream(with_rates(counts), warehouse, MART, interval)


def track_hourly_ctr(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the click-through rate per hour and referrer in ``HOURLY_CTR``."""
    counts = (
        events.filter(is_event_type("impression", "click"))
        .groupBy(window("event_ts", "1 hour"), "referrer")
        .agg(*click_counts())
        .selectExpr("window.start AS hour_start", "referrer", "impressions", "clicks")
    )
    return start_upsert_stream(with_ctr(counts), warehouse, HOURLY_CTR, interval)


def track_trending(
    events: DataFrame,
    warehouse: Warehouse,
    length: str = "24 hours",
    slide: str = "6 hours",
    n: int = 20,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``n`` content items by score for each sliding window in ``TRENDING``.

    Scores never decrease, so an item can enter the top ``n`` only in a micro-batch that updates its score. Reranking
    therefore needs only the stored rankings and the updated scores.
    """
    scores = (
        events.filter(is_event_type(*FUNNEL.weights) & isnotnull("content_id"))
        .groupBy(window("event_ts", length, slide), "content_id")
        .agg(score(FUNNEL).alias("ranking_score"))
        .selectExpr("window.start AS window_start", "content_id", "ranking_score")
    )

    def update_rankings(change: Change, batch_df: DataFrame) -> None:
        candidates = (
            change.read(TRENDING)
            .drop("place")
            .unionByName(batch_df)
            .groupBy("window_start", "content_id")
            .agg(F.max("ranking_score").alias("ranking_score"))
        )
        rankings = top_per_group(
            candidates, ["window_start"], [desc("ranking_score"), "content_id"], n
        )
        change.rewrite(TRENDING, rankings)

    return start_stream(scores, warehouse, TRENDING.name, update_rankings, interval)
