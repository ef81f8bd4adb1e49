"""Attribution of clicks to impressions of the same journey within a time window.

A range join would pair every click of a journey with every impression in a single task. Instead, events are bucketed
by time and those near a boundary are replicated to the adjacent bucket, so each bucket is matched independently.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    sequence,
    struct,
)

from dwellmark.functions.measures import is_event_type
from dwellmark.functions.times import time_bucket
from dwellmark.operators.sessions import JOURNEY_KEY
from dwellmark.runtime import materialize

ATTRIBUTION_WINDOW = timedelta(minutes=30)
# Wider time buckets replicate fewer impressions; narrower ones spread a hot journey key over more partitions.
WINDOWS_PER_SLOT = 6


def select_clicks(events: DataFrame) -> DataFrame:
    """Return the journey key, click_id and click_ts of each click."""
    return events.filter(is_event_type("click")).selectExpr(
        *JOURNEY_KEY, "event_id AS click_id", "event_ts AS click_ts"
    )


def select_impressions(events: DataFrame) -> DataFrame:
    """Return the journey key, impression_id, impression_ts and referrer of each impression with a content_id."""
    return events.filter(
        is_event_type("impression") & isnotnull("content_id")
    ).selectExpr(
        *JOURNEY_KEY,
        "event_id AS impression_id",
        "event_ts AS impression_ts",
        "referrer",
    )


def attribute_clicks(
    clicks: DataFrame, impressions: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Left-join each click to the latest impression at most ``window`` before it, breaking ties by lowest ID.

    Both sides are first deduplicated by timestamp, so duplicate events do not accumulate in a single task.
    """
    distinct_impressions = impressions.groupBy(
        *JOURNEY_KEY, col("impression_ts").alias("moment"), "referrer"
    ).agg(F.min("impression_id").alias("impression_id"))
    distinct_clicks = (
        clicks.filter(isnotnull("content_id"))
        .selectExpr(*JOURNEY_KEY, "click_ts AS moment")
        .distinct()
    )
    event_ts = col("moment")
    bucket_width = window * WINDOWS_PER_SLOT
    bucket = time_bucket(event_ts, bucket_width)
    timeline = distinct_impressions.select(
        *JOURNEY_KEY,
        "moment",
        explode(sequence(bucket, time_bucket(event_ts + window, bucket_width))).alias(
            "slot"
        ),
        struct("impression_id", event_ts.alias("impression_ts"), "referrer").alias(
            "impression"
        ),
    ).unionByName(distinct_clicks.withColumn("slot", bucket), allowMissingColumns=True)

    running_window = Window.partitionBy(*JOURNEY_KEY, "slot").orderBy(
        "moment", desc_nulls_last("impression.impression_id")
    )
    matches = (
        timeline.withColumn(
            "latest", last("impression", ignorenulls=True).over(running_window)
        )
        .filter(
            isnull("impression") & (col("latest.impression_ts") >= event_ts - window)
        )
        .selectExpr(*JOURNEY_KEY, "moment AS click_ts", "latest.*")
    )
    return clicks.join(matches, [*JOURNEY_KEY, "click_ts"], "left")


def label_impressions(
    events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Label each content impression with whether it was ``clicked`` at most ``window`` later."""
    bucketed_events = events.filter(isnotnull("content_id")).withColumn(
        "slot", time_bucket(col("event_ts"), window)
    )
    # Replicate each click to the previous time bucket.
    click_bounds = materialize(
        bucketed_events.filter(is_event_type("click"))
        .withColumn("lag", explode(lit([0, 1])))
        .groupBy(*JOURNEY_KEY, expr("slot - lag AS slot"))
        .agg(
            expr("max(if(lag = 0, event_ts, NULL)) AS last_in_slot"),
            expr("min(if(lag = 1, event_ts, NULL)) AS first_in_next"),
        )
    )
    impression_ts = col("event_ts")
    is_clicked = (col("last_in_slot") >= impression_ts) | (
        col("first_in_next") <= impression_ts + window
    )
    return (
        bucketed_events.filter(is_event_type("impression"))
        .join(click_bounds, [*JOURNEY_KEY, "slot"], "left")
        .select(*events.columns, is_clicked.eqNullSafe(True).alias("clicked"))
    )
