"""Bot detection based on the rate at which a session views content."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    sequence,
    when,
)

from dwellmark.functions.measures import is_event_type, sum_columns
from dwellmark.functions.times import time_bucket
from dwellmark.operators.sessions import SESSION_KEY, filter_known_sessions
from dwellmark.vocabulary import VIEWER_EVENT_TYPES

# Viewing this many distinct content items within this interval is implausible for a human.
BURST_CONTENTS = 10
BURST_SPAN = timedelta(seconds=60)
# Wider time buckets duplicate fewer views; narrower ones split a long session into more partitions.
_SLOT_MARGIN = timedelta(minutes=15)


def detect_automated_sessions(
    events: DataFrame,
    window_duration: timedelta = BURST_SPAN,
    min_contents: int = BURST_CONTENTS,
) -> DataFrame:
    """Return each session's event count and peak_contents, flagged as automated if the peak reaches ``min_contents``.

    The peak is the maximum number of distinct content items among viewer events in any sliding window of
    ``window_duration``, bounds included. It is unaffected by arrival order and duplicate events.
    """
    session_events = filter_known_sessions(events)
    return (
        session_events.selectExpr(*SESSION_KEY, "1L AS events", "0L AS contents")
        .union(
            _count_concurrent_contents(session_events, window_duration).selectExpr(
                *SESSION_KEY, "0L", "contents"
            )
        )
        .groupBy(SESSION_KEY)
        .agg(*sum_columns("events"), F.max("contents").alias("peak_contents"))
        .withColumn("automated", col("peak_contents") >= min_contents)
    )


def _count_concurrent_contents(
    events: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Compute a running count of open ``contents`` per session, where each view stays open for ``window_duration``.

    Time buckets are counted independently. A view that overlaps the next bucket is replicated into it.
    """
    event_ts = col("event_ts")
    bucket_width = window_duration + _SLOT_MARGIN
    buckets = sequence(
        time_bucket(event_ts, bucket_width),
        time_bucket(event_ts + window_duration, bucket_width),
    )
    views = events.filter(
        is_event_type(*VIEWER_EVENT_TYPES) & isnotnull("content_id")
    ).select(*SESSION_KEY, "content_id", event_ts)
    bucketed_views = (
        views.distinct()
        .withColumn("slot", explode(buckets))
        .repartition(*SESSION_KEY, "slot")
    )

    content_window = Window.partitionBy(*SESSION_KEY, "slot", "content_id").orderBy(
        event_ts
    )
    open_delta = when(
        lag(event_ts).over(content_window) >= event_ts - window_duration, 0
    ).otherwise(1)
    close_delta = when(
        lead(event_ts).over(content_window) <= event_ts + window_duration, 0
    ).otherwise(-1)
    cumulative_window = Window.partitionBy(*SESSION_KEY, "slot").orderBy(
        "moment", desc("step")
    )
    return (
        bucketed_views.withColumns(
            {
                "opens": open_delta,
                "closes": close_delta,
                "until": event_ts + window_duration,
            }
        )
        .selectExpr(
            *SESSION_KEY,
            "slot",
            "stack(2, event_ts, opens, until, closes) AS (moment, step)"
        )
        .withColumn("contents", F.sum("step").over(cumulative_window))
    )
