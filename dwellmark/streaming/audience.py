"""Streaming daily active user and retention counts over flat events."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    expr,
    inline,
    sort_array,
    struct,
    timestamp_seconds,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from dwellmark.functions.measures import sum_columns
from dwellmark.functions.times import DAYS_PER_WEEK
from dwellmark.schemas import DATE, LONG, schema
from dwellmark.streaming.distinct import deduplicate_locally
from dwellmark.streaming.sink import start_upsert_stream, start_stream
from dwellmark.warehouse import Change, Table, Warehouse, flat, newest_per

# Separate from the batch-loaded table, whose counts the streaming totals would otherwise overwrite.
DAU = replace(
    flat.DAU, name="streamed_daily_active_users", qualify=newest_per("event_date")
)
RETENTION = Table(
    "user_retention",
    schema(
        event_date=DATE, new_users=LONG, returning_users=LONG, revisited_users_7d=LONG
    ),
    key=("event_date",),
)

_SECONDS_PER_DAY = 24 * 60 * 60


def track_dau(
    events: DataFrame,
    warehouse: Warehouse,
    lateness_days: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact daily active user counts in ``DAU``.

    By default there is no watermark, so all late events are accepted and the state holds every user-day. With
    ``lateness_days``, a day is finalized once an event dated that many days later has arrived: its state is evicted,
    its count stays in the table and further late events for it are dropped.
    """
    # Watermarks need a time-zone-aware timestamp. Midnight UTC keeps days exactly 24 hours apart in any session zone.
    midnight = timestamp_seconds(
        unix_date("event_date").cast("long") * _SECONDS_PER_DAY
    )
    activity = deduplicate_locally(events.select("user_id", "event_date")).withColumn(
        "day", midnight
    )
    if lateness_days is not None:
        activity = activity.withWatermark("day", f"{lateness_days} days")
    counts = (
        activity.dropDuplicates(["day", "user_id"])
        .groupBy("day", "event_date")
        .agg(count("*").alias("dau"))
    )
    return start_upsert_stream(counts, warehouse, DAU, interval)


def track_retention(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily new, returning and revisiting user counts in ``RETENTION``, restating past days for late events.

    The state holds each user's active dates, so it grows by at most one entry per user per day. When a user has a new
    active date, their previous contribution to the counts is retracted and the updated one is added, so the cost of a
    micro-batch depends only on the histories of the users in it.
    """
    # In a streaming query this is the micro-batch timestamp, which Spark checkpoints and reuses on replay.
    batch_time = current_timestamp()
    user_histories = (
        deduplicate_locally(events.select("user_id", "event_date"))
        .dropDuplicates()
        .withColumn("learned_at", batch_time)
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("event_date", "learned_at"))).alias("days"))
        .select(
            col("days.event_date").alias("present"),
            F.filter("days", lambda day: day["learned_at"] != batch_time)[
                "event_date"
            ].alias("former"),
        )
    )

    def apply_deltas(change: Change, batch_df: DataFrame) -> None:
        deltas = batch_df.select(
            inline(
                concat(
                    _retention_contributions("present", 1),
                    _retention_contributions("former", -1),
                )
            )
        )
        grouped = change.read(RETENTION).unionByName(deltas).groupBy("event_date")
        change.rewrite(
            RETENTION,
            grouped.agg(
                *sum_columns("new_users", "returning_users", "revisited_users_7d")
            ),
        )

    return start_stream(
        user_histories, warehouse, RETENTION.name, apply_deltas, interval
    )


def _retention_contributions(dates_col: str, sign: int) -> Column:
    """Return a user's contribution to the counts for each of their sorted active dates, multiplied by ``sign``."""
    return expr(
        f"""transform({dates_col}, (day, i) -> struct(
            day AS event_date,
            if(i = 0, {sign}, 0) AS new_users,
            if(i > 0, {sign}, 0) AS returning_users,
            if(datediff(get({dates_col}, i + 1), day) <= {DAYS_PER_WEEK}, {sign}, 0) AS revisited_users_7d))"""
    )
