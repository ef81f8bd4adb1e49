"""Jobs that build and refresh the daily mart tables.

A refresh upserts mart rows: it updates metrics, preserves created_at and never deletes. Incremental refreshes track
a high-water mark on the event log, so they are idempotent and the next run catches up on a missed one.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dwellmark.functions.measures import is_event_type, sum_columns
from dwellmark.functions.times import time_literal, utc_now
from dwellmark.jobs.progress import clear_watermark, consume_new_rows
from dwellmark.operators.dimensions import with_event_type
from dwellmark.operators.marts import (
    ADDITIVE_METRICS,
    content_daily,
    content_daily_star,
    aggregate_with_viewers,
    with_rates,
)
from dwellmark.operators.merging import filter_new_rows, upsert_rows
from dwellmark.vocabulary import VIEWER_EVENT_TYPES
from dwellmark.warehouse import Change, Table, Warehouse, flat, star


def build_flat_mart(
    warehouse: Warehouse,
    at: datetime,
    mart: Table = flat.MART,
    events_before: datetime | None = None,
) -> None:
    """Recompute ``flat.MART`` or ``flat.SLIM_MART`` from all events, or only those before ``events_before``."""
    with warehouse.change() as change:
        events = change.read(flat.EVENTS)
        if events_before:
            events = events.filter(col("event_ts") < time_literal(events_before))
        change.upsert(
            mart,
            content_daily(events).withColumn("created_at", time_literal(at)),
            keep=["created_at"],
        )


def refresh_flat_mart(change: Change, at: datetime | None = None) -> None:
    """Incrementally refresh ``flat.MART`` from the event log, appending only the rows affected by new events.

    An empty mart gets a full build. The first refresh after that rescans the log to initialize
    ``flat.MART_COUNTS`` and ``flat.VIEWERS``. Later refreshes read only new events.
    """
    created_at = time_literal(at or utc_now())
    if change.is_empty(flat.MART):
        change.append(
            flat.MART,
            content_daily(change.read(flat.EVENTS)).withColumn(
                "created_at", created_at
            ),
        )
        return
    is_first_refresh = change.is_empty(flat.MART_COUNTS)
    events = consume_new_rows(change, flat.EVENTS, flat.MART.name).dropna(
        subset=["content_id"]
    )
    events = events.withColumnRenamed("event_date", "stat_date")
    days = flat.MART.days_of(events)
    key_cols = list(flat.MART.key)
    if not days:
        return
    new_viewers = _append_new_keys(
        change, flat.VIEWERS, events.filter(is_event_type(*VIEWER_EVENT_TYPES)), days
    )
    delta_counts = change.hold(aggregate_with_viewers(events, new_viewers))
    existing_counts = change.read(
        flat.MART_COUNTS, days, matching=delta_counts.select(key_cols)
    )
    totals = change.hold(
        existing_counts.unionByName(delta_counts)
        .groupBy(key_cols)
        .agg(*sum_columns(*ADDITIVE_METRICS, "unique_viewers"))
    )
    change.append(flat.MART_COUNTS, totals)
    updates = (
        with_rates(totals).withColumn("created_at", created_at).to(flat.MART.schema)
    )
    if is_first_refresh:
        change.upsert(flat.MART, updates, keep=["created_at"])
    else:
        existing_rows = change.read(
            flat.MART, days, matching=delta_counts.select(key_cols)
        )
        change.append(
            flat.MART,
            upsert_rows(existing_rows, updates, key_cols, keep=["created_at"]),
        )


def refresh_dau(change: Change) -> None:
    """Incrementally refresh ``flat.DAU``, the small table behind dashboards. The first run reads all events.

    ``flat.USER_DAYS`` tracks the users already counted each day, which avoids rescanning the log and double counting.
    """
    events = consume_new_rows(change, flat.EVENTS, flat.DAU.name)
    if days := flat.USER_DAYS.days_of(events):
        dau_delta = _append_new_keys(change, flat.USER_DAYS, events, days).selectExpr(
            "event_date", "1L AS dau"
        )
        change.rewrite(
            flat.DAU,
            change.read(flat.DAU)
            .union(dau_delta)
            .groupBy("event_date")
            .agg(*sum_columns("dau")),
        )


def rebuild_flat_tables(change: Change, at: datetime) -> None:
    """Rebuild any populated mart and DAU tables after events are removed from the log, dropping stale rows."""
    for mart in (flat.MART, flat.SLIM_MART):
        if not change.is_empty(mart):
            updates = change.hold(
                content_daily(change.read(flat.EVENTS)).withColumn(
                    "created_at", time_literal(at)
                )
            )
            existing_rows = change.read(mart, matching=updates.select(*mart.key))
            change.rewrite(
                mart,
                upsert_rows(
                    existing_rows,
                    updates.to(mart.schema),
                    mart.key,
                    keep=["created_at"],
                ),
            )
    has_dau = not change.is_empty(flat.DAU)
    for table in (flat.MART_COUNTS, flat.VIEWERS, flat.USER_DAYS, flat.DAU):
        change.clear(table)
    for incremental_table in (flat.MART, flat.DAU):
        clear_watermark(change, incremental_table.name)
    if has_dau:
        refresh_dau(change)


def refresh_star_mart_incremental(warehouse: Warehouse, at: datetime) -> None:
    """Recompute the days of ``star.MART`` with new facts since the last run. The first run recomputes all days."""
    with warehouse.change() as change:
        if days := star.FACTS.days_of(
            consume_new_rows(change, star.FACTS, star.MART.name)
        ):
            _upsert_star_mart(change, change.read(star.FACTS, days), at, days)


def refresh_star_mart(
    warehouse: Warehouse,
    at: datetime,
    loaded_since: datetime | None = None,
    loaded_before: datetime | None = None,
) -> None:
    """Recompute ``star.MART``, using ``at`` as the audit timestamp.

    Args:
        loaded_since: recompute only the days with facts loaded at or after this time, however old the days are. Other
            days are neither read nor written. Pass the earliest load time that the previous run did not cover.
        loaded_before: exclude facts loaded at or after this time, to build a point-in-time version of the mart.
    """
    with warehouse.change() as change:
        days = None
        if loaded_since:
            days = star.FACTS.days_of(
                change.read(star.FACTS).filter(
                    col("created_at") >= time_literal(loaded_since)
                )
            )
        facts = change.read(star.FACTS, days)
        if loaded_before:
            facts = facts.filter(col("created_at") < time_literal(loaded_before))
        _upsert_star_mart(change, facts, at, days)


def _upsert_star_mart(
    change: Change, facts: DataFrame, at: datetime, days: list[date] | None
) -> None:
    daily_metrics = content_daily_star(
        with_event_type(facts, change.read(star.EVENT_TYPES))
    )
    updates = daily_metrics.withColumns(
        {"created_at": time_literal(at), "updated_at": time_literal(at)}
    )
    change.upsert(star.MART, updates, keep=["created_at"], days=days)


def _append_new_keys(
    change: Change, state_table: Table, events: DataFrame, days: list[date]
) -> DataFrame:
    """Append and return the event keys missing from ``state_table``. All events must fall within ``days``."""
    keys = events.select(*state_table.key).distinct()
    if not change.is_empty(state_table):
        keys = filter_new_rows(keys, change.read(state_table, days), state_table.key)
    new_keys = change.hold(keys)
    change.append(state_table, new_keys)
    return new_keys
