"""Streaming sessionization and click attribution over flat events.

Spark's session windows and stream-stream outer joins require a watermark and cannot retract emitted rows. These
jobs accept arbitrarily late events instead: each batch appends its changed rows, which supersede earlier versions.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dwellmark.functions.measures import is_event_type
from dwellmark.functions.times import (
    to_clamped_date,
    from_micros,
    time_bucket,
    to_micros,
)
from dwellmark.operators.attribution import (
    ATTRIBUTION_WINDOW,
    attribute_clicks,
    select_clicks,
    select_impressions,
)
from dwellmark.operators.merging import null_safe_join, union_all
from dwellmark.operators.sessions import JOURNEY_KEY, VISIT_GAP
from dwellmark.schemas import BINARY, LONG, STRING, TIMESTAMP_NTZ, schema
from dwellmark.streaming.distinct import aggregate_locally
from dwellmark.streaming.sink import start_upsert_stream, start_stream
from dwellmark.warehouse import Change, Grain, Table, Warehouse, newest_per

# Visits never shrink, so a visit is superseded when another visit's time range contains it.
VISITS = Table(
    "visits",
    schema(
        user_id=LONG,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        events=LONG,
        clicks=LONG,
    ),
    key=("user_id", "started_at"),
    qualify="""(ended_at <= max(ended_at) OVER (
        PARTITION BY user_id ORDER BY started_at, batch_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE""",
)

_JOURNEY_KEY_SCHEMA = schema(user_id=LONG, session_id=STRING, content_id=LONG)
_IMPRESSION_SCHEMA = schema(
    impression_id=LONG, impression_ts=TIMESTAMP_NTZ, referrer=STRING
)
IMPRESSIONS = Table(
    "seen_impressions",
    schema(_JOURNEY_KEY_SCHEMA, _IMPRESSION_SCHEMA),
    time="impression_ts",
    grain=Grain.DAY,
)
ATTRIBUTED_CLICKS = Table(
    "attributed_clicks",
    schema(
        _JOURNEY_KEY_SCHEMA,
        schema(click_id=LONG, click_ts=TIMESTAMP_NTZ),
        _IMPRESSION_SCHEMA,
    ),
    key=("click_id",),
    time="click_ts",
    grain=Grain.DAY,
    qualify=newest_per("click_id"),
)


def track_visits(
    events: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = VISIT_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's events into ``VISITS``, starting a new visit after inactivity longer than ``gap``.

    Streaming state holds each user's visits, so its size per user is bounded by the time range covered. A batch
    reads state only for the users it contains, and writes the visits it creates, extends or merges.
    """
    event_micros = to_micros(col("event_ts"))
    single_event_visits = events.withColumns(
        {
            "slot": time_bucket(col("event_ts"), gap),
            "started_at": event_micros,
            "ended_at": event_micros,
            "events": lit(1).cast("long"),
            "clicks": is_event_type("click").eqNullSafe(True).cast("long"),
        }
    )
    # Each time bucket is one gap wide, so a user's events in the same bucket belong to the same visit.
    aggregates = {
        "started_at": "min",
        "ended_at": "max",
        "events": "sum",
        "clicks": "sum",
    }
    partial_visits = aggregate_locally(
        single_event_visits, ["user_id", "slot"], **aggregates
    ).drop("slot")
    updated_visits = _sessionize_with_state(partial_visits, gap // timedelta.resolution)
    timestamp_cols = {
        name: from_micros(col(name)) for name in ("started_at", "ended_at")
    }
    return start_upsert_stream(
        updated_visits.withColumns(timestamp_cols), warehouse, VISITS, interval
    )


def track_attribution(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each click into ``ATTRIBUTED_CLICKS`` with its attributed impression, regardless of arrival order.

    A late impression can match an unbounded number of clicks, more than fit in one streaming state row. Each batch
    therefore joins against the stored impressions and clicks in the relevant date partitions instead.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        new_events = change.hold(batch_df)
        change.append(IMPRESSIONS, select_impressions(new_events))
        journey_keys = change.hold(new_events.select(JOURNEY_KEY).dropna().distinct())

        def read_history(table: Table, *offsets: timedelta) -> DataFrame:
            """Read stored rows for the batch's journey keys, on the dates of its event times plus each offset."""
            if change.base.is_empty(table):
                return change.base.read(table)
            offset_dates = array(
                *(to_clamped_date(col("event_ts") + offset) for offset in offsets)
            )
            days = table.days_of(
                new_events.select(explode(offset_dates).alias(table.time))
            )
            return change.base.read(table, days, matching=journey_keys)

        # An impression can match clicks until its attribution window ends, which may be on the next day.
        stored_clicks = change.hold(
            read_history(ATTRIBUTED_CLICKS, timedelta(0), ATTRIBUTION_WINDOW)
        )
        # A stored click already has its best match so far, so only a new impression can replace it.
        impressions = union_all(
            [
                select_impressions(new_events),
                read_history(IMPRESSIONS, -ATTRIBUTION_WINDOW, timedelta(0)),
                stored_clicks.where("impression_id IS NOT NULL").select(
                    IMPRESSIONS.schema.names
                ),
            ]
        )
        clicks = attribute_clicks(
            select_clicks(new_events).unionByName(
                stored_clicks.drop(*_IMPRESSION_SCHEMA.names)
            ),
            impressions,
        )
        change.append(
            ATTRIBUTED_CLICKS,
            null_safe_join(
                clicks, stored_clicks, ["click_id", "impression_id"], "left_anti"
            ),
        )

    attribution_events = events.where(is_event_type("impression", "click")).select(
        *JOURNEY_KEY, "event_id", "event_ts", "event_type", "referrer"
    )
    return start_stream(
        attribution_events, warehouse, ATTRIBUTED_CLICKS.name, process_batch, interval
    )


def _sessionize_with_state(partial_visits: DataFrame, gap: int) -> DataFrame:
    """Merge a stream of partial visits into per-user state. Timestamps and ``gap`` are in microseconds."""
    columns = partial_visits.columns

    def merge_intervals(intervals: np.ndarray) -> np.ndarray:
        """Merge (start, end, *counters) rows that overlap or are at most ``gap`` apart, summing their counters."""
        intervals = intervals[np.argsort(intervals[:, 0])]
        start_indices = np.flatnonzero(
            np.r_[
                True, intervals[1:, 0] > np.maximum.accumulate(intervals[:-1, 1]) + gap
            ]
        )
        visits = np.add.reduceat(intervals, start_indices)
        visits[:, 0], visits[:, 1] = intervals[start_indices, 0], np.maximum.reduceat(
            intervals[:, 1], start_indices
        )
        return visits

    def update_state(
        key: tuple[int], pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_visits = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, len(columns) - 1)
        # An extra trailing column counts the new partial visits in each visit, so only changed visits are emitted.
        visits = np.pad(stored_visits, ((0, 0), (0, 1)))
        for pdf in pdfs:
            visits = merge_intervals(
                np.vstack(
                    [
                        visits,
                        np.pad(
                            pdf.to_numpy()[:, 1:], ((0, 0), (0, 1)), constant_values=1
                        ),
                    ]
                )
            )
        state.update((visits[:, :-1].tobytes(),))
        yield pd.DataFrame(
            np.insert(visits[visits[:, -1] > 0, :-1], 0, *key, axis=1), columns=columns
        )

    return partial_visits.groupBy("user_id").applyInPandasWithState(
        update_state,
        partial_visits.schema,
        schema(visits=BINARY),
        "update",
        GroupStateTimeout.NoTimeout,
    )
