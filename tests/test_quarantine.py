"""Tests for detecting and quarantining crawler sessions. All traffic is synthetic."""

import random
from datetime import timedelta

import pytest

from dwellmark.jobs import marts
from dwellmark.jobs.quarantine import (
    QUARANTINED_EVENTS,
    QuarantineCounts,
    quarantine_crawlers,
)
from dwellmark.operators.automation import detect_automated_sessions
from dwellmark.warehouse import flat
from tests.support import (
    LOAD_1,
    LOAD_2,
    SimulatedCrash,
    CrashingWarehouse,
    assert_matches_sql,
    at,
    row_counts,
    connect_duckdb,
    event,
    make_events_df,
    rows,
    table,
)


def make_click_burst(user_id, offsets, start="03-02 23:59:30", **fields):
    """Return one click per offset (in seconds from `start`), each with a distinct content ID."""
    timestamps = (at(start) + timedelta(seconds=offset) for offset in offsets)
    return [
        event(ts, user_id=user_id, content_id=content_id, **fields)
        for content_id, ts in enumerate(timestamps)
    ]


def test_detection_window_is_inclusive_to_the_microsecond_and_crosses_midnight(spark):
    records = (
        make_click_burst(1, [0] * 9 + [60])
        + make_click_burst(2, [0] * 9 + [60.000001]) * 2
        + make_click_burst(3, range(12), event_type="like")
    )
    records += [
        *make_click_burst(4, range(12), session_id="unknown_session"),
        event("03-02 10:00:00", user_id=5, content_id=None),
    ]
    result = rows(
        detect_automated_sessions(make_events_df(spark, records)).drop("session_id")
    )
    assert sorted(result) == [
        (1, 10, 10, True),
        (2, 20, 9, False),
        (3, 12, 0, False),
        (5, 1, 0, False),
    ]


def test_peak_counts_match_range_join_with_tied_timestamps(spark):
    rng, records = random.Random(1), []
    for _ in range(6000):
        event_ts = at("03-02 23:58:00") + timedelta(
            seconds=20 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
        )
        user_id = 1 if rng.random() < 1 / 3 else rng.randint(2, 40)
        records.append(
            event(
                event_ts,
                rng.choice(["click", "view_end", "like"]),
                user_id,
                content_id=rng.randrange(30),
            )
        )
    connection = connect_duckdb(fact_user_events=records, incident_events=[])
    assert_matches_sql(
        detect_automated_sessions(make_events_df(spark, records)),
        connection,
        "quarantine_automated_traffic",
    )


def test_quarantine_corrects_daily_tables_and_is_crash_safe_and_reversible(
    spark, warehouse
):
    def ingest(records):
        with warehouse.change() as change:
            change.append(flat.EVENTS, table(spark, "fact_user_events", records))
            marts.refresh_flat_mart(change, LOAD_1)
            marts.refresh_dau(change)

    def read_daily_metrics():
        return rows(warehouse.read(flat.MART), "unique_viewers", "created_at"), rows(
            warehouse.read(flat.DAU), "dau"
        )

    ingest(make_click_burst(1, [0]))
    ingest(make_click_burst(2, range(10)) + make_click_burst(2, [0], event_type="like"))
    original_rows = row_counts(warehouse.read(flat.EVENTS))
    with pytest.raises(SimulatedCrash):
        quarantine_crawlers(CrashingWarehouse(warehouse, flat.EVENTS), LOAD_2)
    assert row_counts(warehouse.read(flat.EVENTS)) == original_rows

    assert quarantine_crawlers(warehouse, LOAD_2) == QuarantineCounts(
        kept=1, quarantined=11
    )
    assert (
        row_counts(warehouse.read(flat.EVENTS))
        + row_counts(warehouse.read(QUARANTINED_EVENTS))
        == original_rows
    )
    assert read_daily_metrics() == ([(1, LOAD_1)], [(1,)])
    ingest(make_click_burst(2, [0], session_id="by hand"))
    assert read_daily_metrics() == ([(2, LOAD_1)], [(2,)])
    assert quarantine_crawlers(warehouse, LOAD_2, min_contents=11) == QuarantineCounts(
        kept=13, quarantined=0
    )
