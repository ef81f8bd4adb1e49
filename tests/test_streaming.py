"""Test streaming jobs with multiple batches, out-of-order data and crashes against SQL over the data received."""

import json
import uuid
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dwellmark.jobs import marts
from dwellmark.jobs.housekeeping import compact_partitions
from dwellmark.jobs.star_load import create_star_schema
from dwellmark.plans import streams
from dwellmark.schemas import INPUT_TABLES
from dwellmark.sources.streams import read_file_stream
from dwellmark.streaming import audience, content, ingest, journeys
from dwellmark.streaming.distinct import deduplicate_locally
from dwellmark.streaming.replay import replay_in_order
from dwellmark.streaming.sink import start_stream
from dwellmark.warehouse import Table, flat, star
from tests.support import (
    LOAD_1,
    CrashingWarehouse,
    arrow_table,
    assert_matches_sql,
    at,
    row_counts,
    connect_duckdb,
    day,
    event,
    make_events_df,
    with_load_metadata,
    raw_event,
    rows,
    table,
    with_event_ids,
)

TRACKERS = {
    "stream_dau": (audience.track_dau, audience.DAU),
    "stream_user_retention": (audience.track_retention, audience.RETENTION),
    "stream_daily_mart": (content.track_daily_mart, content.MART),
    "stream_hourly_ctr": (content.track_hourly_ctr, content.HOURLY_CTR),
    "stream_trending_contents": (content.track_trending, content.TRENDING),
    "stream_visits": (journeys.track_visits, journeys.VISITS),
    "stream_click_attribution": (
        journeys.track_attribution,
        journeys.ATTRIBUTED_CLICKS,
    ),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes records to a new landing file and returns a stream over all landed files."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batch(records, name="fact_user_events"):
        pq.write_table(
            arrow_table(name, records), landing_dir / f"{uuid.uuid4().hex}.parquet"
        )
        return read_file_stream(spark, landing_dir, INPUT_TABLES[name])

    return write_batch


@pytest.fixture
def opened(monkeypatch):
    """Record the directories scanned by query plans, keyed by table name."""
    scanned_paths = defaultdict(set)
    original_scan = Table.scan

    def recording_scan(table_def, spark, paths):
        scanned_paths[table_def.name].update(paths)
        return original_scan(table_def, spark, paths)

    monkeypatch.setattr(Table, "scan", recording_scan)
    return scanned_paths


def count_parquet_rows(paths):
    files = (
        file
        for path in paths
        for file in Path(urlparse(path).path).rglob("part-*.parquet")
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


def add_dimensions(warehouse, layout):
    with warehouse.change() as txn:
        txn.append(
            layout.USERS,
            table(warehouse.spark, "dim_users", [{"user_id": 1}, {"user_id": 2}]),
        )
        txn.append(
            layout.CONTENTS,
            table(warehouse.spark, "dim_contents", [{"content_id": 10}]),
        )


def make_request(request_id, event_ts, user_id=1):
    body = {
        "event_ts": event_ts,
        "user_id": user_id,
        "session_id": "s",
        "content_id": 10,
        "event_type": "click",
    }
    return {"request_id": request_id, "received_at": LOAD_1, "body": json.dumps(body)}


def test_local_deduplication_reduces_hot_key_before_shuffle(spark):
    users = spark.range(0, 30_000, 1, 2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS user_id", "'a' AS session_id"
    )
    deduped_counts = row_counts(deduplicate_locally(users))
    assert deduped_counts.keys() == row_counts(users).keys()
    assert deduped_counts[None, "a"] <= 4


def test_late_event_merges_multi_day_visits(warehouse, arrive):
    events = [
        event(at("03-01 12:00:00") + timedelta(minutes=30 * step))
        for step in range(200)
    ]
    journeys.track_visits(
        arrive(events[:72] + events[73:]), warehouse
    ).awaitTermination()
    assert sorted(rows(warehouse.read(journeys.VISITS), "events")) == [(72,), (127,)]
    journeys.track_visits(arrive(events[72:73]), warehouse).awaitTermination()
    assert rows(warehouse.read(journeys.VISITS)) == [
        (1, events[0]["event_ts"], events[-1]["event_ts"], 200, 200)
    ]


def test_click_is_attributed_to_late_impression_from_previous_month(warehouse, arrive):
    click, too_early, in_window = with_event_ids(
        [
            event("03-01 00:10:00"),
            event("02-28 23:39:59", "impression"),
            event("02-28 23:40:00", "impression"),
        ]
    )
    for record, impression_id in ((click, None), (too_early, None), (in_window, 3)):
        journeys.track_attribution(arrive([record]), warehouse).awaitTermination()
        assert rows(
            warehouse.read(journeys.ATTRIBUTED_CLICKS), "click_id", "impression_id"
        ) == [(1, impression_id)]


def test_attribution_prunes_partitions_to_batch_dates(warehouse, arrive, opened):
    history = [
        event(f"03-{day_num:02d} 10:00:00", kind)
        for day_num in range(1, 21)
        for kind in ("impression", "click")
    ]
    records = with_event_ids([*history, event("03-05 10:10:00")])
    journeys.track_attribution(arrive(records[:-1]), warehouse).awaitTermination()
    opened.clear()
    journeys.track_attribution(arrive(records[-1:]), warehouse).awaitTermination()
    assert (
        count_parquet_rows(opened[journeys.IMPRESSIONS.name])
        == count_parquet_rows(opened[journeys.ATTRIBUTED_CLICKS.name])
        == 1
    )
    clicks = warehouse.read(journeys.ATTRIBUTED_CLICKS)
    assert_matches_sql(
        clicks, connect_duckdb(fact_user_events=records), "stream_click_attribution"
    )


def test_watermark_evicts_dau_state_and_preserves_counts(warehouse, arrive):
    def run_batch(*visits):
        stream = arrive(
            [event(f"{date} 12:00:00", user_id=user_id) for date, user_id in visits]
        )
        query = audience.track_dau(stream, warehouse, lateness_days=3)
        query.awaitTermination()
        return {
            operator.operatorName: operator.numRowsTotal
            for operator in query.lastProgress.stateOperators
        }

    assert run_batch(("03-06", 1), ("03-06", 2), ("03-07", 1))["dedupe"] == 3
    assert run_batch(("03-09", 1))["dedupe"] == 2
    run_batch(("03-06", 1), ("03-06", 3), ("03-07", 1), ("03-07", 3))
    assert dict(rows(warehouse.read(audience.DAU))) == {
        day("03-06"): 2,
        day("03-07"): 2,
        day("03-09"): 1,
    }


def test_bounded_state_dau_is_between_on_time_and_total_counts(spark, tiny_data):
    bounds_sql = """
        SELECT event_date, count(DISTINCT user_id) FILTER (newest - event_date < 3), count(DISTINCT user_id)
        FROM (SELECT *, max(event_date) OVER (ORDER BY event_id) AS newest FROM fact_user_events) GROUP BY event_date
    """
    counts = dict(rows(streams.stream_dau_bounded_state(spark, tiny_data)))
    for date, on_time_users, total_users in (
        connect_duckdb(tiny_data).execute(bounds_sql).fetchall()
    ):
        assert on_time_users <= counts.pop(date, 0) <= total_users
    assert not counts


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_requests_are_ingested_exactly_once_and_atomically_with_derived_tables(
    spark, warehouse, arrive, crash_after_commit
):
    add_dimensions(warehouse, flat)
    with warehouse.change() as txn:
        txn.append(flat.EVENTS, make_events_df(spark, [event("01-05 10:00:00")]))
    marts.build_flat_mart(warehouse, LOAD_1)

    late_request = make_request(1, "2026-01-05")
    recent_requests = [
        make_request(2, "2026-04-01", user_id=2),
        make_request(3, "2026-04-01", user_id=3),
    ]
    requests = arrive([late_request, late_request, *recent_requests], "live_requests")
    refreshes = [marts.refresh_flat_mart, marts.refresh_dau]
    crashing_warehouse = CrashingWarehouse(warehouse, flat.MART, crash_after_commit)
    with pytest.raises(StreamingQueryException):
        ingest.ingest_requests(
            requests, crashing_warehouse, refreshes
        ).awaitTermination()
    assert warehouse.read(flat.EVENTS).count() == (4 if crash_after_commit else 1)
    ingest.ingest_requests(requests, warehouse, refreshes).awaitTermination()

    assert (
        len(set(rows(warehouse.read(flat.EVENTS), "event_id")))
        == warehouse.read(flat.EVENTS).count()
        == 4
    )
    assert rows(warehouse.read(flat.REJECTED_REQUESTS), "request_id", "reason") == [
        (3, "unknown_user")
    ]
    assert dict(rows(warehouse.read(flat.DAU))) == {day("01-05"): 1, day("04-01"): 1}
    old_row, new_row = sorted(
        rows(
            warehouse.read(flat.MART),
            "stat_date",
            "clicks",
            "unique_viewers",
            "created_at",
        )
    )
    assert (old_row, new_row[:3]) == (
        (day("01-05"), 3, 1, LOAD_1),
        (day("04-01"), 1, 1),
    )

    requests = arrive(
        [make_request(4, "2026-01-05"), make_request(5, "2026-01-05", user_id=2)],
        "live_requests",
    )
    ingest.ingest_requests(requests, warehouse, refreshes).awaitTermination()
    assert dict(rows(warehouse.read(flat.DAU))) == {day("01-05"): 2, day("04-01"): 1}
    assert sorted(rows(warehouse.read(flat.MART), "clicks", "unique_viewers")) == [
        (1, 1),
        (5, 2),
    ]


def test_deduplication_keeps_first_valid_raw_event_across_batches(warehouse, arrive):
    create_star_schema(warehouse, LOAD_1)
    add_dimensions(warehouse, star)
    records = with_load_metadata(
        [
            raw_event("a", user_id="9"),
            raw_event("a", event_type="hover"),
            raw_event("a"),
            raw_event("a", event_ts="2026-01-01"),
            raw_event("b"),
        ]
    )
    for batch in (records[:3], records[3:]):
        ingest.load_star_events(
            arrive(batch, "raw_events"), warehouse
        ).awaitTermination()
    facts = warehouse.read(star.FACTS).join(
        warehouse.read(star.EVENT_TYPES), "event_type_sk"
    )
    assert sorted(rows(facts, "source_row", "event_type_code")) == [
        (1, "hover"),
        (4, "view"),
    ]


def test_replay_delivers_rows_exactly_once_and_in_order(spark, warehouse):
    batches = []

    def collect_batch(_txn, batch_df):
        batches.append(sorted(rows(batch_df)))

    shuffled_df = spark.range(900).repartition(4)
    replay_in_order(
        shuffled_df,
        ["id"],
        lambda stream: start_stream(stream, warehouse, "replay", collect_batch),
    )
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == [
        (number,) for number in range(900)
    ]


def test_stream_with_trigger_interval_keeps_running(warehouse, arrive):
    query = audience.track_dau(
        arrive([event("03-02 10:00:00")]), warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        arrive([event("03-02 11:00:00", user_id=2)])
        query.processAllAvailable()
        assert rows(warehouse.read(audience.DAU)) == [(day("03-02"), 2)]
    finally:
        query.stop()


@pytest.mark.parametrize("name", ["stream_visits", "stream_click_attribution"])
def test_handles_min_and_max_timestamps(warehouse, arrive, name):
    job, output_table = TRACKERS[name]
    timestamps = [
        datetime.min,
        datetime(9999, 12, 31, 23, 59, 59),
        at("03-02 10:00:00"),
    ]
    records = with_event_ids(
        event(ts, kind)
        for kind in ("click", "impression", "click")
        for ts in timestamps
    )
    for start in range(0, 9, 3):
        job(arrive(records[start : start + 3]), warehouse).awaitTermination()
    assert_matches_sql(
        warehouse.read(output_table), connect_duckdb(fact_user_events=records), name
    )


def test_trackers_do_not_modify_batch_loaded_metrics(spark, warehouse, arrive):
    with warehouse.change() as txn:
        txn.append(
            flat.EVENTS,
            make_events_df(
                spark,
                [event("03-02 10:00:00", user_id=user_id) for user_id in range(3)],
            ),
        )
        marts.refresh_flat_mart(txn)
        marts.refresh_dau(txn)
    stream = arrive([event("03-02 11:00:00")])
    for job in (content.track_daily_mart, audience.track_dau):
        job(stream, warehouse).awaitTermination()
    assert (
        rows(warehouse.read(flat.MART), "clicks")
        == rows(warehouse.read(flat.DAU), "dau")
        == [(3,)]
    )


def test_refresh_catches_up_after_skipped_batch_then_scans_only_new_events(
    warehouse, arrive, opened
):
    def ingest_one(request, refreshes=(marts.refresh_flat_mart, marts.refresh_dau)):
        ingest.ingest_requests(
            arrive([request], "live_requests"), warehouse, refreshes
        ).awaitTermination()

    add_dimensions(warehouse, flat)
    ingest_one(make_request(1, "2026-03-01"))
    ingest_one(make_request(2, "2026-03-01"))
    ingest_one(make_request(3, "2026-03-02"), refreshes=())
    compact_partitions(warehouse, [flat.EVENTS])
    ingest_one(make_request(4, "2026-03-01"))

    opened.clear()
    ingest_one(make_request(5, "2026-03-01", user_id=2))
    assert count_parquet_rows(opened[flat.EVENTS.name]) == 1
    assert dict(rows(warehouse.read(flat.DAU))) == {day("03-01"): 2, day("03-02"): 1}
    assert sorted(rows(warehouse.read(flat.MART), "clicks", "unique_viewers")) == [
        (1, 1),
        (4, 2),
    ]


def test_late_event_updates_only_its_user_state_without_scanning_visits(
    warehouse, arrive, opened
):
    history = [
        event(f"03-{day_num:02d} 10:00:00", user_id=user_id)
        for user_id in range(100)
        for day_num in range(1, 11)
    ]
    journeys.track_visits(arrive(history), warehouse).awaitTermination()
    query = journeys.track_visits(
        arrive([event("03-01 09:30:00", user_id=7)]), warehouse
    )
    query.awaitTermination()
    assert not opened
    assert [
        (state.numRowsTotal, state.numRowsUpdated)
        for state in query.lastProgress.stateOperators
    ] == [(100, 1)]
    assert row_counts(warehouse.read(journeys.VISITS), "events") == {(1,): 999, (2,): 1}


def fact_id(number):
    return str(uuid.UUID(int=number))


def store_facts(warehouse, numbers):
    """Append January facts directly, simulating a writer other than the stream."""
    facts = [event("01-05 10:00:00", event_id=fact_id(number)) for number in numbers]
    with warehouse.change() as txn:
        txn.append(star.FACTS, table(warehouse.spark, "fact_events", facts))


def make_event_extract(*numbers):
    return (
        with_load_metadata([raw_event(fact_id(number)) for number in numbers]),
        "raw_events",
    )


def test_restarted_star_stream_deduplicates_without_rescanning_old_facts(
    warehouse, arrive, opened
):
    add_dimensions(warehouse, star)
    store_facts(warehouse, range(1000))
    ingest.load_star_events(
        arrive(*make_event_extract(1, 1000)), warehouse
    ).awaitTermination()
    opened.clear()
    ingest.load_star_events(
        arrive(*make_event_extract(2, 1000, 1001)), warehouse
    ).awaitTermination()
    assert count_parquet_rows(opened[star.FACTS.name]) == 1
    assert row_counts(warehouse.read(star.FACTS), "event_id") == {
        (fact_id(number),): 1 for number in range(1002)
    }


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_star_stream_deduplicates_against_external_writes_while_stopped_or_running(
    warehouse, arrive, crash_after_commit
):
    add_dimensions(warehouse, star)
    store_facts(warehouse, [0])
    stream = arrive(*make_event_extract(0, 1, 2))
    with pytest.raises(StreamingQueryException):
        ingest.load_star_events(
            stream, CrashingWarehouse(warehouse, star.FACTS, crash_after_commit)
        ).awaitTermination()
    store_facts(warehouse, [3] if crash_after_commit else [2, 3])
    query = ingest.load_star_events(stream, warehouse, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        store_facts(warehouse, [4])
        arrive(*make_event_extract(*range(6)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert row_counts(warehouse.read(star.FACTS), "event_id") == {
        (fact_id(number),): 1 for number in range(6)
    }


def test_streaming_mart_update_preserves_created_at(warehouse, arrive):
    content.track_daily_mart(
        arrive([event("03-02 10:00:00")]), warehouse
    ).awaitTermination()
    [(created_at,)] = rows(warehouse.read(content.MART), "created_at")
    content.track_daily_mart(
        arrive([event("03-02 11:00:00"), event("03-03 11:00:00")]), warehouse
    ).awaitTermination()
    new_row, updated_row = sorted(
        rows(warehouse.read(content.MART), "clicks", "created_at")
    )
    assert updated_row == (2, created_at) and new_row[1] > created_at
