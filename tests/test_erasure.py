"""Tests for user erasure in the flat and star schema warehouses, using synthetic users and events."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dwellmark.cli import main
from dwellmark.jobs import erasure, marts, sketches
from dwellmark.jobs.erasure import ERASURES, erase_users
from dwellmark.warehouse import ConcurrentChange, Warehouse, flat, star
from tests.support import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    SimulatedCrash,
    CrashingWarehouse,
    row_counts,
    day,
    event,
    make_events_df,
    rows,
    table,
)


def make_users_df(spark, *user_ids):
    return table(spark, "dim_users", [{"user_id": user_id} for user_id in user_ids])


def user_ids_in_files(directory):
    files = [pq.ParquetFile(path).read() for path in directory.rglob("*.parquet")]
    return {
        user_id
        for file in files
        if "user_id" in file.column_names
        for user_id in file["user_id"].to_pylist()
    }


@pytest.fixture
def successor(spark, tmp_path):
    return Warehouse(spark, tmp_path / "successor")


def test_flat_erasure_is_retryable_after_crash_and_removes_all_user_data(
    spark, warehouse, successor, tmp_path
):
    clicks = [event("03-02 10:00:00", user_id=user_id) for user_id in (1, 2, 2)]
    single_user_clicks = [
        event("04-09 10:00:00", user_id=2, content_id=content_id)
        for content_id in (11, None)
    ]
    with warehouse.change() as change:
        change.append(flat.USERS, make_users_df(spark, 1, 2))
        change.append(flat.EVENTS, make_events_df(spark, clicks + single_user_clicks))
        change.append(
            flat.REJECTED_REQUESTS,
            table(spark, "live_requests", [{"body": '{"user_id": 2'}]),
        )
        marts.refresh_flat_mart(change, LOAD_1)
        marts.refresh_dau(change)
    sketches.store_user_sketches(warehouse)
    source_version = warehouse.snapshot().version
    users_df = make_users_df(spark, 2, 2, 99, None)

    with pytest.raises(SimulatedCrash):
        erase_users(
            warehouse, users_df, CrashingWarehouse(successor, flat.EVENTS), LOAD_2
        )
    assert successor.snapshot().version == 0
    removed = erase_users(warehouse, users_df, successor, LOAD_2)

    other_tables = (
        flat.USERS,
        flat.MART,
        flat.DAU,
        flat.REJECTED_REQUESTS,
        sketches.USER_SKETCHES,
    )
    assert +Counter(removed) == {flat.EVENTS.name: 4, flat.USER_DAYS.name: 2} | {
        tbl.name: 1 for tbl in other_tables
    }
    assert dict(rows(successor.read(ERASURES), "table_name", "removed_rows")) == removed
    assert row_counts(successor.read(flat.EVENTS)) == row_counts(
        warehouse.read(flat.EVENTS).filter("user_id = 1")
    )
    assert rows(successor.read(flat.MART), "content_id", "clicks", "created_at") == [
        (10, 1, LOAD_1)
    ]
    assert rows(successor.read(flat.DAU)) == [(day("03-02"), 1)]
    assert user_ids_in_files(tmp_path / "successor") == {1}
    assert warehouse.snapshot().version == source_version


def test_star_erasure_matches_natural_and_surrogate_keys_without_reuse_and_is_idempotent(
    spark, warehouse, successor, tmp_path
):
    keys = {"content_sk": 5, "event_type_sk": 1}
    facts = [
        event(
            "03-02 10:00:00",
            user_id=user_id,
            user_sk=user_sk,
            event_sk=event_sk,
            **keys,
        )
        for event_sk, (user_id, user_sk) in enumerate(
            [(1, 7), (1, 800), (2, 7), (2, 800)], start=1
        )
    ]
    users = [{"user_id": 1, "user_sk": 7}, {"user_id": 2, "user_sk": 800}]
    with warehouse.change() as change:
        change.append(star.USERS, table(spark, "dim_users", users))
        change.append(
            star.EVENT_TYPES,
            table(spark, "dim_event_types", [keys | {"event_type_code": "click"}]),
        )
        change.append(star.FACTS, table(spark, "fact_events", facts))
    marts.refresh_star_mart(warehouse, LOAD_1)

    removed = erase_users(warehouse, make_users_df(spark, 2), successor, LOAD_2)
    assert +Counter(removed) == {star.USERS.name: 1, star.FACTS.name: 3}
    assert rows(successor.read(star.FACTS), "event_sk", "user_id", "user_sk") == [
        (1, 1, 7)
    ]
    assert rows(successor.read(star.MART), "clicks", "created_at", "updated_at") == [
        (1, LOAD_1, LOAD_2)
    ]
    assert [successor.snapshot().last_key(tbl) for tbl in (star.USERS, star.FACTS)] == [
        800,
        4,
    ]

    rerun_target = Warehouse(spark, tmp_path / "third")
    assert not any(
        erase_users(successor, make_users_df(spark, 2), rerun_target, LOAD_3).values()
    )
    assert row_counts(rerun_target.read(star.FACTS)) == row_counts(
        successor.read(star.FACTS)
    )
    assert set(rows(rerun_target.read(ERASURES), "erased_at")) == {(LOAD_2,), (LOAD_3,)}


def test_concurrent_write_aborts_erasure(spark, warehouse, successor, monkeypatch):
    def add_user(*_):
        with warehouse.change() as change:
            change.append(flat.USERS, make_users_df(spark, change.version))

    add_user()
    monkeypatch.setattr(erasure, "_summarise_again", add_user)
    with pytest.raises(ConcurrentChange):
        erase_users(warehouse, make_users_df(spark), successor, LOAD_2)
    assert successor.snapshot().version == 0


def test_cli_prints_removed_counts_and_rejects_non_empty_target(
    spark, warehouse, successor, tmp_path, capsys
):
    with warehouse.change() as change:
        change.append(flat.USERS, make_users_df(spark, 1, 2))
    make_users_df(spark, 2).write.parquet(f"{tmp_path}/closed")
    command = ["erase-users", warehouse.path, f"{tmp_path}/closed", successor.path]
    assert main(command) == 0
    assert json.loads(capsys.readouterr().out) == {flat.USERS.name: 1}
    assert main(command) == 1
    assert rows(successor.read(flat.USERS), "user_id") == [(1,)]
