"""Tests for the CSV star schema load and its downstream jobs. All extracts are synthetic."""

import re
from dataclasses import astuple

import pytest

from dwellmark.jobs.marts import refresh_star_mart
from dwellmark.jobs.migration import migrate_flat_events
from dwellmark.jobs.star_load import create_star_schema, load_star, register_event_types
from dwellmark.operators.cleaning import (
    MissingColumns,
    clean_contents,
    clean_events,
    clean_users,
)
from dwellmark.sources.csv_files import read_extract
from dwellmark.warehouse import star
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
    raw_event,
    rows,
    settings,
    table,
    write_csv,
)

TITLE = 'Two\nlines, "quoted" \\'
OVERLONG_EVENT = raw_event(referrer="x" * 101)


def write_raw_dir(
    path,
    users=({"user_id": "1"},),
    contents=({"content_id": "10"},),
    events=(raw_event(),),
):
    for name, records in (("users", users), ("contents", contents), ("events", events)):
        write_csv(path / f"{name}.csv", records)
    return str(path)


def snapshot_tables(warehouse):
    return {
        table_def.name: row_counts(warehouse.read(table_def))
        for table_def in (*star.DIMENSIONS, star.FACTS)
    }


def test_second_load_overwrites_attributes_keeps_keys_and_adds_only_new_facts(
    warehouse, tmp_path
):
    first_raw_dir = write_raw_dir(
        tmp_path / "first",
        users=[
            {"region": "north", "user_id": "1"},
            {"region": "south", "user_id": "1.0"},
            {"user_id": "x"},
        ],
        contents=[{"content_id": "10", "content_title": TITLE}],
        events=[
            raw_event("a"),
            raw_event("a"),
            raw_event("b", user_id="2", event_type="Zoom"),
        ],
    )
    assert [
        astuple(counts) for counts in load_star(warehouse, first_raw_dir, LOAD_1)
    ] == [
        ("dim_users", "written", 3, 1, 1, 1, 1),
        ("dim_contents", "written", 1, 1, 1, 1, 1),
        ("fact_events", "written", 3, 2, 1, 1, 1),
    ]
    assert rows(warehouse.read(star.CONTENTS), "content_title") == [(TITLE,)]
    event_types_df = warehouse.read(star.EVENT_TYPES).orderBy("event_type_sk")
    assert rows(event_types_df, "event_type_code", "event_group")[8:] == [
        ("Zoom", "other"),
        ("view", "consumption"),
    ]

    second_raw_dir = write_raw_dir(
        tmp_path / "second",
        users=[{"user_id": "2"}, {"user_id": "1"}],
        events=[raw_event("a", event_ts="2026-01-01"), raw_event("b", user_id="2")],
    )
    assert astuple(load_star(warehouse, second_raw_dir, LOAD_2)[2]) == (
        "fact_events",
        "written",
        2,
        2,
        2,
        1,
        2,
    )
    assert sorted(
        rows(
            warehouse.read(star.USERS),
            "user_id",
            "user_sk",
            "region",
            "created_at",
            "updated_at",
        )
    ) == [
        (1, 1, "unknown", LOAD_1, LOAD_2),
        (2, 2, "unknown", LOAD_2, LOAD_2),
    ]
    assert sorted(
        rows(
            warehouse.read(star.FACTS),
            "event_sk",
            "user_sk",
            "event_date",
            "created_at",
        )
    ) == [
        (1, 1, day("03-02"), LOAD_1),
        (2, 2, day("03-02"), LOAD_2),
    ]


def test_load_recovers_from_crash_and_is_idempotent(warehouse, tmp_path):
    raw_dir = write_raw_dir(
        tmp_path / "raw", events=[raw_event("a"), raw_event("b", event_ts="2026-01-01")]
    )
    create_star_schema(warehouse, LOAD_1)
    with pytest.raises(SimulatedCrash):
        load_star(CrashingWarehouse(warehouse, star.FACTS), raw_dir, LOAD_1)
    after_crash = snapshot_tables(warehouse)
    assert not after_crash.pop("fact_events")

    assert [
        counts.inserted_rows for counts in load_star(warehouse, raw_dir, LOAD_1)
    ] == [0, 0, 2]
    after_retry = snapshot_tables(warehouse)
    assert {name: after_retry[name] for name in after_crash} == after_crash

    assert [
        counts.inserted_rows for counts in load_star(warehouse, raw_dir, LOAD_1)
    ] == [0, 0, 0]
    assert snapshot_tables(warehouse) == after_retry


@pytest.mark.parametrize(
    ("extract", "statuses", "stored"),
    [
        (
            {"users": [{"user_id": "1", "gender": "x" * 11}]},
            "refused skipped skipped",
            [0, 0, 8, 0],
        ),
        (
            {"contents": [{"content_id": "10", "content_type": "x" * 31}]},
            "written refused skipped",
            [1, 0, 8, 0],
        ),
        (
            {"events": [raw_event(user_id="9", event_type="x" * 31)]},
            "written written skipped",
            [1, 1, 8, 0],
        ),
        (
            {"events": [raw_event("a"), OVERLONG_EVENT]},
            "written written refused",
            [1, 1, 9, 0],
        ),
        (
            {"events": [raw_event("a"), OVERLONG_EVENT | {"user_id": "9"}]},
            "written written written",
            [1, 1, 9, 1],
        ),
    ],
)
def test_overlong_value_aborts_load_at_the_affected_write(
    warehouse, tmp_path, extract, statuses, stored
):
    report = load_star(warehouse, write_raw_dir(tmp_path / "raw", **extract), LOAD_1)
    assert [counts.status for counts in report] == statuses.split()
    assert [
        table_rows.total() for table_rows in snapshot_tables(warehouse).values()
    ] == stored


@pytest.mark.parametrize("clean", [clean_users, clean_contents, clean_events])
def test_extract_is_parsed_once_and_codegen_stays_within_jit_limit(
    spark, tmp_path, capsys, clean
):
    write_csv(tmp_path / "extract.csv", [raw_event()])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cleaned_df = clean(read_extract(spark, str(tmp_path / "extract.csv"), LOAD_1))
        cleaned_df.explain("codegen")
    codegen_output = capsys.readouterr().out
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) <= 8000
    assert not re.search(r"Filter .*regexp_extract", codegen_output)


def test_missing_files_and_columns_are_reported_before_any_write(warehouse, tmp_path):
    write_csv(tmp_path / "users.csv", [{"user_id": "1"}])
    write_csv(
        tmp_path / "events.csv",
        [],
        ["event_id", "event_ts", "user_id", "content_id", "event_type"],
    )
    with pytest.raises(FileNotFoundError, match="contents.csv or content.csv"):
        load_star(warehouse, tmp_path, LOAD_1)
    write_csv(tmp_path / "content.csv", [{"content_id": "10"}])
    with pytest.raises(MissingColumns, match="session_id"):
        load_star(warehouse, tmp_path, LOAD_1)
    assert warehouse.snapshot().is_empty(star.USERS)


def test_register_event_types_adds_missing_types_and_preserves_existing_rows(
    spark, warehouse
):
    existing_type = {
        "event_type_sk": 40,
        "event_type_code": "like",
        "event_group": "applause",
    }
    events = make_events_df(
        spark,
        [event("03-02 10:00:00", code) for code in ("é", "like", "click", "View", "z")],
    )
    with warehouse.change() as txn:
        txn.append(star.EVENT_TYPES, table(spark, "dim_event_types", [existing_type]))
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            assert register_event_types(txn, events, LOAD_1) == 10
    first, *added = rows(
        warehouse.read(star.EVENT_TYPES).orderBy("event_type_sk"),
        "event_type_code",
        "event_group",
    )
    assert first == ("like", "applause")
    assert added == sorted(added)
    assert {("click", "exposure"), ("View", "other")} <= set(added)


def test_create_star_schema_is_idempotent(warehouse):
    create_star_schema(warehouse, LOAD_1)
    create_star_schema(warehouse, LOAD_2)
    assert warehouse.snapshot().version == 1
    assert warehouse.read(star.EVENT_TYPES).count() == 8


@pytest.mark.parametrize("last_region", ["one line", "two\nlines"])
def test_row_order_is_preserved_across_part_files_and_splits(
    spark, tmp_path, last_region
):
    for part, size in (("a", 300), ("b", 900)):
        records = [
            {"user_id": line % 100, "region": f"{part}{line}"} for line in range(size)
        ]
        write_csv(
            tmp_path / f"{part}.csv", [*records, {"user_id": 0, "region": last_region}]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        users = rows(
            clean_users(read_extract(spark, str(tmp_path), LOAD_1)), "user_id", "region"
        )
    assert sorted(users) == [(line, f"a{line}") for line in range(100)]


@pytest.mark.parametrize("region", ["north", "two\nlines"])
def test_reads_spreadsheet_exports_with_byte_order_mark(spark, tmp_path, region):
    (tmp_path / "users.csv").write_text(
        f'user_id,a.b,region\r\n1,x,"{region}"\r\n\r\n', "utf-8-sig", newline=""
    )
    users = clean_users(read_extract(spark, str(tmp_path / "users.csv"), LOAD_1))
    assert rows(users, "user_id", "region") == [(1, region)]


@pytest.mark.parametrize("region", ["7", "two\nlines"])
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, region):
    write_csv(tmp_path / "a.csv", [{"user_id": 1, "region": region}])
    write_csv(tmp_path / "b.csv", [{"region": region, "user_id": 2}])
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        clean_users(read_extract(spark, str(tmp_path), LOAD_1)).collect()


def test_migration_and_mart_refresh_are_incremental(spark, warehouse, tmp_path):
    raw_dir = write_raw_dir(
        tmp_path / "raw", events=[raw_event("a"), raw_event(event_ts="2026-01-05")]
    )
    load_star(warehouse, raw_dir, LOAD_1)
    refresh_star_mart(warehouse, LOAD_1)
    files_before = warehouse.read(star.MART, [day("03-02")]).inputFiles()

    late_events = [
        event("01-05 10:00:00", dwell_seconds=-4),
        event("01-06 10:00:00", "hover"),
    ]
    late_events += [
        event("01-07 10:00:00", user_id=9),
        event("01-07 10:00:00", content_id=None),
    ]
    assert (
        migrate_flat_events(warehouse, make_events_df(spark, late_events), LOAD_2) == 2
    )
    assert (
        migrate_flat_events(warehouse, make_events_df(spark, late_events), LOAD_3) == 0
    )

    for _ in range(2):
        refresh_star_mart(warehouse, LOAD_3, loaded_since=LOAD_2)
        mart = rows(
            warehouse.read(star.MART),
            "stat_date",
            "impressions",
            "clicks",
            "created_at",
            "updated_at",
        )
        assert sorted(mart) == [
            (day("01-05"), 1, 1, LOAD_1, LOAD_3),
            (day("01-06"), 0, 0, LOAD_3, LOAD_3),
            (day("03-02"), 1, 0, LOAD_1, LOAD_1),
        ]
    assert warehouse.read(star.MART, [day("03-02")]).inputFiles() == files_before
