"""Tests for the strictly validated flat warehouse load, using synthetic files."""

import pytest

from dwellmark.jobs.flat_load import FlatLoadCounts, load_flat
from dwellmark.jobs.marts import refresh_dau
from dwellmark.operators.quality import ConstraintViolation
from dwellmark.warehouse import flat
from tests.support import (
    LOAD_1,
    LOAD_2,
    SimulatedCrash,
    CrashingWarehouse,
    day,
    event,
    make_events_df,
    raw_event,
    rows,
    settings,
    write_csv,
)

USER = {"user_id": 1, "signup_at": "2026-01-01"}
CONTENT = {
    "content_id": 10,
    "content_title": "A title",
    "content_category": "news",
    "content_type": "video",
    "publish_at": "2026-01-01",
}


def write_raw_dir(path, users=(USER,), contents=(CONTENT,), **event_files):
    write_csv(path / "users.csv", users, list(USER))
    write_csv(path / "content.csv", contents, list(CONTENT))
    for name, records in (event_files or {"events": [raw_event()]}).items():
        write_csv(path / "events.csv" / f"{name}.csv", records)
    return str(path)


def test_records_rejected_files_and_updates_mart_on_later_loads(warehouse, tmp_path):
    first_dir = write_raw_dir(
        tmp_path / "first",
        good=[raw_event(event_type="impression")] * 2,
        bad=[raw_event(event_type="click"), raw_event(event_ts="yesterday")],
    )
    assert load_flat(warehouse, first_dir, LOAD_1) == FlatLoadCounts(
        users=1, contents=1, events=2, refused_files=1
    )
    [(file_id, type_error_count)] = rows(
        warehouse.read(flat.REJECTED_FILES), "file_id", "mistyped_lines"
    )
    assert (file_id.rpartition("/")[2], type_error_count) == ("bad.csv", 1)

    second_dir = write_raw_dir(
        tmp_path / "second", users=[], contents=[], more=[raw_event(event_type="click")]
    )
    assert load_flat(warehouse, second_dir, LOAD_2) == FlatLoadCounts(
        users=0, contents=0, events=1, refused_files=0
    )
    assert rows(
        warehouse.read(flat.MART),
        "stat_date",
        "impressions",
        "clicks",
        "ctr",
        "created_at",
    ) == [(day("03-02"), 2, 1, 0.5, LOAD_1)]


def test_preserves_header_mapping_and_line_numbers_across_splits(
    spark, warehouse, tmp_path
):
    raw_dir = write_raw_dir(tmp_path / "raw", other=[raw_event(dwell_seconds=2)])
    lines = [
        "" if line % 7 == 0 else f'{line},"a,""b""",click,1,2026-03-02'
        for line in range(2, 200)
    ]
    header = 'dwell_seconds,"session_id",event_type,user_id,event_ts'
    (tmp_path / "raw" / "events.csv" / "long.csv").write_text(
        "\n".join([header, *lines])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert load_flat(warehouse, raw_dir, LOAD_1).refused_files == 0
    expected = [
        (2, 2, "s"),
        *((line, line, 'a,"b"') for line in range(2, 200) if line % 7),
    ]
    assert sorted(
        rows(warehouse.read(flat.EVENTS), "source_row", "dwell_seconds", "session_id")
    ) == sorted(expected)


def test_batch_load_refreshes_dau_from_live_ingestion(spark, warehouse, tmp_path):
    with warehouse.change() as change:
        live_events_df = make_events_df(spark, [event("03-02 09:00:00", user_id=7)])
        change.append(flat.EVENTS, live_events_df)
        refresh_dau(change)
    load_flat(warehouse, write_raw_dir(tmp_path / "raw"), LOAD_1)
    assert rows(warehouse.read(flat.DAU)) == [(day("03-02"), 2)]


def test_allows_retry_after_crash_but_rejects_duplicate_load(warehouse, tmp_path):
    raw_dir = write_raw_dir(tmp_path / "raw")
    with pytest.raises(SimulatedCrash):
        load_flat(CrashingWarehouse(warehouse, flat.EVENTS), raw_dir, LOAD_1)
    assert load_flat(warehouse, raw_dir, LOAD_1).events == 1
    with pytest.raises(ConstraintViolation, match="user_id unique"):
        load_flat(warehouse, raw_dir, LOAD_2)
    assert warehouse.snapshot().version == 1


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"publish_at": "2026-02-30"}, "publish_at type"),
        ({"content_title": ""}, "content_title not_null"),
    ],
)
def test_invalid_dimension_row_fails_entire_load(warehouse, tmp_path, fault, message):
    with pytest.raises(ConstraintViolation, match=message):
        load_flat(
            warehouse,
            write_raw_dir(tmp_path / "raw", contents=[CONTENT | fault]),
            LOAD_1,
        )
    assert warehouse.snapshot().version == 0
