"""Tests for the nightly batch job and reports on the loaded facts. All input files are synthetic."""

import pytest

from dwellmark.jobs.nightly import CATEGORY_REPORTS, run_nightly
from dwellmark.jobs.reports import UnknownKpi, kpi
from dwellmark.jobs.star_load import load_backlog
from dwellmark.operators.dimensions import join_dimensions, with_event_type
from dwellmark.operators.traffic import daily_overview
from dwellmark.vocabulary import FEED
from dwellmark.warehouse import Warehouse, star
from tests.support import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    SimulatedCrash,
    CrashingWarehouse,
    day,
    raw_event,
    rows,
    write_csv,
)


def write_raw_dir(path, category, *events):
    write_csv(path / "users.csv", [{"user_id": 1, "region": "north"}])
    write_csv(path / "contents.csv", [{"content_id": 10, "content_category": category}])
    write_csv(path / "events.csv", events)
    return str(path)


def test_next_run_backfills_mart_and_preserves_earlier_reports(
    spark, warehouse, tmp_path
):
    output_dir = str(tmp_path / "reports")
    first_dir = write_raw_dir(tmp_path / "1", "news", raw_event("a"))
    run_nightly(warehouse, first_dir, LOAD_1, output_dir)
    late_dir = write_raw_dir(
        tmp_path / "2",
        "news",
        raw_event("b", event_ts="2026-01-05", event_type="click"),
    )
    with pytest.raises(SimulatedCrash):
        run_nightly(
            CrashingWarehouse(warehouse, star.MART), late_dir, LOAD_2, output_dir
        )
    invalid_dir = write_raw_dir(
        tmp_path / "3", "sport", raw_event("c", referrer="x" * 101)
    )
    assert (
        run_nightly(warehouse, invalid_dir, LOAD_3, output_dir)[-1].status == "refused"
    )
    run_nightly(warehouse, first_dir, LOAD_1, output_dir)

    reports = Warehouse(spark, output_dir).read(CATEGORY_REPORTS)
    assert sorted(
        rows(
            reports,
            "load_ts",
            "stat_date",
            "content_category",
            "impressions",
            "clicks",
            "ctr",
        )
    ) == [
        (LOAD_1, day("03-02"), "news", 1, 0, 0),
        (LOAD_3, day("01-05"), "sport", 0, 1, None),
        (LOAD_3, day("03-02"), "sport", 1, 0, 0),
    ]


def test_backlog_commits_earlier_loads_before_failing_on_missing_directory(
    warehouse, tmp_path
):
    raw_dirs = {
        LOAD_1: write_raw_dir(tmp_path / "1", "news", raw_event("a")),
        LOAD_2: str(tmp_path / "absent"),
    }
    raw_dirs[LOAD_3] = write_raw_dir(tmp_path / "3", "news", raw_event("c"))
    with pytest.raises(FileNotFoundError):
        load_backlog(warehouse, raw_dirs)
    assert rows(warehouse.read(star.FACTS), "created_at") == [(LOAD_1,)]


def test_backlog_loads_oldest_first_and_supports_reporting(warehouse, tmp_path):
    raw_dirs = {
        LOAD_2: write_raw_dir(
            tmp_path / "2", "sport", raw_event("a"), raw_event("b", event_type="click")
        ),
        LOAD_1: write_raw_dir(tmp_path / "1", "news", raw_event("a", dwell_seconds=30)),
    }
    counts = load_backlog(warehouse, raw_dirs).filter("table_name = 'fact_events'")
    assert sorted(rows(counts, "load_ts", "raw_rows", "inserted_rows")) == [
        (LOAD_1, 1, 1),
        (LOAD_2, 2, 1),
    ]

    facts, *dimensions = map(warehouse.read, (star.FACTS, *star.DIMENSIONS))
    assert sorted(
        rows(
            join_dimensions(facts, *dimensions),
            "event_type",
            "region",
            "content_category",
        )
    ) == [
        ("click", "north", "sport"),
        ("view", "north", "sport"),
    ]
    assert rows(daily_overview(with_event_type(facts, dimensions[-1]), FEED)) == [
        (day("03-02"), 2, 1, 1, 1, 1, 30)
    ]
    assert rows(kpi(warehouse, "dwell_daily_feed")) == [(day("03-02"), 30)]
    with pytest.raises(UnknownKpi, match="funnel_daily"):
        kpi(warehouse, "funnel_daily")
