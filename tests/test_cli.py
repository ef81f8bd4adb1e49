"""End-to-end CLI tests that run commands in the order an operator would, using synthetic input."""

import json
from datetime import timedelta

import pytest

from dwellmark.cli import main
from dwellmark.functions.times import utc_now
from dwellmark.jobs.sketches import USER_SKETCHES
from dwellmark.streaming.audience import DAU
from dwellmark.streaming.journeys import VISITS
from dwellmark.warehouse import Warehouse, flat, star
from tests.support import day, raw_event, rows, write_csv


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def raw_dir(tmp_path):
    directory = tmp_path / "raw"
    content_attrs = {
        "content_title": "A title",
        "content_category": "news",
        "content_type": "video",
    }
    write_csv(directory / "users.csv", [{"user_id": 1, "signup_at": "2026-01-01"}])
    write_csv(
        directory / "contents.csv",
        [{"content_id": 10, "publish_at": "2026-01-01", **content_attrs}],
    )
    write_csv(
        directory / "events.csv",
        [raw_event("a", event_type="impression"), raw_event("b", event_type="click")],
    )
    return directory


def write_landing_dir(directory, record):
    directory.mkdir()
    (directory / "first.json").write_text(json.dumps(record))
    return directory


def test_csv_to_reports_pipeline(spark, run, raw_dir, warehouse, tmp_path):
    assert json.loads(run("load-flat", raw_dir, warehouse.path))["events"] == 2
    run("build-mart", warehouse.path, "--slim")
    assert rows(warehouse.read(flat.SLIM_MART), "ctr") == [(1.0,)]
    run("store-sketches", warehouse.path)
    assert rows(warehouse.read(USER_SKETCHES), "event_date") == [(day("03-02"),)]

    output_dir = tmp_path / "reports"
    for as_of, expected in (("2026-03-31", [(10,)]), ("2026-04-01", [])):
        run(
            "report",
            warehouse.path,
            output_dir,
            "--suite",
            "application",
            "--as-of",
            as_of,
        )
        assert (
            rows(Warehouse(spark, output_dir).read("category_top5"), "content_id")
            == expected
        )
    assert "2026-03-02" in run("show", output_dir, "ctr_daily")


def test_request_ingestion_to_star_mart_pipeline(
    spark, run, raw_dir, warehouse, tmp_path
):
    run("load-flat", raw_dir, warehouse.path)
    request = {"request_id": 1, "body": json.dumps(raw_event(event_ts="2026-03-03"))}
    requests_dir = write_landing_dir(tmp_path / "posted", request)
    run(
        "ingest-requests",
        requests_dir,
        warehouse.path,
        "--format",
        "json",
        "--refresh",
        "dau",
    )
    assert sorted(rows(warehouse.read(flat.DAU))) == [
        (day("03-02"), 1),
        (day("03-03"), 1),
    ]
    run("compact", warehouse.path, "--max-folders", 1)
    assert len(warehouse.read(flat.EVENTS).inputFiles()) == 1

    target = Warehouse(spark, tmp_path / "star")
    run("load-star", raw_dir, target.path, "--at", "2026-04-01")
    assert json.loads(run("migrate", warehouse.path, target.path)) == {
        "inserted_rows": 3
    }
    extract = raw_event("c", line_no=1, load_ts="2026-04-02T00:00:00")
    run(
        "ingest-extracts",
        write_landing_dir(tmp_path / "extracts", extract),
        target.path,
        "--format",
        "json",
    )
    run("refresh-star-mart", target.path)
    assert sorted(rows(target.read(star.MART), "impressions", "clicks")) == [
        (1, 0),
        (3, 2),
    ]


def test_rejected_load_returns_nonzero_exit_code(run, raw_dir, warehouse, caplog):
    run("load-star", raw_dir / "absent", warehouse.path, status=1)
    assert "has no users.csv" in caplog.text
    write_csv(raw_dir / "users.csv", [{"user_id": 1, "gender": "x" * 11}])
    assert (
        json.loads(run("load-star", raw_dir, warehouse.path, status=1))[0]["status"]
        == "refused"
    )


def test_track_writes_visits_metric(run, warehouse, tmp_path):
    events_dir = write_landing_dir(
        tmp_path / "events",
        {"user_id": 1, "event_ts": "2026-03-02T10:00:00", "event_type": "click"},
    )
    run("track", events_dir, warehouse.path, "--metric", "visits", "--format", "json")
    assert rows(warehouse.read(VISITS), "user_id", "clicks") == [(1, 1)]


def test_query_accepts_as_of_override(spark, run, tiny_data, tmp_path):
    assert "ranking_score" in run("query", "content_ranking", tiny_data)
    run(
        "query",
        "content_ranking",
        tiny_data,
        "--as-of",
        "2030-01-01",
        "--output",
        tmp_path / "chart",
    )
    assert spark.read.parquet(str(tmp_path / "chart")).isEmpty()


def test_warehouse_kpi_queries_default_to_current_date(
    spark, run, raw_dir, warehouse, tmp_path
):
    today = utc_now().date()
    clicks = [
        raw_event(event_ts=str(today - timedelta(days=age)), event_type="click")
        for age in (1, 20)
    ]
    write_csv(raw_dir / "events.csv", clicks)
    run("load-flat", raw_dir, warehouse.path)
    stdout = run("query", "dau_latest", warehouse.path)
    assert stdout.index(clicks[0]["event_ts"]) < stdout.index(clicks[1]["event_ts"])
    run("query", "content_ranking", warehouse.path, "--output", tmp_path / "chart")
    assert rows(spark.read.parquet(str(tmp_path / "chart")), "ranking_score") == [(1,)]
    run("query", "ctr_daily_feed", warehouse.path, status=1)


def test_track_writes_dau_with_bounded_state(run, warehouse, tmp_path):
    events_dir = write_landing_dir(
        tmp_path / "events", {"user_id": 1, "event_date": "2026-03-02"}
    )
    options = ("--metric", "dau", "--format", "json", "--lateness-days", 3)
    run("track", events_dir, warehouse.path, *options)
    assert rows(warehouse.read(DAU)) == [(day("03-02"), 1)]
