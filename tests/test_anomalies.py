"""Tests for anomaly detection and root cause analysis, using incidents injected into ten weeks of synthetic traffic."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest

from dwellmark.operators.anomalies import explain_kpi_changes, rank_root_causes
from dwellmark.plans.catalog import QUERIES
from tests.conftest import sample_data_dir
from tests.support import at, connect_duckdb, day, event, make_events_df, rows, table

AS_OF = day("03-15")
OUTAGE = day("03-10")
CAMPAIGN = day("03-04")
BROKEN_LINKS = day("03-12")
STUCK_PLAYER = day("03-13")
REGULARS, VISITORS = range(60), range(60, 120)


@pytest.fixture(scope="module")
def findings(spark):
    rng = random.Random(7)
    records = []
    for event_ts in (
        at("01-05 10:00:00") + timedelta(days=offset) for offset in range(75)
    ):
        event_date = event_ts.date()
        if event_date == OUTAGE:
            continue
        active_regulars = rng.sample(
            REGULARS, (55 if event_date.weekday() >= 5 else 35) + rng.randint(-2, 2)
        )
        for user_id in [
            *active_regulars,
            *(VISITORS if event_date == CAMPAIGN else []),
        ]:
            for content_id in range(4):
                referrer = [None, "home", "push", "push"][content_id]
                fields = {
                    "user_id": user_id,
                    "content_id": content_id,
                    "referrer": referrer,
                }
                records.append(event(event_ts, "impression", **fields))
                if rng.random() < 0.5 and not (
                    event_date == BROKEN_LINKS and referrer == "push"
                ):
                    dwell = (
                        900
                        if event_date == STUCK_PLAYER and content_id == 1
                        else rng.randint(20, 40)
                    )
                    records.append(event(event_ts, "click", **fields))
                    records.append(
                        event(event_ts, "view_end", **fields, dwell_seconds=dwell)
                    )
    users = [
        {"user_id": n, "acquisition_channel": "banner" if n in VISITORS else None}
        for n in range(120)
    ]
    contents = [
        {"content_id": n, "content_type": "video" if n == 1 else "article"}
        for n in range(4)
    ]
    dfs = (
        make_events_df(spark, records),
        table(spark, "dim_users", users),
        table(spark, "dim_contents", contents),
    )
    return explain_kpi_changes(*dfs, AS_OF).toArrow().to_pandas()


@pytest.mark.parametrize(
    ("kpi", "date", "direction", "dimension", "segment"),
    [
        ("dau", CAMPAIGN, 1, "acquisition_channel", "banner"),
        ("churn_rate_7d", CAMPAIGN, 1, "acquisition_channel", "banner"),
        ("dau", OUTAGE, -1, "acquisition_channel", None),
        ("ctr", BROKEN_LINKS, -1, "referrer", "push"),
        ("avg_dwell_seconds", STUCK_PLAYER, 1, "content_id", "1"),
        ("avg_dwell_seconds", STUCK_PLAYER, 1, "content_type", "video"),
    ],
)
def test_identifies_root_cause_of_incident(
    findings, kpi, date, direction, dimension, segment
):
    cause = findings.set_index(["kpi", "event_date", "dimension", "place"]).loc[
        kpi, date, dimension, 1
    ]
    assert cause.segment == segment if segment else cause.isna().segment
    assert cause.z_score * direction >= 3
    assert cause.share_of_change > 0.8


def test_specific_cause_ranks_above_catch_all_segments(spark, findings):
    causes_df = rank_root_causes(
        spark.createDataFrame(pa.Table.from_pandas(findings))
    ).where("place = 1")
    top_causes = {
        (date, metric): cause
        for date, metric, *cause in rows(causes_df.drop("place", "value", "expected"))
    }
    assert top_causes[CAMPAIGN, "dau"] == ["acquisition_channel", "banner"]
    assert top_causes[BROKEN_LINKS, "ctr"] == ["referrer", "push"]


def test_weekends_and_noise_cause_few_false_positives(findings):
    assert (
        len(set(findings.event_date) - {OUTAGE, CAMPAIGN, BROKEN_LINKS, STUCK_PLAYER})
        <= 2
    )


def test_single_segment_dimension_explains_entire_change(findings):
    gender_findings = findings[findings.dimension == "gender"]
    assert list(gender_findings.contribution) == pytest.approx(
        list(gender_findings.value - gender_findings.expected)
    )


def test_churn_is_evaluated_only_after_observation_window_closes(findings):
    assert findings[
        findings.kpi == "churn_rate_7d"
    ].event_date.max() <= AS_OF - timedelta(days=7)


def test_trailing_low_traffic_days_are_reported_as_provisional(spark):
    start = at("05-04 10:00:00")
    dau = {offset: 60 if offset == 26 else 20 for offset in range(28)} | {28: 1}
    records = [
        event(start + timedelta(days=offset), user_id=n)
        for offset, count in dau.items()
        for n in range(count)
    ]
    dimensions = table(spark, "dim_users", []), table(spark, "dim_contents", [])
    anomalies_df = explain_kpi_changes(make_events_df(spark, records), *dimensions)
    flagged_days = set(
        rows(anomalies_df.where("kpi = 'dau'"), "event_date", "provisional")
    )
    assert flagged_days == {(day("05-30"), False), (day("06-01"), True)}


@pytest.mark.parametrize(
    ("busy_days", "alarms"),
    [([14], [14]), ([30, 31], [30, 31]), (range(56, 98), range(56, 70))],
    ids=["earliest day that is judged", "two days", "lasting rise"],
)
def test_baseline_ignores_spikes_and_adapts_to_level_shifts(spark, busy_days, alarms):
    timestamps = [at("01-05 10:00:00") + timedelta(days=offset) for offset in range(98)]
    dau = [60 if offset in busy_days else 20 for offset in range(len(timestamps))]
    records = [
        event(event_ts, user_id=n)
        for event_ts, count in zip(timestamps, dau)
        for n in range(count)
    ]
    dimensions = table(spark, "dim_users", []), table(spark, "dim_contents", [])
    anomalies_df = explain_kpi_changes(
        make_events_df(spark, records), *dimensions
    ).where("kpi = 'dau'")
    assert set(rows(anomalies_df, "event_date", "expected")) == {
        (timestamps[offset].date(), 20) for offset in alarms
    }


def test_query_detects_sample_data_incidents_with_few_false_positives(spark):
    data_dir = sample_data_dir("sf0.1")
    connection = connect_duckdb(data_dir)
    connection.execute("""
        CREATE VIEW log AS FROM (FROM fact_user_events UNION ALL FROM incident_events)
        JOIN dim_users USING (user_id) LEFT JOIN dim_contents USING (content_id) WHERE event_date <= '2026-03-24'
    """)

    def top_n(column, measure, n=1):
        ranked = connection.execute(
            f"SELECT {column} FROM log GROUP BY 1 ORDER BY {measure} DESC NULLS LAST LIMIT {n}"
        )
        return [value for (value,) in ranked.fetchall()]

    [peak_dau_date] = top_n("event_date", "count(DISTINCT user_id)")
    [peak_dwell_date] = top_n(
        "event_date", "avg(nullif(dwell_seconds, 0)) FILTER (event_type = 'view_end')"
    )
    gain = " - ".join(
        f"count(DISTINCT user_id) FILTER (event_date = DATE '{peak_dau_date}' - {lag})"
        for lag in (0, 1)
    )
    dwell = f"sum(dwell_seconds) FILTER (event_date = '{peak_dwell_date}' AND event_type = 'view_end')"
    incidents = [
        (peak_dau_date, "dau", dim, gain)
        for dim in ("acquisition_channel", "referrer", "content_id")
    ]
    incidents += [(peak_dau_date, "churn_rate_7d", "acquisition_channel", gain)]
    incidents += [
        (peak_dwell_date, "avg_dwell_seconds", dim, dwell)
        for dim in ("device_type", "content_type")
    ]
    for date in top_n(
        "event_date",
        "-count_if(event_type = 'click') / count_if(event_type = 'impression')",
        2,
    ):
        incidents.append(
            (
                date,
                "ctr",
                "referrer",
                f"count_if(event_date = '{date}' AND event_type = 'impression')",
            )
        )

    causes_df = QUERIES["explain_kpi_changes"](spark, data_dir).where(
        "place <= 6 AND event_date <= '2026-03-24'"
    )
    detected = set(rows(causes_df, "event_date", "metric", "dimension", "segment"))
    assert {
        (*finding, dim, str(*top_n(dim, measure)))
        for *finding, dim, measure in incidents
    } - detected == set()
    assert len({date for date, *_ in detected}) <= 12
