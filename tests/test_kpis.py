"""Tests for KPIs and marts, using 14 events with hand-computed expected results.

Session s3 crosses midnight. User 2 returns after exactly seven days and user 3 after eight; user 4 has no events.
"""

from datetime import date

import pytest

from dwellmark.operators import audience, content, marts, traffic
from dwellmark.operators.restatements import kpi_restatements
from tests.support import at, day, event, make_events_df, rows, table

EVENTS = [
    ("03-02 10:00:00", "impression", 1, 10, "s1", 0, "search"),
    ("03-02 10:00:05", "click", 1, 10, "s1", 0, "search"),
    ("03-02 10:00:07", "view_start", 1, 10, "s1", 0, "search"),
    ("03-02 10:00:37", "view_end", 1, 10, "s1", 30, "search"),
    ("03-02 10:00:38", "like", 1, 10, "s1", 0, "search"),
    ("03-02 10:00:39", "bookmark", 1, 10, "s1", 0, "search"),
    ("03-02 11:00:00", "impression", 2, 10, "s2", 0, "push"),
    ("03-02 23:59:50", "impression", 1, 11, "s3", 0, "push"),
    ("03-03 00:00:02", "click", 1, 11, "s3", 0, "push"),
    ("03-03 00:00:49", "view_end", 1, 11, "s3", 45, "push"),
    ("03-03 00:00:50", "share", 1, 11, "s3", 0, "push"),
    ("03-03 09:00:00", "view_end", 3, 20, "s4", 0, None),
    ("03-09 08:00:00", "impression", 2, 20, "s5", 0, "search"),
    ("03-11 08:00:00", "impression", 3, None, "s6", 0, "search"),
]
DAYS = [day(text) for text in ("03-02", "03-03", "03-09", "03-11")]


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(
        spark,
        [
            event(*fields, dwell_seconds=dwell, referrer=referrer)
            for *fields, dwell, referrer in EVENTS
        ],
    )


@pytest.fixture(scope="module")
def users(spark):
    records = [
        {"user_id": 1, "signup_at": at("02-23 09:00:00"), "region": "north"},
        {"user_id": 2, "signup_at": at("03-01 23:00:00"), "region": "south"},
        {"user_id": 3, "signup_at": at("03-02 00:00:00")},
        {"user_id": 4, "signup_at": at("03-02 12:00:00"), "region": "north"},
    ]
    return table(spark, "dim_users", records)


@pytest.fixture(scope="module")
def contents(spark):
    records = [
        {"content_id": 10, "content_category": "news", "content_type": "article"},
        {"content_id": 11, "content_category": "news", "content_type": "video"},
        {"content_id": 20, "content_category": "tech", "content_type": "shortform"},
    ]
    return table(spark, "dim_contents", records)


def with_dates(*values):
    return [(date, *value) for date, value in zip(DAYS, values)]


def test_daily_user_metrics(events):
    assert rows(audience.dau(events)) == with_dates([2], [2], [1], [1])
    assert rows(audience.get_latest_days(audience.dau(events), 2)) == [
        (DAYS[3], 1),
        (DAYS[2], 1),
    ]
    assert rows(audience.new_vs_returning(events)) == with_dates(
        (2, 0), (1, 1), (0, 1), (0, 1)
    )


def test_rates_are_uncapped_and_null_for_zero_denominator(events):
    assert rows(traffic.ctr_daily(events)) == with_dates(
        (3, 1, 0.3333), (0, 1, None), (1, 0, 0.0), (1, 0, 0.0)
    )
    assert rows(traffic.funnel_daily(events), "completion_rate") == [
        (1.0,),
        (2.0,),
        (None,),
        (None,),
    ]


def test_zero_dwell_is_excluded_from_averages(events, contents):
    assert rows(traffic.dwell_daily(events)) == with_dates([30.0], [45.0])
    by_type = content.dwell_by_content_type(events, contents)
    assert rows(by_type) == [("shortform", None), ("video", 45.0), ("article", 30.0)]


def test_day_seven_is_a_revisit_and_day_eight_is_churn(events):
    assert rows(audience.revisit_rate(events)) == with_dates(
        (2, 2, 1.0), (2, 0, 0.0), (1, 0, 0.0), (1, 0, 0.0)
    )
    assert rows(audience.revisit_rate(events, horizon=8), "revisited_users_8d") == [
        (2,),
        (1,),
        (0,),
        (0,),
    ]
    assert rows(audience.churn_rate(events)) == with_dates(
        (2, 2, 0, 0.0, 0.0),
        (2, 0, 2, 1.0, 0.5),
        (1, 0, 1, 1.0, 0.6667),
        (1, 0, 1, 1.0, 0.75),
    )


def test_null_rates_sort_last(events, contents):
    assert rows(traffic.referrer_ctr(events)) == [
        ("push", 2, 1, 0.5),
        ("search", 3, 1, 0.3333),
        (None, 0, 0, None),
    ]
    assert rows(content.category_engagement(events, contents)) == [
        ("news", 3, 2, 1.5),
        ("tech", 0, 0, None),
    ]


def test_cohorts_start_on_monday_and_exclude_users_without_events(events, users):
    assert rows(audience.cohort_d1_retention(events, users)) == [
        (day("02-23"), 2, 1, 0.5),
        (day("03-02"), 1, 0, 0.0),
    ]


def test_rankings_include_last_seven_days_and_future_dates(events, contents):
    def get_ranking(as_of):
        return rows(
            content.top_by_score(events, contents, day(as_of)),
            "content_id",
            "ranking_score",
        )

    assert get_ranking("03-08") == [(11, 5.0), (10, 4.5), (20, 0.0)]
    assert get_ranking("03-09") == [(11, 5.0), (20, 0.0)]
    assert get_ranking("02-01") == get_ranking("03-08")
    by_viewers = content.top_by_viewers(events, contents, day("03-08"))
    assert rows(by_viewers, "content_id", "uv") == [(10, 1), (11, 1), (20, 1)]


def test_category_rankings_use_different_tiebreakers(spark, contents):
    actions = [("click", 10), ("click", 10), ("like", 11), ("view_end", 11)]
    tied_df = make_events_df(
        spark,
        [
            event("03-02 10:00:00", event_type, content_id=content_id)
            for event_type, content_id in actions
        ],
    )
    assert rows(
        content.category_chart(tied_df, contents, day("03-02"), n=1), "content_id"
    ) == [(11,)]
    assert rows(
        content.slim_category_chart(tied_df, contents, day("03-02"), n=1), "content_id"
    ) == [(10,)]


def test_fewer_than_ten_users_get_distinct_deciles(events, users):
    assert sorted(rows(audience.activity_deciles(events, users))) == [
        (1, "north", "unknown", 2, 10, 5.0, 1),
        (2, "south", "unknown", 2, 2, 1.0, 2),
        (3, "unknown", "unknown", 2, 2, 1.0, 3),
    ]


def test_mart_defaults_undefined_rates_to_zero(events):
    assert sorted(rows(marts.content_daily(events))) == [
        (DAYS[0], 10, 2, 1, 1, 1, 0, 0, 30.0, 0.5, 2.0),
        (DAYS[0], 11, 1, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
        (DAYS[1], 11, 0, 1, 1, 0, 0, 1, 45.0, 0.0, 1.0),
        (DAYS[1], 20, 0, 0, 1, 0, 0, 0, 0.0, 0.0, 0.0),
        (DAYS[2], 20, 1, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_rolling_active_users_drop_to_zero_during_long_gap(spark):
    events = make_events_df(spark, [event("01-01 10:00:00"), event("02-10 10:00:00")])
    series = [
        tuple(values) for _, *values in rows(audience.rolling_active_users(events))
    ]
    active = [(1, 1, 1, 1.0)]
    assert (
        series
        == active
        + [(0, 1, 1, 0.0)] * 6
        + [(0, 0, 1, 0.0)] * 23
        + [(0, 0, 0, None)] * 10
        + active
    )


@pytest.mark.parametrize(
    "expected_end", [date.min, day("03-05"), day("03-19"), date(2031, 1, 1)]
)
@pytest.mark.parametrize("n", [3, 30])
def test_dau_latest_is_independent_of_expected_end_date(events, n, expected_end):
    assert (
        rows(audience.dau_latest(events, n, expected_end))
        == list(zip(DAYS, [2, 2, 1, 1]))[::-1][:n]
    )


def test_dau_latest_prunes_old_partitions(spark, events, tmp_path):
    events.write.partitionBy("event_date").parquet(str(tmp_path / "log"))
    partitioned_df = spark.read.parquet(str(tmp_path / "log"))
    # Corrupt the oldest partition so that the query fails if it is scanned.
    for file in (tmp_path / "log" / "event_date=2026-03-02").glob("*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    assert rows(audience.dau_latest(partitioned_df, 1, day("03-11"))) == [
        (day("03-11"), 1)
    ]


def test_late_arriving_facts_restate_kpis_without_double_counting_users(spark):
    arrivals = [
        ("view", 1, "03-01"),
        ("view", 1, "03-03"),
        ("click", 2, "03-03"),
        ("view", 2, "03-12"),
    ]
    facts = [
        event(
            "03-02 10:00:00",
            user_id=user_id,
            referrer=event_type,
            created_at=at(load_date),
        )
        for event_type, user_id, load_date in arrivals
    ]
    facts.append(event("03-03 10:00:00", referrer="click", created_at=at("03-03")))
    assert rows(
        kpi_restatements(
            table(spark, "fact_events", facts).withColumnRenamed(
                "referrer", "event_type"
            )
        )
    ) == [
        (day("03-02"), day("03-01"), -1, 1, 1, 1, 1, 0, 0, 0.25),
        (day("03-02"), day("03-03"), 1, 2, 3, 2, 2, 1, 0.5, 0.75),
        (day("03-02"), day("03-12"), 10, 1, 4, 2, 3, 1, 0.3333, 1),
        (day("03-03"), day("03-03"), 0, 1, 1, 1, 0, 1, None, 1),
    ]
