"""Tests that compare sketch estimates with exact results, at sizes where the sketches become approximate."""

from bisect import bisect_left, bisect_right

import pytest

from dwellmark.jobs.sketches import (
    USER_SKETCHES,
    VIEWER_SKETCHES,
    store_user_sketches,
    store_viewer_sketches,
)
from dwellmark.operators import audience, sketches
from dwellmark.plans import estimates
from dwellmark.warehouse import flat
from tests.support import (
    STATEMENTS,
    connect_duckdb,
    day,
    event,
    make_events_df,
    rows,
    table,
)


@pytest.fixture(scope="module")
def events(spark):
    return spark.range(400_000).selectExpr(
        "date_add(DATE '2026-01-20', int(id % 20 * 2)) AS event_date",
        "bigint(pow(pmod(xxhash64(id), 1000000) / 1e6, 2) * 200000) AS user_id",
        "least(id % 7, 3) AS content_id",
        "'view_end' AS event_type",
        "int(exp(pmod(xxhash64(id, 1), 1000) / 100)) - 2 AS dwell_seconds",
    )


@pytest.fixture(scope="module")
def exact(events):
    return events.toArrow().to_pandas()


@pytest.fixture(scope="module")
def contents(spark):
    records = [
        {"content_id": n, "content_category": name, "content_type": "video"}
        for n, name in enumerate("aZébx")
    ]
    return table(spark, "dim_contents", records)


def test_active_users_are_within_three_percent(events):
    estimated = rows(
        sketches.estimate_active_users(sketches.daily_user_sketches(events))
    )
    expected = rows(audience.rolling_active_users(events).drop("stickiness"))
    assert [row[0] for row in estimated] == [row[0] for row in expected]
    assert [row[1:] for row in estimated] == [
        pytest.approx(row[1:], rel=0.03) for row in expected
    ]


def test_monthly_reach_is_within_five_percent(events, exact):
    groups = exact.groupby(
        [exact.event_date.map(lambda date: date.replace(day=1)), "content_id"]
    ).user_id
    reach = rows(
        sketches.estimate_monthly_reach(sketches.daily_viewer_sketches(events))
    )
    assert {row[:2]: row[2] for row in reach} == groups.size().to_dict()
    assert {row[:2]: row[3] for row in reach} == pytest.approx(
        groups.nunique().to_dict(), rel=0.05
    )


def test_dwell_percentiles_are_within_rank_error_tolerance(events, contents, exact):
    result = rows(sketches.dwell_percentiles(events, contents))
    assert len(result) == 4
    for category, _, views, *percentiles in result:
        values = sorted(
            exact.dwell_seconds[
                (exact.content_id == "aZéb".index(category)) & (exact.dwell_seconds > 0)
            ]
        )
        assert views == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                bisect_left(values, value) / views - 0.002
                <= quantile
                <= bisect_right(values, value) / views + 0.002
            )


def test_threshold_deciles_assign_tied_users_to_same_decile(events):
    users = rows(
        sketches.threshold_deciles(events),
        "avg_events_per_active_day",
        "activity_decile",
    )
    values = sorted(value for value, _ in users)
    assert len(set(users)) == len(set(values))
    for value, decile in set(users):
        fraction_above = 1 - bisect_right(values, value) / len(values)
        assert (
            int(10 * max(fraction_above - 0.001, 0)) + 1
            <= decile
            <= int(10 * (fraction_above + 0.001)) + 1
        )


def test_audience_overlap_covers_each_pair_once(events, contents, exact):
    audiences = {
        "aZéb"[content_id]: set(users)
        for content_id, users in exact.groupby("content_id").user_id
    }
    pairs = rows(sketches.audience_overlap(events, contents))
    assert sorted(pair[:2] for pair in pairs) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, approx_union, approx_intersection in pairs:
        exact_union = len(audiences[a] | audiences[b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, len(audiences[a] & audiences[b])), abs=0.04 * exact_union
        )


def test_stored_sketches_are_exact_at_low_cardinality(spark, tiny_data):
    expected = (
        connect_duckdb(tiny_data).execute(STATEMENTS["rolling_active_users"]).fetchall()
    )
    assert rows(estimates.approx_active_users(spark, tiny_data)) == [
        row[:4] for row in expected
    ]


def test_sketches_refresh_incrementally_by_date(spark, warehouse):
    for date, user_ids in (("03-02", [1, 2]), ("03-03", [2, 3]), ("03-02", [4])):
        with warehouse.change() as change:
            change.append(
                flat.EVENTS,
                make_events_df(
                    spark, [event(f"{date} 10:00:00", user_id=n) for n in user_ids]
                ),
            )
        store_user_sketches(warehouse, [day(date)])
        store_viewer_sketches(warehouse, [day(date)])
    assert rows(
        sketches.estimate_active_users(warehouse.read(USER_SKETCHES)), "dau", "wau"
    ) == [(3, 3), (2, 4)]
    assert rows(sketches.estimate_monthly_reach(warehouse.read(VIEWER_SKETCHES))) == [
        (day("03-01"), 10, 5, 4)
    ]
