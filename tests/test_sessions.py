"""Tests for session operators and row numbering, using random events with many ties and skew toward one user."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, ntile

from dwellmark.operators import attribution, sessions
from dwellmark.operators.ordering import add_global_row_number, with_ntile
from tests.support import (
    assert_matches_sql,
    row_counts,
    connect_duckdb,
    day,
    event,
    make_events_df,
    random_events,
    rows,
    settings,
)

EVENTS = random_events(3000, seed=1, days=2, users=60, contents=4)
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(spark, EVENTS)


@pytest.fixture(scope="module")
def connection():
    return connect_duckdb(fact_user_events=EVENTS)


def test_session_summary_matches_reference_sql(events, connection):
    assert_matches_sql(sessions.session_summary(events), connection, "session_summary")


def test_ordered_funnel_matches_reference_sql(events, connection):
    assert_matches_sql(sessions.ordered_funnel(events), connection, "ordered_funnel")


def test_funnel_stops_at_skipped_or_out_of_order_step(spark):
    journeys = [
        ["impression", "view_start", "view_end"],
        ["click", "impression"],
        ["impression", "view_start", "click", "view_end"],
        ["impression", "click", "view_end", "view_start"],
        [
            "view_end",
            "click",
            "impression",
            "click",
            "view_start",
            "view_end",
            "view_start",
        ],
    ]
    records = [
        event(f"03-02 10:00:0{second}", step, content_id=content_id)
        for content_id, steps in enumerate(journeys)
        for second, step in enumerate(steps)
    ]
    assert rows(sessions.ordered_funnel(make_events_df(spark, records))) == [
        (day("03-02"), 5, 3, 2, 1, 0.2)
    ]


def test_visits_match_reference_sql(events, connection):
    assert_matches_sql(
        sessions.merge_visits(sessions.build_visit_fragments(events)),
        connection,
        "stream_visits",
    )


def test_clicks_are_attributed_to_latest_impression_in_window(events, connection):
    attributed = attribution.attribute_clicks(
        attribution.select_clicks(events), attribution.select_impressions(events)
    )
    assert_matches_sql(attributed, connection, "stream_click_attribution")


def test_impression_labels_match_range_join(events, connection):
    assert_matches_sql(
        attribution.label_impressions(events), connection, "labelled_impressions"
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        numbered, total = add_global_row_number(
            spark.range(1000).repartition(5), [desc("id")]
        )
    assert total == 1000
    assert sorted(rows(numbered, "position", "id")) == [
        (position, 999 - position) for position in range(1000)
    ]


@pytest.mark.parametrize("count", [0, 3, 10, 27, 109])
def test_ntile_matches_unpartitioned_window(spark, count):
    df = spark.range(count).withColumn("value", col("id") % 4)
    order_by = [desc("value"), "id"]
    with settings(spark, MULTI_PARTITION_CONF):
        result = with_ntile(df, order_by, 10, "tile")
    assert row_counts(result) == row_counts(
        df.withColumn("tile", ntile(10).over(Window.orderBy(*order_by)))
    )
