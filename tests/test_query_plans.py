"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from dwellmark.operators import audience, content, traffic
from dwellmark.operators.merging import filter_new_rows
from dwellmark.plans.catalog import QUERIES
from dwellmark.runtime import cached, materialize
from dwellmark.sources.tables import TableReader
from tests.support import (
    executed_plan,
    with_load_metadata,
    raw_event,
    settings,
    write_tables,
)


def get_query_plan(spark, data_dir, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return executed_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("dau", "event_date user_id"),
        ("rolling_active_users", "event_date user_id"),
        ("churn_7d", "event_date user_id"),
        ("funnel_daily", "event_date event_type"),
        ("referrer_ctr", "event_type referrer"),
    ],
)
def test_kpi_scans_events_once_with_column_pruning(spark, tiny_data, name, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(spark, tiny_data, name)
    )
    assert re.findall(r"(\w+):", schema) == columns.split()


def test_dau_plan_has_no_window_operator(spark, tiny_data):
    assert "Window" not in get_query_plan(spark, tiny_data, "dau")


@pytest.mark.parametrize(
    "name",
    [
        "content_ranking",
        "top_content_by_viewers",
        "category_top5",
        "category_feed_top10",
    ],
)
def test_date_filter_is_pushed_down(spark, tiny_data, name):
    assert "GreaterThanOrEqual(event_date" in get_query_plan(spark, tiny_data, name)


@pytest.mark.parametrize(
    "name", ["clean_events", "category_top5", "content_ranking_backfill"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_data, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_query_plan(spark, tiny_data, name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "category_feed_top10",
        "audience_kpi_cube",
        "validate_event_files",
        "check_constraints",
    ],
)
def test_query_does_not_force_broadcast(spark, tiny_data, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_query_plan(spark, tiny_data, name)


def test_small_batch_prefilters_existing_ids_with_broadcast_semi_join(
    spark, small_data
):
    facts = TableReader(spark, small_data)["fact_events"]
    batch = materialize(facts.select("event_id").limit(5))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        plan = executed_plan(filter_new_rows(batch, facts, ["event_id"]))
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*Filter .*\n)?.*FileScan .*fact_events",
        plan,
    )


def test_reports_reuse_cached_aggregates(spark, tiny_data):
    tables = TableReader(spark, tiny_data)
    events = tables["fact_user_events"]
    users = tables["dim_users"]
    contents = tables["dim_contents"]
    with cached(
        audience.user_days(events),
        traffic.daily_traffic(events),
        content.content_totals(events),
    ):
        for report in (
            audience.dau(events),
            audience.cohort_d1_retention(events, users),
            traffic.funnel_daily(events),
            content.category_engagement(events, contents),
        ):
            assert "InMemoryTableScan" in executed_plan(report)
    assert "InMemoryTableScan" not in executed_plan(audience.dau(events))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("dwell_daily", "EqualTo(event_type,view_end)"),
        ("dwell_by_content_type", "EqualTo(event_type,view_end)"),
        ("dwell_daily_feed", "EqualTo(event_type_sk,"),
        ("dau_latest", "GreaterThanOrEqual(event_date,"),
    ],
)
def test_event_filters_are_pushed_down(spark, tiny_data, name, pushed):
    assert pushed in get_query_plan(spark, tiny_data, name)


def test_raw_event_outcomes_uses_skew_join_for_hot_content_id(spark, tmp_path):
    events = [
        raw_event(f"e{n}", user_id=str(n), content_id=str(n if n % 2 else 0))
        for n in range(8000)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_events=with_load_metadata(events),
        raw_contents=with_load_metadata([{"content_id": "0"}]),
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, skew_join_conf):
        outcomes = QUERIES["raw_event_outcomes"](spark, data_dir)
        outcomes.collect()
    assert re.search(r"Join\(skew=true\) \[content_id", executed_plan(outcomes))


def test_shuffle_volume_is_bounded_by_batch_size_without_auto_broadcast(spark):
    existing = spark.range(200_000).selectExpr("string(id) AS event_id")
    batch = materialize(
        spark.range(199_950, 200_050).selectExpr("string(id) AS event_id")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        new_rows = filter_new_rows(batch, existing, ["event_id"])
        assert len(new_rows.collect()) == 50

    def count_shuffled_rows(node):
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            count_shuffled_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    assert 0 < count_shuffled_rows(new_rows._jdf.queryExecution().executedPlan()) <= 300
