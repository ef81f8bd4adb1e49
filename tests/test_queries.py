"""Tests that compare catalog queries with their reference SQL on sample and edge-case data."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pytest

from dwellmark.plans import audience, content, traffic
from dwellmark.plans.catalog import QUERIES
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    at,
    connect_duckdb,
    random_events,
    rows,
    write_tables,
)

# Queries with a defined sort order.
ORDERED_QUERIES = {
    "category_engagement",
    "category_feed_top10",
    "category_slim_top5",
    "category_top5",
    "churn_7d",
    "cohort_d1_retention",
    "content_ranking",
    "ctr_daily",
    "ctr_daily_feed",
    "daily_kpi_sheet",
    "dau",
    "dau_latest",
    "dwell_by_content_type",
    "dwell_daily",
    "dwell_daily_feed",
    "funnel_daily",
    "live_dau_latest",
    "new_vs_returning",
    "referrer_ctr",
    "revisit_7d",
    "top_content_by_viewers",
}
# Queries that assign surrogate keys: name -> (reference SQL for non-key columns, key column, table of existing keys).
SURROGATE_KEY_QUERIES = {
    "append_flat_events": ("accepted_file_events", "event_id", "fact_user_events"),
    "assign_surrogate_keys": ("first_user_loads", "user_sk", "dim_users"),
    "ingest_live_events": ("accepted_requests", "event_id", "(SELECT 0 AS event_id)"),
    "insert_new_facts": ("inserted_facts", "event_sk", "fact_events"),
    "register_event_types": (
        "registered_event_types",
        "event_type_sk",
        "dim_event_types",
    ),
    "upsert_contents": ("merged_contents", "content_sk", "dim_contents"),
    "upsert_users": ("merged_users", "user_sk", "dim_users"),
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
KPI_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if any(hasattr(module, name) for module in (audience, content, traffic))
]


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    """Write synthetic tables with ties, nulls, dwell outliers, strings differing only in case, and a two-month gap."""
    rng = random.Random(11)
    start = at("03-02 00:00:00")
    metadata = [
        None,
        "{}",
        "[1]",
        '{"a": "x", "a": "y"}',
        '{"a": "x", "b": 1, "c": {"a": "z"}}',
        '{"A": ""}',
    ]
    events = [
        record | {"metadata": rng.choice(metadata)}
        for record in random_events(2000, 12, 45, 150, 60)
    ]
    for record in rng.sample(events, 20):
        record["event_ts"] += timedelta(days=110)
        record["event_date"] = record["event_ts"].date()

    def sample_attributes(names, values):
        return {name: rng.choice(values) for name in names.split()}

    users = [
        {"user_id": n, "signup_at": start + timedelta(days=n % 30 - 9)}
        | sample_attributes(
            "age_group gender region acquisition_channel",
            [None, "unknown", "", "a", "A"],
        )
        for n in range(1, 160)
    ]
    contents = [
        {
            "content_id": n,
            "content_sk": 100 - n,
            "publish_at": start + timedelta(hours=7 * n),
        }
        | sample_attributes(
            "content_title content_category content_type", ["", "news", "News", "소식"]
        )
        for n in range(1, 70)
    ]
    codes = sorted({record["event_type"] for record in events})
    facts = [
        record
        | {
            "event_id": str(record["event_id"]),
            "dwell_seconds": record["dwell_seconds"] or 0,
        }
        | {
            "content_sk": 100 - record["content_id"],
            "event_type_sk": codes.index(record["event_type"]),
        }
        | {
            "created_at": record["event_ts"]
            + timedelta(days=rng.choice([-1, 0, 0, 1, 40]))
        }
        for record in events
        if record["content_id"]
    ]
    event_types = [
        {"event_type_sk": n, "event_type_code": code.removesuffix("_start")}
        for n, code in enumerate(codes)
    ]
    dimensions = {
        "dim_users": users,
        "dim_contents": contents,
        "dim_event_types": event_types,
    }
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        fact_user_events=events,
        fact_events=facts,
        **dimensions,
    )


@pytest.mark.parametrize(
    "name", [*KPI_QUERIES, "category_weekly_mart", "build_star_mart"]
)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward_data, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data),
        connect_duckdb(awkward_data),
        name,
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", SURROGATE_KEY_QUERIES)
def test_query_matches_reference_sql_and_assigns_new_surrogate_keys(
    spark, small_data, name
):
    statement, key_col, existing_table = SURROGATE_KEY_QUERIES[name]
    result = QUERIES[name](spark, small_data)
    connection = connect_duckdb(small_data)
    assert_matches_sql(result, connection, statement)
    keys = rows(result, key_col)
    existing_keys = set(
        connection.execute(f"SELECT {key_col} FROM {existing_table}").fetchall()
    )
    assert len(set(keys)) == len(keys)
    assert min(set(keys) - existing_keys) > max(existing_keys)


def test_every_request_is_accepted_or_rejected(spark, tiny_data):
    accepted_sql = STATEMENTS["accepted_requests"]
    rejected_sql = f"SELECT request_id, body FROM live_requests ANTI JOIN ({accepted_sql}) USING (request_id)"
    rejected = rows(
        QUERIES["rejected_live_requests"](spark, tiny_data), "request_id", "body"
    )
    assert sorted(rejected) == sorted(
        connect_duckdb(tiny_data).execute(rejected_sql).fetchall()
    )


def test_audit_of_sample_tables_flags_only_out_of_range_dwell(spark, tiny_data):
    out_of_range_sql = "SELECT count(*) FROM fact_user_events WHERE dwell_seconds NOT BETWEEN 0 AND 86400"
    (expected,) = connect_duckdb(tiny_data).execute(out_of_range_sql).fetchone()
    violations = rows(
        QUERIES["audit_stored_tables"](spark, tiny_data).filter("violations > 0")
    )
    assert violations == [("fact_user_events", "dwell_seconds", "range", expected)]


def test_every_query_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(QUERIES) <= set(re.findall(r"^\| `(\w+)` \|", page, re.MULTILINE))
