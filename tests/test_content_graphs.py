"""Tests for content graph operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from dwellmark.operators import coviewing
from dwellmark.operators.appeal import referrer_adjusted_ctr
from dwellmark.operators.graphs import connected_components, page_rank
from dwellmark.runtime import ScratchDir
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    event,
    make_events_df,
    executed_plan,
    random_events,
    rows,
    with_event_ids,
)


def make_session_events(*sessions):
    return with_event_ids(
        event("03-02 10:00:00", content_id=content_id, session_id=str(session_id))
        for session_id, content_ids in enumerate(sessions)
        for content_id in content_ids
    )


@pytest.mark.parametrize("long_session", [1, 5, 30, 100])
def test_related_contents_is_independent_of_long_session_threshold(
    spark, monkeypatch, long_session
):
    rng = random.Random(3)
    lengths = [rng.choice([1, 2, 2, 3, 5, 8]) for _ in range(160)] + [25, 40, 70, 80]
    records = make_session_events(
        *(rng.sample(range(80), length) for length in lengths),
        [1, 2, 2],
        [1, 2],
        [1, 2, None],
    )
    monkeypatch.setattr(coviewing, "NOMINATIONS_PER_BLOCK", 200)
    related_df = coviewing.related_contents(
        make_events_df(spark, records), long_session=long_session
    )
    assert_matches_sql(
        related_df, connect_duckdb(fact_user_events=records), "related_contents"
    )


def test_full_catalog_crawls_avoid_pair_explosion(spark):
    catalog_size = 30_000
    crawls_df = spark.range(3 * catalog_size).selectExpr(
        "1L AS user_id",
        "string(id % 3) AS session_id",
        "id DIV 3 AS content_id",
        "'click' AS event_type",
    )
    related = rows(
        coviewing.related_contents(crawls_df),
        "content_id",
        "related_id",
        "shared_sessions",
        "similarity",
    )
    assert sorted(related) == [
        (content_id, related_id, 3, 1.0)
        for content_id in range(catalog_size)
        for related_id in [other_id for other_id in range(6) if other_id != content_id][
            :5
        ]
    ]


def test_crawls_mixed_with_long_sessions_avoid_pair_explosion(spark):
    rng = random.Random(4)
    catalog_size = 20_000
    long_sessions = [set(rng.sample(range(400), 120)) for _ in range(30)]
    crawls_df = spark.range(2 * catalog_size).selectExpr(
        "2L AS user_id",
        "string(id % 2) AS session_id",
        "id DIV 2 AS content_id",
        "'click' AS event_type",
    )
    events_df = make_events_df(spark, make_session_events(*long_sessions)).unionByName(
        crawls_df, allowMissingColumns=True
    )
    related_df = coviewing.related_contents(events_df).filter("content_id < 410")

    # Only the first few crawl-only items can affect these rankings, so the reference query can use truncated crawls.
    truncated_records = make_session_events(*long_sessions, range(410), range(410))
    assert_matches_sql(
        related_df,
        connect_duckdb(fact_user_events=truncated_records),
        "related_contents",
    )


def test_randomly_overlapping_long_sessions_generate_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(6)
    nominate = coviewing._nominate
    candidates = []
    monkeypatch.setattr(
        coviewing,
        "_nominate",
        lambda *args: candidates.append(nominate(*args)) or candidates[0],
    )
    records = make_session_events(*(rng.sample(range(1500), 500) for _ in range(24)))
    related_df = coviewing.related_contents(make_events_df(spark, records))
    assert_matches_sql(
        related_df, connect_duckdb(fact_user_events=records), "related_contents"
    )
    assert candidates[0].count() < 0.02 * 24 * 500 * 500


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(4).sample(range(-500, 500), 600)
    chains = [nodes[:400], nodes[400:598] + nodes[400:401], nodes[598:]]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    components_df = connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert sorted(rows(components_df)) == sorted(
        {(node, min(chain)) for chain in chains for node in chain}
    )


def test_flow_rank_matches_exact_page_rank_solution(spark):
    records = random_events(1500, seed=5, days=1, users=80, contents=60)
    clicks = [
        record
        for record in records
        if record["event_type"] == "click" and record["content_id"] is not None
    ]
    nodes = sorted({click["content_id"] for click in clicks})
    paths = defaultdict(list)
    for click in sorted(
        clicks, key=lambda click: (click["event_ts"], click["event_id"])
    ):
        if click["session_id"] != "unknown_session":
            paths[click["user_id"], click["session_id"]].append(
                nodes.index(click["content_id"])
            )
    weights = np.zeros((len(nodes), len(nodes)))
    for path in paths.values():
        for source, target in pairwise(path):
            weights[source, target] += source != target
    assert (weights.sum(axis=1) == 0).any()
    transition_matrix = np.where(weights.sum(axis=1, keepdims=True) > 0, weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected_ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.full(len(nodes), 0.15)
    )

    ids, in_weights, ranks = zip(
        *sorted(rows(coviewing.flow_rank(make_events_df(spark, records))))
    )
    assert (list(ids), list(in_weights)) == (nodes, weights.sum(axis=0).tolist())
    assert list(ranks) == pytest.approx(expected_ranks, rel=1e-6)


def test_page_rank_does_not_broadcast_ranks_or_edges(spark, monkeypatch):
    plans, original_hold = [], ScratchDir.hold

    def capture_plan_and_hold(scratch, df, *args):
        # Execute first, because AQE can still switch to a broadcast join at runtime.
        df.collect()
        plans.append(executed_plan(df))
        return original_hold(scratch, df, *args)

    monkeypatch.setattr(ScratchDir, "hold", capture_plan_and_hold)
    nodes = spark.range(20).toDF("node")
    ring_edges = nodes.selectExpr(
        "node AS source", "(node + 1) % 20 AS target", "1L AS weight"
    )
    assert [
        rank for (rank,) in rows(page_rank(nodes, ring_edges), "rank")
    ] == pytest.approx([1] * 20)
    assert any("Join" in plan for plan in plans) and not any(
        "Broadcast" in plan for plan in plans
    )


def test_adjusted_ctr_matches_ten_rounds_of_iterative_proportional_fitting(spark):
    never_clicked = [
        event("03-02 10:00:00", "impression", content_id=99, referrer="banner")
    ]
    records = random_events(600, seed=6, contents=30) + never_clicked
    impression_counts, click_counts = (
        Counter(
            (e["content_id"], e["referrer"])
            for e in records
            if e["event_type"] == event_type and e["content_id"]
        )
        for event_type in ("impression", "click")
    )

    def fit_effects(axis, other_effects):
        clicks, exposure = Counter(), Counter()
        for cell, impressions in impression_counts.items():
            clicks[cell[axis]] += click_counts[cell]
            exposure[cell[axis]] += impressions * other_effects[cell[1 - axis]]
        return {
            key: clicks[key] / total if total else 0 for key, total in exposure.items()
        }

    referrer_effects = defaultdict(lambda: 1)
    for _ in range(10):
        content_effects = fit_effects(0, referrer_effects)
        referrer_effects = fit_effects(1, content_effects)
    mean_effect = (
        sum(n * referrer_effects[ref] for (_, ref), n in impression_counts.items())
        / impression_counts.total()
    )

    actual = dict(
        rows(
            referrer_adjusted_ctr(make_events_df(spark, records)),
            "content_id",
            "adjusted_ctr",
        )
    )
    assert actual == pytest.approx(
        {key: value * mean_effect for key, value in content_effects.items()}, rel=1e-12
    )
