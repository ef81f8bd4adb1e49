"""Tests that evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from dwellmark.models import churn, clicks, dwell, forecast, recommend, segments
from dwellmark.plans import predictions
from dwellmark.runtime import ScratchDir
from tests.support import (
    STATEMENTS,
    at,
    connect_duckdb,
    day,
    event,
    make_events_df,
    random_events,
    rows,
    table,
)

VIEW_FILTER = (
    "event_type IN ('click', 'view_start', 'view_end') AND content_id IS NOT NULL"
)
SPLIT_DATE = day("03-20")
# Model name -> (prediction function taking events, users and contents; key column; score column).
MODELS = {
    "clicks": (
        lambda e, u, c: clicks.predict_clicks(e, u, c, SPLIT_DATE),
        "event_id",
        "click_probability",
    ),
    "dwell": (
        lambda e, u, c: dwell.predict_dwell(e, u, c, SPLIT_DATE),
        "event_id",
        "predicted_seconds",
    ),
    "churn": (
        lambda e, u, c: churn.predict_churn(e, u, SPLIT_DATE, day("03-27")),
        "user_id",
        "churn_probability",
    ),
    "forecast": (
        lambda e, u, c: forecast.forecast_clicks(e, c, SPLIT_DATE),
        "content_id",
        "predicted_clicks",
    ),
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def predict_scores(spark, model, events):
    predict, key_col, score_col = MODELS[model]
    users = table(spark, "dim_users", [{"user_id": 1}])
    contents = table(spark, "dim_contents", [{"content_id": 1}])
    return dict(rows(predict(events, users, contents), key_col, score_col))


def test_click_model_meets_auc_and_calibration_thresholds(spark, small_data):
    scored = to_pandas(predictions.predict_clicks(spark, small_data))
    labels_sql = f"SELECT event_id, clicked FROM ({STATEMENTS['labelled_impressions']}) WHERE event_date >= '2026-03-18'"
    assert sorted(zip(scored.event_id, scored.clicked)) == sorted(
        connect_duckdb(small_data).execute(labels_sql).fetchall()
    )
    assert area_under_curve(scored.clicked, scored.click_probability) >= 0.62
    assert scored.click_probability.mean() == pytest.approx(
        scored.clicked.mean(), abs=0.05
    )


def test_churn_model_meets_auc_and_calibration_thresholds(spark, small_data):
    scored = to_pandas(predictions.predict_churn(spark, small_data))
    revisits = connect_duckdb(small_data).execute(STATEMENTS["revisit_7d"]).fetchall()
    assert list(
        scored.groupby("base_date").churned.agg(["size", "sum"]).itertuples()
    ) == [
        (date, users, users - retained)
        for date, users, retained, _ in revisits
        if day("03-08") <= date <= day("03-24")
    ]
    assert area_under_curve(scored.churned, scored.churn_probability) >= 0.70
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.1
    )


def test_dwell_model_beats_median_baseline(spark, small_data):
    scored = to_pandas(predictions.predict_dwell(spark, small_data))
    training_median_sql = """
        SELECT median(dwell_seconds) FROM fact_user_events
        WHERE event_type = 'view_end' AND dwell_seconds > 0 AND content_id IS NOT NULL AND event_date < '2026-03-18'
    """
    (median,) = connect_duckdb(small_data).execute(training_median_sql).fetchone()
    model_error, baseline_error = (
        np.abs(np.log(scored.dwell_seconds / predicted)).mean()
        for predicted in (scored.predicted_seconds, median)
    )
    assert model_error <= 0.8 * baseline_error


def test_forecast_beats_last_week_baseline(spark, small_data):
    forecasts = to_pandas(predictions.forecast_content_clicks(spark, small_data))
    weekly_clicks_sql = """
        SELECT content_id,
            count(*) FILTER (event_type = 'click' AND event_date BETWEEN '2026-03-18' AND '2026-03-24'),
            count(*) FILTER (event_type = 'click' AND event_date BETWEEN '2026-03-25' AND '2026-03-31')
        FROM fact_user_events WHERE content_id IS NOT NULL GROUP BY content_id HAVING min(event_date) < '2026-03-25'
    """
    actual = sorted(
        zip(forecasts.content_id, forecasts.last_week_clicks, forecasts.actual_clicks)
    )
    assert actual == sorted(
        connect_duckdb(small_data).execute(weekly_clicks_sql).fetchall()
    )
    model_error, baseline_error = (
        ((np.log1p(predicted) - np.log1p(forecasts.actual_clicks)) ** 2).mean()
        for predicted in (forecasts.predicted_clicks, forecasts.last_week_clicks)
    )
    assert model_error <= 0.9 * baseline_error


def test_recommendations_beat_popularity_baseline_on_hit_rate_and_coverage(
    spark, small_data
):
    seen = defaultdict(set)
    held_out = defaultdict(set)
    views_sql = f"SELECT user_id, content_id, event_date < '2026-03-18' FROM fact_user_events WHERE {VIEW_FILTER}"
    for user_id, content_id, is_training in (
        connect_duckdb(small_data).execute(views_sql).fetchall()
    ):
        (seen if is_training else held_out)[user_id].add(content_id)
    viewer_counts = Counter(
        content_id for contents in seen.values() for content_id in contents
    )
    most_popular = sorted(
        viewer_counts, key=lambda content_id: (-viewer_counts[content_id], content_id)
    )
    baseline = {
        user_id: set([c for c in most_popular if c not in contents][:10])
        for user_id, contents in seen.items()
    }

    recs_by_user = (
        to_pandas(predictions.recommend_contents(spark, small_data))
        .sort_values("place")
        .groupby("user_id")
    )
    recommended = recs_by_user.content_id.agg(set).to_dict()
    assert {
        user: len(contents - seen[user]) for user, contents in recommended.items()
    } == dict.fromkeys(seen, 10)
    assert recs_by_user.score.is_monotonic_decreasing.all()

    hits, baseline_hits = (
        sum(bool(recs[user] & held_out[user]) for user in seen)
        for recs in (recommended, baseline)
    )
    assert hits >= baseline_hits
    assert len(set().union(*recommended.values())) >= 3 * len(
        set().union(*baseline.values())
    )


def test_recommendations_match_brute_force_over_all_transitions(spark, monkeypatch):
    rng = np.random.default_rng(1)
    num_items = 60
    context_size = 3
    popularity = 1 / np.arange(1, num_items + 1)
    histories = [
        rng.choice(num_items, rng.integers(1, 12), False, popularity / popularity.sum())
        for _ in range(150)
    ]
    histories.append(rng.permutation(num_items)[:55])
    records = []
    views = np.zeros(num_items)
    transitions = np.zeros((num_items, num_items))
    for user_id, history in enumerate(histories):
        age_days = 1 + user_id % 15
        weight = 0.5 ** (age_days / recommend.HALF_LIFE_DAYS)
        start = at("03-20 10:00:00") - timedelta(days=age_days)
        views[history] += weight
        for index, content_id in enumerate(history.tolist()):
            records.append(
                event(
                    start + timedelta(minutes=index),
                    user_id=user_id,
                    content_id=content_id,
                )
            )
            transitions[
                content_id, history[index + 1 : index + 1 + context_size]
            ] += weight
    transitions += transitions.T
    transition_probs = transitions / (
        transitions.sum(axis=1, keepdims=True) + recommend.PRIOR_WEIGHT
    )

    monkeypatch.setattr(recommend, "FIRST_DEPTH", 3)
    recs = to_pandas(
        recommend.recommend(make_events_df(spark, records), SPLIT_DATE, 3, context_size)
    ).sort_values("place")
    for user_id, history in enumerate(histories):
        expected_scores = (1 - recommend.EXPLORATION) * transition_probs[history].mean(
            axis=0
        )
        expected_scores += recommend.EXPLORATION * views / views.sum()
        expected_scores[history] = 0
        user_recs = recs[recs.user_id == user_id]
        assert list(user_recs.score) == pytest.approx(np.sort(expected_scores)[:-4:-1])
        assert list(user_recs.score) == pytest.approx(
            expected_scores[user_recs.content_id]
        )


def make_view_events(spark, users, contents, longest):
    rng = np.random.default_rng(2)
    records = [
        event(
            at("03-19 10:00:00") - timedelta(hours=int(rng.integers(1500))),
            user_id=user_id,
            content_id=content_id,
        )
        for user_id in range(users)
        for content_id in [
            0,
            *rng.choice(contents, rng.integers(longest), False).tolist(),
        ]
    ]
    return make_events_df(spark, records), len(records)


def test_recommender_does_not_materialize_all_user_candidate_pairs(spark, monkeypatch):
    materialized_counts = []
    original_hold = ScratchDir.hold

    def hold_and_count(scratch, df, *args):
        materialized_df = original_hold(scratch, df, *args)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchDir, "hold", hold_and_count)
    events, num_views = make_view_events(spark, users=400, contents=250, longest=12)
    assert recommend.recommend(events, SPLIT_DATE).count() == 10 * 400
    # Each view generates at most ten transitions.
    assert max(materialized_counts) <= 10 * num_views


def test_recommendations_are_unchanged_when_histories_exceed_packing_limit(
    spark, monkeypatch
):
    events, _ = make_view_events(spark, users=80, contents=60, longest=30)

    def get_scores():
        return {
            (user, content): score
            for user, _, content, score in rows(
                recommend.recommend(events, SPLIT_DATE, 3)
            )
        }

    packed_scores = get_scores()
    monkeypatch.setattr(recommend, "FIRST_DEPTH", 8)
    monkeypatch.setattr(recommend, "MAX_PACKED", 100)
    assert get_scores() == pytest.approx(packed_scores)


def test_forecast_training_includes_oldest_weeks(spark):
    def forecast_with(num_old_clicks):
        ages_in_weeks = [30] + [29] * num_old_clicks
        old_events = [
            event(at("03-02 10:00:00") - timedelta(weeks=weeks), content_id=99)
            for weeks in ages_in_weeks
        ]
        return predict_scores(
            spark,
            "forecast",
            make_events_df(spark, random_events(400, seed=3, days=26) + old_events),
        )[1]

    assert forecast_with(1) != pytest.approx(forecast_with(50))


def test_recommends_remaining_items_when_few_are_unseen(spark):
    histories = {1: range(40), 2: range(37), 3: [0]}
    records = [
        event("03-02 10:00:00", user_id=user, content_id=n)
        for user, seen in histories.items()
        for n in seen
    ]
    recs = (
        to_pandas(recommend.recommend(make_events_df(spark, records), SPLIT_DATE))
        .groupby("user_id")
        .content_id.agg(set)
    )
    assert (list(recs.index), recs[2], len(recs[3])) == ([2, 3], {37, 38, 39}, 10)


def test_segments_converge_to_compact_clusters(spark, small_data):
    users = to_pandas(predictions.segment_users(spark, small_data))
    features = np.log1p(users[["events", "active_days", "mean_dwell"]]).join(
        users[["click_share", "engagement_share"]]
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(users.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.events.is_monotonic_decreasing
    assert (distances.argmin(axis=1) + 1 == users.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(users)), users.segment - 1].sum()
        <= 0.4 * (scaled**2).to_numpy().sum()
    )


def test_identical_users_share_one_segment(spark):
    actions = [("click", 9), ("like", 0), ("view_end", 30), ("view_end", -5)]
    records = [
        event("03-02 10:00:00", event_type, user, dwell_seconds=dwell)
        for user in (1, 2)
        for event_type, dwell in actions
    ]
    assert sorted(rows(segments.segment_users(make_events_df(spark, records)))) == [
        (user_id, 4, 1, 0.25, 0.25, 30.0, 1) for user_id in (1, 2)
    ]


@pytest.mark.parametrize("model", MODELS)
def test_scores_have_no_target_leakage(spark, model):
    events = make_events_df(spark, random_events(2500, seed=8, days=26, users=400))
    is_held_out = col("event_date") >= SPLIT_DATE
    altered_events = events.where(col("event_date") <= SPLIT_DATE).withColumns(
        {
            "dwell_seconds": when(
                is_held_out & (col("dwell_seconds") > 0), 1
            ).otherwise(col("dwell_seconds")),
            "event_type": when(
                is_held_out & expr("event_type = 'click' AND hour(event_ts) > 0"),
                "hover",
            ).otherwise(col("event_type")),
        }
    )
    original = predict_scores(spark, model, events)
    altered = predict_scores(spark, model, altered_events)
    assert len(set(altered.values())) > 1
    assert altered == pytest.approx({key: original[key] for key in altered}, rel=1e-4)


@pytest.mark.parametrize("model", MODELS)
def test_cold_start_users_and_items_are_scored_without_training_data(spark, model):
    records = [
        event("03-20 10:00:00", event_type, user_id=7, dwell_seconds=5)
        for event_type in ("impression", "view_end")
    ]
    (score,) = predict_scores(
        spark, model, make_events_df(spark, [event("03-19 10:00:00", "like"), *records])
    ).values()
    assert 0 <= score <= 1
