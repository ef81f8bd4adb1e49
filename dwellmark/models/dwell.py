"""Predict the dwell time of a view."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, exp, expr, log

from dwellmark.functions.measures import is_event_type
from dwellmark.models.features import (
    IS_SCORED,
    IS_TRAINING,
    build_examples,
    add_target_encodings,
)
from dwellmark.models.fitting import fit_ridge_regression
from dwellmark.runtime import materialize
from dwellmark.vocabulary import FUNNEL

TARGET_ENCODING_GROUPS = {
    "content_effect": ["content_id"],
    "user_effect": ["user_id"],
    "placement_effect": ["referrer", "device_type"],
}
# Smoothing strength: a group with about this many views has its observed deviation shrunk by half.
PRIOR_VIEWS = 3


def predict_dwell(
    events_df: DataFrame, users_df: DataFrame, contents_df: DataFrame, split_date: date
) -> DataFrame:
    """Train on the completed views before ``split_date`` and score the rest.

    Dwell time is long-tailed, so the model is a ridge regression on its logarithm. The mean per content type is the
    baseline; content, user and placement effects are target-encoded from the residuals. Returns event_id,
    dwell_seconds and predicted_seconds.
    """
    views_df = events_df.filter(
        is_event_type(FUNNEL.dwell)
        & expr("content_id IS NOT NULL AND dwell_seconds > 0")
    )
    examples_df = materialize(
        build_examples(views_df, "dwell_seconds", users_df, contents_df, split_date)
    )
    examples_df = examples_df.withColumn("label", log("dwell_seconds"))
    baselines_df = materialize(
        examples_df.filter(IS_TRAINING)
        .groupBy("content_type")
        .agg(avg("label").alias("typical"))
    )
    residuals_df = (
        examples_df.join(baselines_df, "content_type", "left")
        .fillna(baselines_df.agg(avg("typical")).first()[0] or 0.0, ["typical"])
        .withColumn("surprise", expr("label - typical"))
    )
    features_df = add_target_encodings(
        residuals_df, "surprise", TARGET_ENCODING_GROUPS, PRIOR_VIEWS
    )
    log_seconds = fit_ridge_regression(
        features_df.filter(IS_TRAINING), ["typical", *TARGET_ENCODING_GROUPS]
    )
    return features_df.filter(IS_SCORED).select(
        "event_id", "dwell_seconds", exp(log_seconds).alias("predicted_seconds")
    )
