"""Predict the click probability of an impression."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from dwellmark.models.features import (
    IS_SCORED,
    IS_TRAINING,
    build_examples,
    add_target_encodings,
)
from dwellmark.models.fitting import fit_logistic_regression
from dwellmark.operators.attribution import label_impressions
from dwellmark.runtime import materialize

TARGET_ENCODING_GROUPS = {
    "content_effect": ["content_id"],
    "user_effect": ["user_id"],
    "taste_effect": ["user_id", "content_category"],
    "genre_effect": ["content_category", "content_type", "age_group"],
    "placement_effect": ["referrer", "device_type"],
}
# Smoothing strength: a group with about this many impressions has its observed deviation shrunk by half.
PRIOR_IMPRESSIONS = 20


def predict_clicks(
    events_df: DataFrame, users_df: DataFrame, contents_df: DataFrame, split_date: date
) -> DataFrame:
    """Train on the impressions before ``split_date`` and score the rest.

    The model is a logistic regression on content age and on target encodings of the training click-through rate by
    content, user, user and category, genre, and placement. Returns event_id, clicked and click_probability.
    """
    examples_df = materialize(
        build_examples(
            label_impressions(events_df), "clicked", users_df, contents_df, split_date
        )
    )
    examples_df = examples_df.withColumn("label", col("clicked").cast("double"))
    click_rate = examples_df.filter(IS_TRAINING).agg(avg("label")).first()[0] or 0.0
    residuals_df = examples_df.withColumn("surprise", col("label") - click_rate)
    features_df = add_target_encodings(
        residuals_df, "surprise", TARGET_ENCODING_GROUPS, PRIOR_IMPRESSIONS
    )
    probability = fit_logistic_regression(
        features_df.filter(IS_TRAINING), [*TARGET_ENCODING_GROUPS, "log_age"]
    )
    return features_df.filter(IS_SCORED).select(
        "event_id", "clicked", probability.alias("click_probability")
    )
