"""Predict which daily active users will not return within a week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lag,
    least,
    lit,
    log1p,
    unix_date,
)

from dwellmark.functions.times import DAYS_PER_WEEK
from dwellmark.models.fitting import fit_logistic_regression
from dwellmark.operators.audience import is_retained, user_days
from dwellmark.runtime import materialize

LOOK_BACK_DAYS = (7, 14, 28)


def predict_churn(
    events_df: DataFrame, users_df: DataFrame, split_date: date, as_of: date
) -> DataFrame:
    """Score the user-days on or after ``split_date`` whose label window ends by ``as_of``.

    Training uses only user-days whose label window ends before ``split_date``, to prevent leakage from the scoring
    period. The model is a logistic regression on the frequency and recency of the user's activity up to that day.
    Returns user_id, base_date, churned and churn_probability.
    """
    user_window = Window.partitionBy("user_id").orderBy(unix_date("event_date"))
    max_look_back = max(LOOK_BACK_DAYS)
    features = {
        **{
            f"active_days_{days}": count("*").over(user_window.rangeBetween(-days, -1))
            for days in LOOK_BACK_DAYS
        },
        "recent_events": F.sum("events").over(
            user_window.rangeBetween(-max_look_back, 0)
        ),
        "day_events": col("events"),
        "days_away": least(
            datediff("event_date", lag("event_date").over(user_window)),
            lit(max_look_back),
        ),
        "days_signed_up": least(
            greatest(datediff("event_date", "signup_date"), lit(0)), lit(max_look_back)
        ),
        # Near the start of the log, a low active-day count reflects limited history rather than low activity.
        "days_of_history": least(
            datediff("event_date", "log_start"), lit(max_look_back)
        ),
    }
    examples_df = materialize(
        user_days(events_df)
        .join(
            users_df.selectExpr("user_id", "date(signup_at) AS signup_date"),
            "user_id",
            "left",
        )
        .withColumn("log_start", events_df.agg(F.min("event_date")).scalar())
        .select(
            "user_id",
            col("event_date").alias("base_date"),
            (~is_retained()).alias("churned"),
            *(log1p(feature).alias(name) for name, feature in features.items()),
        )
    )
    base_date = col("base_date")
    label_window = timedelta(days=DAYS_PER_WEEK)
    train_df = examples_df.filter(base_date < split_date - label_window).withColumn(
        "label", col("churned").cast("double")
    )
    probability = fit_logistic_regression(train_df, list(features))
    return examples_df.filter(
        base_date.between(split_date, as_of - label_window)
    ).select("user_id", "base_date", "churned", probability.alias("churn_probability"))
