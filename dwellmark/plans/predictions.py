"""Queries that train models on earlier data and score the final weeks as a holdout period for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.times import lookback_start
from dwellmark.models import churn, clicks, dwell, forecast, recommend, segments
from dwellmark.plans.workspace import AS_OF, read_events_and_contents, read_flat_events
from dwellmark.sources.tables import TableReader


def predict_clicks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict the click probability of each impression in the last two weeks."""
    tables = TableReader(spark, data_dir)
    split_date = lookback_start(as_of, 14)
    return clicks.predict_clicks(
        tables["fact_user_events"],
        tables["dim_users"],
        tables["dim_contents"],
        split_date,
    )


def predict_dwell(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Predict the dwell time of each completed view in the last two weeks."""
    tables = TableReader(spark, data_dir)
    split_date = lookback_start(as_of, 14)
    return dwell.predict_dwell(
        tables["fact_user_events"],
        tables["dim_users"],
        tables["dim_contents"],
        split_date,
    )


def predict_churn(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Predict the churn probability of each user-day in the last 24 days that has a complete seven-day label window."""
    tables = TableReader(spark, data_dir)
    return churn.predict_churn(
        tables["fact_user_events"],
        tables["dim_users"],
        lookback_start(as_of, 24),
        as_of,
    )


def recommend_contents(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recommend ten unseen content items per viewer, using only events from before the last two weeks."""
    return recommend.recommend(
        read_flat_events(spark, data_dir), lookback_start(as_of, 14)
    )


def forecast_content_clicks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each content item's clicks for the last week from earlier data, alongside the actual clicks."""
    return forecast.forecast_clicks(
        *read_events_and_contents(spark, data_dir), lookback_start(as_of, 7)
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five behavioral segments for campaign targeting."""
    return segments.segment_users(read_flat_events(spark, data_dir))
