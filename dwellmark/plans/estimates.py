"""Sketch-based approximate queries for non-additive metrics."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.jobs.sketches import (
    USER_SKETCHES,
    VIEWER_SKETCHES,
    store_user_sketches,
    store_viewer_sketches,
)
from dwellmark.operators import sketches
from dwellmark.plans.workspace import read_events_and_contents, create_temp_warehouse
from dwellmark.sources.tables import TableReader
from dwellmark.warehouse import flat


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one user sketch per day and merge them to estimate DAU, WAU and MAU."""
    warehouse = create_temp_warehouse(spark, data_dir, flat.EVENTS)
    store_user_sketches(warehouse)
    return sketches.estimate_active_users(warehouse.read(USER_SKETCHES))


def approx_content_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one viewer sketch per day and content item and merge them to estimate monthly viewers."""
    warehouse = create_temp_warehouse(spark, data_dir, flat.EVENTS)
    store_viewer_sketches(warehouse)
    return sketches.estimate_monthly_reach(warehouse.read(VIEWER_SKETCHES))


def approx_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per category and content type."""
    return sketches.dwell_percentiles(*read_events_and_contents(spark, data_dir))


def approx_activity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feed users to activity deciles using approximate thresholds, so tied users share a decile."""
    return sketches.threshold_deciles(TableReader(spark, data_dir)["fact_events"])


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of categories."""
    return sketches.audience_overlap(*read_events_and_contents(spark, data_dir))
