"""Content ranking, category comparison and co-viewing queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dwellmark.operators import appeal, content, coviewing
from dwellmark.plans.workspace import (
    AS_OF,
    read_events_and_contents,
    read_flat_events,
    read_star_events,
)
from dwellmark.sources.tables import TableReader


def dwell_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean dwell time of completed views for each content type."""
    return content.dwell_by_content_type(*read_events_and_contents(spark, data_dir))


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagements per click for each category."""
    return content.category_engagement(*read_events_and_contents(spark, data_dir))


def top_content_by_viewers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 10 content items by viewers over the last seven days."""
    return content.top_by_viewers(*read_events_and_contents(spark, data_dir), as_of)


def content_ranking(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 20 content items by engagement score over the last seven days."""
    return content.top_by_score(*read_events_and_contents(spark, data_dir), as_of)


def content_ranking_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trailing seven-day top 20 for every day, including each item's rank on the previous day."""
    return content.chart_history(*read_events_and_contents(spark, data_dir))


def category_top5(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the top 5 content items per category over the last 30 days, breaking ties by completed views."""
    return content.category_chart(*read_events_and_contents(spark, data_dir), as_of)


def category_slim_top5(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 5 content items per category over the last 30 days, breaking ties by clicks."""
    return content.slim_category_chart(
        *read_events_and_contents(spark, data_dir), as_of
    )


def category_feed_top10(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 10 feed content items per category over the last 30 days."""
    return content.feed_category_chart(
        read_star_events(spark, data_dir),
        TableReader(spark, data_dir)["dim_contents"],
        as_of,
    )


def content_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure and CTR by time since publication for each content type."""
    return content.age_curve(*read_events_and_contents(spark, data_dir))


def referrer_adjusted_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each content item's CTR, adjusted for referrer bias."""
    return appeal.referrer_adjusted_ctr(read_flat_events(spark, data_dir))


def related_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each content item, return the five items most often viewed in the same session."""
    return coviewing.related_contents(read_flat_events(spark, data_dir))


def content_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-viewed content items to find candidates for bundles."""
    return coviewing.content_clusters(related_contents(spark, data_dir))


def content_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank content items by inbound flow in the click-to-click transition graph."""
    return coviewing.flow_rank(read_flat_events(spark, data_dir))
