"""Aggregations that build the content marts.

Unlike reports, marts use 0 for an undefined rate or mean. Mean dwell includes events of every type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, trunc

from dwellmark.functions.measures import (
    count_events,
    dwell_sums,
    mean_dwell,
    ratio,
    sum_columns,
    viewer_id,
)
from dwellmark.vocabulary import FEED, FUNNEL

_COUNTED_TYPES = {
    "clicks": "click",
    "view_completions": "view_end",
    "likes": "like",
    "comments": "comment",
    "shares": "share",
    "bookmarks": "bookmark",
}
ADDITIVE_METRICS = ("impressions", *_COUNTED_TYPES, "dwell_total", "dwell_count")
_RATE_METRICS = ("avg_dwell_seconds", "ctr", "engagement_rate")
FLAT_METRICS = (
    "impressions",
    "clicks",
    "unique_viewers",
    "likes",
    "comments",
    "shares",
    *_RATE_METRICS,
)


def additive_aggregates(*exposure_types: str) -> list[Column]:
    """Return the aggregate expressions for the additive mart metrics."""
    return [
        count_events(*exposure_types).alias("impressions"),
        *(
            count_events(event_type).alias(name)
            for name, event_type in _COUNTED_TYPES.items()
        ),
        *dwell_sums(),
    ]


def with_rates(agg_df: DataFrame) -> DataFrame:
    """Derive mean dwell, clicks per impression and engagements per click from the ``additive_aggregates`` columns."""
    engagements = expr("likes + comments + shares + bookmarks")
    rates = (mean_dwell(), ratio("clicks", "impressions"), ratio(engagements, "clicks"))
    rate_cols = {
        name: coalesce(rate, lit(0.0)) for name, rate in zip(_RATE_METRICS, rates)
    }
    return agg_df.withColumns(rate_cols).drop("dwell_total", "dwell_count")


def content_daily(events: DataFrame) -> DataFrame:
    """Aggregate flat events into traffic, dwell and engagement metrics per day and content."""
    agg_df = (
        events.dropna(subset=["content_id"])
        .groupBy(col("event_date").alias("stat_date"), "content_id")
        .agg(
            *additive_aggregates(FUNNEL.exposure),
            count_distinct(viewer_id()).alias("unique_viewers"),
        )
    )
    return with_rates(agg_df).select("stat_date", "content_id", *FLAT_METRICS)


def aggregate_with_viewers(
    events: DataFrame, first_views: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute additive metrics, unique viewers (one per first view) and ``extra_aggs`` per stat_date and content_id."""
    group_cols = ("stat_date", "content_id")
    return (
        events.drop("user_id")
        .unionByName(
            first_views.select(*group_cols, "user_id"), allowMissingColumns=True
        )
        .groupBy(*group_cols)
        .agg(
            *additive_aggregates(FUNNEL.exposure),
            count("user_id").alias("unique_viewers"),
            *extra_aggs,
        )
    )


def content_daily_star(events: DataFrame) -> DataFrame:
    """Aggregate star-schema facts with event_type into traffic, dwell and engagement metrics per day and content_sk.

    Both funnel and feed exposures count as impressions, and ``unique_users`` includes events of any type.
    """
    agg_df = events.groupBy(col("event_date").alias("stat_date"), "content_sk").agg(
        *additive_aggregates(FUNNEL.exposure, FEED.exposure),
        count_distinct("user_id").alias("unique_users"),
    )
    return with_rates(agg_df)


def category_daily(star_mart: DataFrame, contents: DataFrame) -> DataFrame:
    """Roll up the star mart by day and current content category. Undefined rates are null."""
    agg_df = (
        star_mart.join(
            contents.select("content_sk", "content_category"), "content_sk", "left"
        )
        .groupBy("stat_date", "content_category")
        .agg(
            count("*").alias("contents"),
            *sum_columns("impressions", "clicks"),
            expr("sum(likes + comments + shares + bookmarks) AS engagements"),
        )
    )
    rates = {
        "ctr": ratio("clicks", "impressions"),
        "engagement_rate": ratio("engagements", "clicks"),
    }
    return agg_df.withColumns(rates)


def category_weekly(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Compute the daily mart's metrics per week and category, plus weekly totals with a null category.

    Distinct viewers and rates are non-additive, so this aggregates the events rather than the daily mart.
    """
    content_viewer_df = events.groupBy(
        trunc("event_date", "week").alias("week_start"),
        "content_id",
        viewer_id().alias("viewer"),
    ).agg(*additive_aggregates(FUNNEL.exposure))
    agg_df = (
        content_viewer_df.join(
            contents.select("content_id", "content_category"), "content_id"
        )
        .groupingSets(
            [["week_start", "content_category"], ["week_start"]],
            "week_start",
            "content_category",
        )
        .agg(
            *sum_columns(*ADDITIVE_METRICS),
            count_distinct("viewer").alias("unique_viewers"),
        )
    )
    return with_rates(agg_df).select("week_start", "content_category", *FLAT_METRICS)
