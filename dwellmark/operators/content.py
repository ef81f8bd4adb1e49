"""Content KPIs and rankings.

Events are aggregated per content item before the dimension join, so popular items do not skew it. Events with no
matching content are excluded. Ties are broken by the lower content_id. Lookback windows have no upper bound, so
events dated after ``as_of`` because of device clock skew are included.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    lag,
    when,
)

from dwellmark.functions.measures import (
    count_events,
    dwell_sums,
    is_event_type,
    mean_dwell,
    ratio,
    score,
    sum_columns,
)
from dwellmark.functions.times import MONTH, DAYS_PER_WEEK, in_lookback_window
from dwellmark.operators.calendar import explode_trailing_windows
from dwellmark.operators.ordering import top_per_group
from dwellmark.operators.traffic import click_counts, with_ctr
from dwellmark.vocabulary import (
    ENGAGEMENT_EVENT_TYPES,
    FEED,
    FUNNEL,
    VIEWER_EVENT_TYPES,
)


def content_totals(events: DataFrame) -> DataFrame:
    """Compute the funnel counts and popularity score for each content item."""
    return events.groupBy("content_id").agg(
        count_events("click").alias("clicks"),
        count_events("view_end").alias("views_completed"),
        count_events(*ENGAGEMENT_EVENT_TYPES).alias("engagements"),
        score(FUNNEL).alias("popularity_score"),
    )


def recent_totals(events: DataFrame, as_of: date, days: int = MONTH) -> DataFrame:
    """Compute ``content_totals`` over the last ``days`` days."""
    return content_totals(events.filter(in_lookback_window(as_of, days)))


def dwell_by_content_type(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Compute the mean dwell time of completed views per content type, sorted descending with nulls first."""
    return (
        events.filter(is_event_type(FUNNEL.dwell))
        .groupBy("content_id")
        .agg(*dwell_sums())
        .join(contents, "content_id")
        .groupBy("content_type")
        .agg(*sum_columns("dwell_total", "dwell_count"))
        .select("content_type", mean_dwell().alias("avg_dwell_seconds"))
        .orderBy(desc_nulls_first("avg_dwell_seconds"), "content_type")
    )


def category_engagement(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Compute each category's engagement rate (likes, comments, shares and bookmarks per click), highest first."""
    return (
        content_totals(events)
        .join(contents, "content_id")
        .groupBy("content_category")
        .agg(*sum_columns("engagements", "clicks"))
        .withColumn("engagement_rate", ratio("engagements", "clicks"))
        .orderBy(desc_nulls_last("engagement_rate"), "content_category")
    )


def top_by_viewers(
    events: DataFrame,
    contents: DataFrame,
    as_of: date,
    days: int = DAYS_PER_WEEK,
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` content items by unique viewers (``uv``) in the lookback window."""
    viewer_counts = (
        events.filter(
            in_lookback_window(as_of, days) & is_event_type(*VIEWER_EVENT_TYPES)
        )
        .groupBy("content_id")
        .agg(count_distinct("user_id").alias("uv"))
    )
    return _rank_top_contents(viewer_counts, contents, "uv", n)


def top_by_score(
    events: DataFrame,
    contents: DataFrame,
    as_of: date,
    days: int = DAYS_PER_WEEK,
    n: int = 20,
) -> DataFrame:
    """Return the top ``n`` content items by weighted score in the lookback window. Zero scores are ranked too."""
    scores = recent_totals(events, as_of, days).withColumnRenamed(
        "popularity_score", "ranking_score"
    )
    return _rank_top_contents(scores, contents, "ranking_score", n)


def category_chart(
    events: DataFrame,
    contents: DataFrame,
    as_of: date,
    days: int = MONTH,
    n: int = 5,
    tie_breaks: Sequence[str] = ("views_completed", "clicks"),
) -> DataFrame:
    """Return the top ``n`` content items per category by popularity score in the lookback window."""
    ranked_df = _rank_within_category(
        recent_totals(events, as_of, days).join(contents, "content_id"), tie_breaks, n
    )
    metric_columns = ("clicks", "views_completed", "engagements", "popularity_score")
    return ranked_df.select(
        "content_category", "content_id", "content_title", *metric_columns
    )


def slim_category_chart(
    events: DataFrame, contents: DataFrame, as_of: date, days: int = MONTH, n: int = 5
) -> DataFrame:
    """Return ``category_chart`` without views_completed as a column or tiebreaker, so ties may resolve differently."""
    return category_chart(events, contents, as_of, days, n, tie_breaks=["clicks"]).drop(
        "views_completed"
    )


def feed_category_chart(
    events: DataFrame, contents: DataFrame, as_of: date, days: int = MONTH, n: int = 10
) -> DataFrame:
    """Return the top ``n`` feed content items per category. Expects star schema facts with an event_type column."""
    event_type_by_metric = {
        "views": "view",
        "clicks": "click",
        "likes": "like",
        "shares": "share",
    }
    totals = (
        events.filter(in_lookback_window(as_of, days))
        .groupBy("content_sk")
        .agg(
            *(
                count_events(event_type).alias(metric)
                for metric, event_type in event_type_by_metric.items()
            ),
            score(FEED).alias("popularity_score"),
            *dwell_sums(),
        )
    )
    return _rank_within_category(
        totals.join(contents, "content_sk"), ["clicks", "views"], n
    ).select(
        "content_category",
        col("place").alias("rank_in_category"),
        "content_id",
        "content_title",
        *event_type_by_metric,
        mean_dwell().alias("avg_dwell_seconds"),
        "popularity_score",
    )


def chart_history(
    events: DataFrame, contents: DataFrame, days: int = DAYS_PER_WEEK, n: int = 20
) -> DataFrame:
    """Return the top ``n`` by score as of each day with events, along with each entry's rank on the previous day.

    Unlike ``top_by_score``, this excludes events after the ranking date.
    """
    # Partition the daily scores by content_id so the join and the exploded windows need no further shuffle.
    daily_scores = (
        events.groupBy("event_date", "content_id")
        .agg(score(FUNNEL).alias("ranking_score"))
        .repartition("content_id")
        .join(contents, "content_id", "left_semi")
    )
    rolling_scores = (
        explode_trailing_windows(daily_scores, days)
        .groupBy("as_of", "content_id")
        .agg(*sum_columns("ranking_score"))
    )
    rankings = top_per_group(
        rolling_scores, ["as_of"], [desc("ranking_score"), "content_id"], n
    )
    ranking_dates = daily_scores.selectExpr("event_date AS as_of").distinct()

    content_window = Window.partitionBy("content_id").orderBy("as_of")
    was_ranked_previous_day = lag("as_of").over(content_window) == date_sub("as_of", 1)
    return rankings.join(ranking_dates, "as_of", "left_semi").select(
        "as_of",
        "place",
        "content_id",
        "ranking_score",
        when(was_ranked_previous_day, lag("place").over(content_window)).alias(
            "previous_place"
        ),
    )


def age_curve(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Compute impressions and click-through rate by content type and days since publication.

    Events before the publication date are excluded.
    """
    publish_dates = contents.selectExpr(
        "content_id", "content_type", "date(publish_at) AS publish_date"
    )
    return with_ctr(
        events.groupBy("content_id", "event_date")
        .agg(*click_counts())
        .join(publish_dates, "content_id")
        .filter("event_date >= publish_date")
        .groupBy(
            "content_type",
            datediff("event_date", "publish_date").cast("long").alias("age_days"),
        )
        .agg(count("*").alias("contents"), *sum_columns("impressions", "clicks"))
    )


def _rank_top_contents(
    totals: DataFrame, contents: DataFrame, metric_column: str, n: int
) -> DataFrame:
    return (
        totals.join(contents, "content_id")
        .select("content_id", "content_title", "content_category", metric_column)
        .orderBy(desc(metric_column), "content_id")
        .limit(n)
    )


def _rank_within_category(
    totals: DataFrame, tie_breaks: Sequence[str], n: int
) -> DataFrame:
    sort_order = [desc("popularity_score"), *map(desc, tie_breaks), "content_id"]
    return top_per_group(totals, ["content_category"], sort_order, n).orderBy(
        "content_category", "place"
    )
