"""Approximate metrics computed from mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
)

from dwellmark.functions.measures import is_event_type, sum_columns
from dwellmark.functions.times import MONTH
from dwellmark.operators.audience import ACTIVITY_PERIODS, NUM_DECILES, user_activity
from dwellmark.operators.calendar import fill_missing_dates, explode_trailing_windows
from dwellmark.operators.ordering import add_global_row_number
from dwellmark.runtime import materialize
from dwellmark.vocabulary import FUNNEL, VIEWER_EVENT_TYPES

# Log2 of each sketch size. The standard error is about 1 / sqrt(size): 0.4% at 16, 0.8% at 14, 1.1% at 13.
USER_SKETCH_BITS = 16
AUDIENCE_SKETCH_BITS = 14
VIEWER_SKETCH_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per event_date."""
    return events.groupBy("event_date").agg(
        hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("sketch")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU for every calendar day by merging the output of ``daily_user_sketches``."""
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")), True)
        ).alias(name)
        for name, days in ACTIVITY_PERIODS.items()
    ]
    return (
        explode_trailing_windows(fill_missing_dates(sketches), MONTH)
        .groupBy(col("as_of").alias("event_date"))
        .agg(*estimates, expr("bool_or(age = 0) AS in_calendar"))
        .filter("in_calendar")
        .drop("in_calendar")
        .orderBy("event_date")
    )


def daily_viewer_sketches(events: DataFrame) -> DataFrame:
    """Count ``viewer_events`` and build a HyperLogLog ``sketch`` of viewers per event_date and content_id."""
    return (
        events.filter(is_event_type(*VIEWER_EVENT_TYPES) & isnotnull("content_id"))
        .groupBy("event_date", "content_id")
        .agg(
            count("*").alias("viewer_events"),
            hll_sketch_agg("user_id", VIEWER_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers per month and content_id by merging the output of ``daily_viewer_sketches``."""
    return sketches.groupBy(
        trunc("event_date", "month").alias("event_month"), "content_id"
    ).agg(
        *sum_columns("viewer_events"),
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("unique_viewers"),
    )


def dwell_percentiles(
    events: DataFrame, contents: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate dwell time percentiles per category and content type, over completed views with positive dwell time."""
    group_cols = ["content_category", "content_type"]
    quantiles = percentile_approx(
        "dwell_seconds", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        events.filter(is_event_type(FUNNEL.dwell) & (col("dwell_seconds") > 0))
        .join(contents, "content_id")
        .groupBy(group_cols)
        .agg(count("*").alias("views"), quantiles.alias("quantiles"))
        .selectExpr(
            *group_cols,
            "views",
            *(f"quantiles[{index}] AS p{pct}" for index, pct in enumerate(percentiles)),
        )
    )


def threshold_deciles(events: DataFrame) -> DataFrame:
    """Assign activity deciles using nine approximate thresholds. This avoids a sort, and tied users share a decile."""
    activity = materialize(
        user_activity(events).select("user_id", "avg_events_per_active_day")
    )
    # Negate the metric so that decile 1 holds the most active users.
    negated_activity = -col("avg_events_per_active_day")
    probabilities = [decile / NUM_DECILES for decile in range(1, NUM_DECILES)]
    thresholds = (
        activity.agg(
            percentile_approx(negated_activity, probabilities, QUANTILE_ACCURACY)
        ).first()[0]
        or []
    )
    decile = sum(
        ((negated_activity > threshold).cast("int") for threshold in thresholds), lit(1)
    )
    return activity.withColumn("activity_decile", decile.cast("long"))


def audience_overlap(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of viewers for each pair of categories.

    The self-join runs on one theta sketch per category, which avoids generating category pairs for each user.
    """
    category_sketches, _ = add_global_row_number(
        events.filter(is_event_type(*VIEWER_EVENT_TYPES))
        .join(contents, "content_id")
        .groupBy("content_category")
        .agg(theta_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("sketch")),
        ["content_category"],
    )
    left = category_sketches.selectExpr(
        "position", "content_category AS category_a", "sketch AS a"
    )
    right = category_sketches.filter("position > 0").selectExpr(
        "explode(sequence(0, position - 1)) AS position",
        "content_category AS category_b",
        "sketch AS b",
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", AUDIENCE_SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return left.join(right, "position").select(
        "category_a",
        "category_b",
        union_size.alias("either_users"),
        least(intersection_size, union_size).alias("both_users"),
    )
