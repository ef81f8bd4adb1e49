"""A/B test analysis for experiments whose variants are tagged in impression metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hypot, inline, try_divide, when

from dwellmark.functions.json_text import string_members
from dwellmark.functions.measures import count_events, dwell_sums, is_event_type
from dwellmark.operators.merging import prepare_for_skew_join
from dwellmark.operators.ordering import first_per_group
from dwellmark.operators.traffic import click_counts
from dwellmark.runtime import materialize
from dwellmark.vocabulary import ENGAGEMENT_EVENT_TYPES, FUNNEL

# Metric name -> (numerator, denominator).
METRICS = {
    "ctr": ("clicks", "impressions"),
    "engagement_rate": ("engagements", "clicks"),
    "avg_dwell_seconds": ("dwell_total", "dwell_count"),
}


def get_first_exposures(events: DataFrame, attribute: str) -> DataFrame:
    """Return each user's ``variant`` and joined_at from their first impression with a string ``attribute`` value."""
    variant_tags = F.filter(
        string_members(col("metadata")), lambda member: member["key"] == attribute
    )
    exposures = events.filter(
        is_event_type("impression") & col("metadata").contains('"')
    ).select("user_id", "event_ts", "event_id", inline(variant_tags))
    first_exposures = first_per_group(exposures, ["user_id"], ["event_ts", "event_id"])
    return first_exposures.selectExpr(
        "user_id", "value AS variant", "event_ts AS joined_at"
    )


def experiment_readout(
    events: DataFrame, attribute: str = "variant", control: str = "a"
) -> DataFrame:
    """Compute users, value, std_error, difference from the control and z_score for each variant and metric.

    Users are assigned to their first variant, and all their events from that exposure onward are included. A user's
    events are not independent, so the standard error uses the delta method for a ratio of two sums over users.
    Undefined statistics are null.
    """
    stack_args = ", ".join(
        f"'{name}', coalesce({numer}, 0), {denom}"
        for name, (numer, denom) in METRICS.items()
    )
    user_metrics = materialize(
        events.join(
            prepare_for_skew_join(get_first_exposures(events, attribute), "user_id"),
            "user_id",
        )
        .filter("event_ts >= joined_at")
        .groupBy("variant", "user_id")
        .agg(
            *click_counts(),
            count_events(*ENGAGEMENT_EVENT_TYPES).alias("engagements"),
            *dwell_sums(FUNNEL.dwell),
        )
    ).selectExpr("variant", f"stack({len(METRICS)}, {stack_args}) AS (metric, x, y)")

    # Sum squared residuals in a second pass, since the expanded formula suffers from catastrophic cancellation.
    group_cols = ["variant", "metric"]
    estimates = materialize(
        user_metrics.groupBy(group_cols).agg(
            expr("try_divide(sum(x), sum(y)) AS value")
        )
    )
    variance_sql = "try_divide(sum(pow(x - value * y, 2)) * count(*), count(*) - 1)"
    variant_stats = materialize(
        user_metrics.join(estimates, group_cols)
        .groupBy(*group_cols, "value")
        .agg(
            count("*").alias("users"),
            expr(f"try_divide(sqrt({variance_sql}), sum(y)) AS std_error"),
        )
    )
    is_control = col("variant") == control
    baseline = variant_stats.filter(is_control).selectExpr(
        "metric", "value AS control_value", "std_error AS control_error"
    )
    difference = when(~is_control, expr("value - control_value"))
    z_score = try_divide(difference, hypot("std_error", "control_error"))
    return (
        variant_stats.join(baseline, "metric", "left")
        .select(
            *group_cols,
            "users",
            "value",
            "std_error",
            difference.alias("difference"),
            z_score.alias("z_score"),
        )
        .orderBy(group_cols)
    )
