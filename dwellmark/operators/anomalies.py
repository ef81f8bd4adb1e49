"""Anomaly detection and root cause analysis for the main daily KPIs.

Each KPI is a numerator (``amount``) over a denominator (``base``), both additive across segments: clicks over
impressions, seconds over views, churned over active users, and for ``dau`` users over one day. A day's deviation
from its expected value therefore decomposes exactly into one contribution per segment.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    dayofweek,
    expr,
    get,
    greatest,
    lead,
    lit,
    median,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from dwellmark.functions.measures import is_event_type, reported_dwell, sum_columns
from dwellmark.functions.times import DAYS_PER_WEEK
from dwellmark.operators.audience import USER_ATTRIBUTES
from dwellmark.operators.calendar import fill_missing_dates
from dwellmark.operators.ordering import first_per_group, top_per_group
from dwellmark.runtime import materialize
from dwellmark.vocabulary import FUNNEL

EVENT_DIMENSIONS = ("referrer", "device_type", "content_id")
CONTENT_ATTRIBUTES = ("content_category", "content_type")
MIN_BASELINE_DAYS = 2
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Noise floor as a fraction of the KPI's level, so that small fluctuations in a flat series are not flagged.
MIN_NOISE = 0.01
# Minimum fraction of the median daily event count for a day to count as having regular traffic.
MIN_REGULAR_TRAFFIC_RATIO = 0.25

_CONTRIBUTION_COLUMNS = ("contribution", "usual_share")
_CONTEXT_COLUMNS = ("event_date", "user_id", *EVENT_DIMENSIONS)


def explain_kpi_changes(
    events: DataFrame,
    users: DataFrame,
    contents: DataFrame,
    as_of: date | None = None,
    baseline_weeks: int = 4,
    threshold: float = 3.0,
    n: int = 3,
) -> DataFrame:
    """Detect anomalous days in dau, ctr, avg_dwell_seconds and churn_rate_7d, and attribute them to segments.

    A day's baseline is the same weekday in the previous ``baseline_weeks`` weeks. Outliers are excluded from it, so
    that an incident does not distort the following weeks. A day is anomalous if it deviates by at least
    ``threshold`` robust standard deviations (``z_score``). For each anomaly and each audience, source and content
    ``dimension``, the ``n`` segments that contributed most in that direction are listed with their
    ``contribution`` in the KPI's unit, their ``share_of_change`` and their ``usual_share`` of the traffic. Null is a
    separate segment. For dau and churn, a user-day is attributed to the source and content of its first event.

    If ``as_of`` is given, later events are ignored. Otherwise it defaults to the last day with regular traffic, and
    anomalies after that day are ``provisional``. Churn is evaluated only where its follow-up period ended by ``as_of``.
    """
    if as_of:
        events = events.filter(col("event_date") <= as_of)
    as_of = as_of or _find_last_regular_day(events)
    observations = _build_event_observations(events).unionByName(
        materialize(_build_user_day_observations(events, as_of))
    )
    anomalies = materialize(
        _score_days(observations, baseline_weeks, threshold).filter(
            F.abs("z_score") >= threshold
        )
    )
    contributions = _compute_segment_contributions(
        observations, anomalies, users, contents
    ).join(anomalies, ["kpi", "event_date"])
    shares = contributions.withColumn(
        "share_of_change", expr("try_divide(contribution, value - expected)")
    )
    group_cols = ["kpi", "event_date", "dimension"]
    # Round so that floating-point differences from summation order do not break ties.
    sort_order = [F.round("share_of_change", 9).desc(), "segment"]
    return (
        top_per_group(shares.filter("share_of_change > 0"), group_cols, sort_order, n)
        .select(
            *group_cols,
            "place",
            "segment",
            "value",
            "expected",
            "z_score",
            *_CONTRIBUTION_COLUMNS,
            "share_of_change",
        )
        .withColumn("provisional", col("event_date") > as_of)
        .orderBy(*group_cols, "place")
    )


def rank_root_causes(kpi_changes: DataFrame) -> DataFrame:
    """Rank the top segment of each dimension for every day and metric returned by ``explain_kpi_changes``.

    Segments are ranked by share of the change minus usual share, so that large segments are not favoured.
    """
    anomaly_key = ["event_date", "metric"]
    sort_order = [
        expr("round(share_of_change - usual_share, 9)").desc(),
        "dimension",
        "segment",
    ]
    top_segments = first_per_group(
        kpi_changes.withColumnRenamed("kpi", "metric"),
        [*anomaly_key, "dimension"],
        sort_order,
    )
    rank = (
        row_number()
        .over(Window.partitionBy(anomaly_key).orderBy(sort_order))
        .cast("long")
    )
    ranked = top_segments.select(
        *anomaly_key, rank.alias("place"), "dimension", "segment", "value", "expected"
    )
    return ranked.orderBy(*anomaly_key, "place")


def _find_last_regular_day(events: DataFrame) -> date | None:
    """Return the last day with regular traffic, ignoring the few future-dated events caused by device clock skew."""
    median_count = median("count").over(Window.partitionBy())
    daily_counts = (
        events.groupBy("event_date")
        .count()
        .withColumn(
            "is_regular", col("count") >= median_count * MIN_REGULAR_TRAFFIC_RATIO
        )
    )
    return daily_counts.filter("is_regular").agg(F.max("event_date")).first()[0]


def _build_event_observations(events: DataFrame) -> DataFrame:
    """Return each event's contribution to the numerator and denominator of ctr or avg_dwell_seconds."""
    dwell = reported_dwell(FUNNEL.dwell)
    return events.filter(
        is_event_type("impression", "click") | dwell.isNotNull()
    ).select(
        *_CONTEXT_COLUMNS,
        when(dwell.isNull(), "ctr").otherwise("avg_dwell_seconds").alias("kpi"),
        coalesce(dwell, is_event_type("click").cast("int")).alias("amount"),
        (~is_event_type("click")).cast("int").alias("base"),
    )


def _build_user_day_observations(events: DataFrame, as_of: date | None) -> DataFrame:
    """Return each user-day's contribution to dau and, if its follow-up period has ended, to churn_rate_7d."""
    days_to_next_visit = datediff(
        lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date")),
        "event_date",
    )
    return (
        first_per_group(events, ["user_id", "event_date"], ["event_ts", "event_id"])
        .withColumn(
            "churned", when(days_to_next_visit <= DAYS_PER_WEEK, 0).otherwise(1)
        )
        .selectExpr(
            *_CONTEXT_COLUMNS,
            "stack(2, 'dau', 1, 0, 'churn_rate_7d', churned, 1) AS (kpi, amount, base)",
        )
        .filter(
            (col("kpi") == "dau")
            | (col("event_date") <= date_sub(lit(as_of), DAYS_PER_WEEK))
        )
    )


def _score_days(
    observations: DataFrame, baseline_weeks: int, threshold: float
) -> DataFrame:
    """Compute each KPI's daily value, baseline days, expected value and z-score."""
    daily_totals = observations.groupBy("kpi", "event_date").agg(
        *sum_columns("amount", "base")
    )
    # A day with no events is the most extreme anomaly, so it needs a row.
    daily_dau = fill_missing_dates(daily_totals.filter("kpi = 'dau'")).selectExpr(
        "'dau' AS kpi", "event_date", "coalesce(amount, 0) AS amount", "1L AS base"
    )
    weekday_window = (
        Window.partitionBy("kpi", dayofweek("event_date"))
        .orderBy("event_date")
        .rowsBetween(-baseline_weeks, -1)
    )
    # Exclude such outages from the baseline.
    baseline_candidate = when(
        expr("kpi != 'dau' OR amount > 0"),
        struct("event_date", "amount", "base", "value"),
    )
    # Take the median of the earlier days. If their count is even, add the current day's value as a tie-breaker.
    padded_values = when(
        size("earlier") % 2 == 0, array_append("earlier.value", col("value"))
    )
    median_value = get(
        sort_array(padded_values.otherwise(col("earlier.value"))),
        expr("int(size(earlier) DIV 2)"),
    )
    inliers = F.filter(
        "earlier", lambda day: F.abs(day["value"] - col("typical")) <= col("tolerance")
    )
    numerator, denominator = (
        expr(f"aggregate(baseline.{name}, 0L, (total, x) -> total + x)")
        for name in ("amount", "base")
    )
    return (
        daily_totals.filter("kpi != 'dau' AND base > 0")
        .unionByName(daily_dau)
        .withColumn("value", expr("amount / base"))
        .withColumn("earlier", collect_list(baseline_candidate).over(weekday_window))
        .filter(size("earlier") >= MIN_BASELINE_DAYS)
        .withColumn("typical", median_value)
        .withColumn("tolerance", threshold * _robust_stddev("typical"))
        .withColumn("baseline", inliers)
        .filter(size("baseline") > 0)
        .withColumns(
            {
                "baseline_days": col("baseline.event_date"),
                "baseline_base": denominator,
                "expected": numerator / denominator,
            }
        )
        .withColumn(
            "z_score",
            try_divide(col("value") - col("expected"), _robust_stddev("expected")),
        )
        .drop("earlier", "typical", "tolerance", "baseline")
    )


def _robust_stddev(centre_col: str) -> Column:
    """Return a MAD-based standard deviation of each KPI's daily values around ``centre_col``, with a noise floor."""
    return greatest(
        median(F.abs(col("value") - col(centre_col))).over(Window.partitionBy("kpi"))
        * MAD_TO_SIGMA,
        greatest(F.abs(centre_col), F.abs("value")) * MIN_NOISE,
    )


def _compute_segment_contributions(
    observations: DataFrame, anomalies: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Compute each segment's excess over the expected value on an anomalous day, minus that on the baseline days."""
    anomaly_cols = ("kpi", "event_date AS explained_date", "expected")
    weights = anomalies.selectExpr(
        *anomaly_cols, "event_date", "1 / base AS weight"
    ).unionByName(
        anomalies.selectExpr(
            *anomaly_cols,
            "explode(baseline_days) AS event_date",
            "-1 / baseline_base AS weight",
        )
    )

    def aggregate_by_segment(df: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
        stack_args = ", ".join(f"'{name}', string({name})" for name in dimensions)
        return (
            df.selectExpr(
                "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, segment)"
            )
            .groupBy(
                "kpi", col("explained_date").alias("event_date"), "dimension", "segment"
            )
            .agg(*sum_columns(*_CONTRIBUTION_COLUMNS))
        )

    weighted = observations.join(weights, ["kpi", "event_date"]).selectExpr(
        "*",
        "weight * (amount - expected * base) AS contribution",
        "greatest(-weight, 0) * if(kpi = 'dau', amount / expected, base) AS usual_share",
    )
    by_user, by_content = (
        weighted.groupBy("kpi", "explained_date", key).agg(
            *sum_columns(*_CONTRIBUTION_COLUMNS)
        )
        for key in ("user_id", "content_id")
    )
    return (
        aggregate_by_segment(weighted, EVENT_DIMENSIONS)
        .union(
            aggregate_by_segment(
                by_user.join(users, "user_id", "left"), USER_ATTRIBUTES
            )
        )
        .union(
            aggregate_by_segment(
                by_content.join(contents, "content_id", "left"), CONTENT_ATTRIBUTES
            )
        )
    )
