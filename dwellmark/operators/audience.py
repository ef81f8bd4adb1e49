"""Audience KPIs: active users, new users and retention.

A user is active on any day with an event of any type. Events are first aggregated to user-days, which limits
skew: each user's window partition has at most one row per calendar day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    first,
    lead,
    least,
    lit,
    size,
    trunc,
)

from dwellmark.functions.measures import (
    MEAN_PLACES,
    RATE_PLACES,
    count_events,
    dwell_sums,
    mean_dwell,
    ratio,
    sum_columns,
)
from dwellmark.functions.times import MONTH, DAYS_PER_WEEK, utc_now
from dwellmark.operators.calendar import fill_missing_dates, explode_trailing_windows
from dwellmark.operators.ordering import with_ntile
from dwellmark.vocabulary import FUNNEL, UNKNOWN

ACTIVITY_PERIODS = {"dau": 1, "wau": DAYS_PER_WEEK, "mau": MONTH}
NUM_DECILES = 10
USER_ATTRIBUTES = ("age_group", "gender", "region", "acquisition_channel")


def user_days(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per user and active day.

    Each row has the day's ``events`` count, the ``day_offset`` from the user's first active day and
    ``days_to_next``, the gap to the next active day (null on the user's last active day).
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    return (
        events.groupBy("user_id", "event_date")
        .agg(count("*").alias("events"))
        .withColumns(
            {
                "day_offset": datediff(
                    "event_date", F.min("event_date").over(user_window)
                ),
                "days_to_next": datediff(
                    lead("event_date").over(user_window), "event_date"
                ),
            }
        )
    )


def is_retained(horizon: int = DAYS_PER_WEEK) -> Column:
    """Return a predicate on ``user_days`` rows that is true if the user is active again within ``horizon`` days."""
    return expr(f"(days_to_next <= {horizon}) IS TRUE")


def daily_users(events: DataFrame, horizon: int = DAYS_PER_WEEK) -> DataFrame:
    """Count ``users``, ``new_users`` and ``revisiting_users`` (active again within ``horizon`` days) per event_date."""
    return (
        user_days(events)
        .groupBy("event_date")
        .agg(
            count("*").alias("users"),
            count_if(col("day_offset") == 0).alias("new_users"),
            count_if(is_retained(horizon)).alias("revisiting_users"),
        )
    )


def dau(events: DataFrame) -> DataFrame:
    """Return the exact active user count for each day with events."""
    return (
        daily_users(events)
        .selectExpr("event_date", "users AS dau")
        .orderBy("event_date")
    )


def get_latest_days(daily_df: DataFrame, n: int = 30) -> DataFrame:
    """Return the ``n`` latest rows of a daily report, newest first. Missing dates do not count toward ``n``."""
    return daily_df.orderBy(desc("event_date")).limit(n)


def dau_latest(
    events: DataFrame, n: int = 30, expected_end: date | None = None
) -> DataFrame:
    """Return ``dau`` for the ``n`` most recent days with events, newest first.

    To avoid scanning older history, search backwards from ``expected_end`` (default: today), quadrupling the
    lookback on each iteration. ``expected_end`` only affects performance; later events are still included.
    """
    event_date = col("event_date")
    end_ordinal = (expected_end or utc_now().date()).toordinal()
    lookback_days = n + DAYS_PER_WEEK
    remaining_days = n
    is_unscanned = lit(True)
    while remaining_days > 0 and lookback_days < end_ordinal:
        start_date = expr(f"DATE '{date.fromordinal(end_ordinal - lookback_days)}'")
        remaining_days -= (
            events.filter(is_unscanned & (event_date >= start_date))
            .agg(size(collect_set(event_date)))
            .first()[0]
        )
        lookback_days = 4 * lookback_days
        is_unscanned = event_date < start_date
    recent_events = events if remaining_days > 0 else events.filter(~is_unscanned)
    return get_latest_days(
        recent_events.groupBy(event_date).agg(count_distinct("user_id").alias("dau")), n
    )


def new_vs_returning(events: DataFrame) -> DataFrame:
    """Count new and returning users per day. A user is new on the date of their first event, regardless of signup."""
    return (
        daily_users(events)
        .selectExpr("event_date", "new_users", "users - new_users AS returning_users")
        .orderBy("event_date")
    )


def revisit_rate(events: DataFrame, horizon: int = DAYS_PER_WEEK) -> DataFrame:
    """Compute the fraction of each day's users who are active again within ``horizon`` days.

    The latest days are included even though their observation window is incomplete, so their rates are understated.
    """
    return (
        daily_users(events, horizon)
        .select(
            col("event_date").alias("base_date"),
            col("users").alias("base_users"),
            col("revisiting_users").alias(f"revisited_users_{horizon}d"),
            ratio("revisiting_users", "users").alias(f"revisit_rate_{horizon}d"),
        )
        .orderBy("base_date")
    )


def churn_rate(
    events: DataFrame, horizon: int = DAYS_PER_WEEK, window_size: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute the daily churn rate, the complement of ``revisit_rate``.

    The rolling average is the unweighted mean of the rounded rates over the last ``window_size`` rows.
    """
    churned_users = col("users") - col("revisiting_users")
    rate = ratio(churned_users, "users")
    rolling_window = Window.orderBy("event_date").rowsBetween(1 - window_size, 0)
    # Scale the rounded rates to whole numbers to avoid floating-point error in the mean.
    scale_factor = 10**RATE_PLACES
    rolling_avg = ratio(
        F.sum(F.round(rate * scale_factor)).over(rolling_window),
        count("*").over(rolling_window) * scale_factor,
    )
    return (
        daily_users(events, horizon)
        .select(
            col("event_date").alias("base_date"),
            col("users").alias("base_users"),
            col("revisiting_users").alias(f"retained_users_{horizon}d"),
            churned_users.alias(f"churned_users_{horizon}d"),
            rate.alias(f"churn_rate_{horizon}d"),
            rolling_avg.alias(f"churn_rate_{horizon}d_rolling_avg"),
        )
        .orderBy("base_date")
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (dau / mau) for every calendar day.

    On any given day, a user is counted only through their latest active day. Users with the same active day and
    gap to the next one can therefore be pre-aggregated, so only their count is exploded over the monthly window.
    """
    gap_counts = (
        user_days(events)
        .groupBy("event_date", least("days_to_next", lit(MONTH)).alias("wait"))
        .count()
    )
    active_counts = (
        explode_trailing_windows(gap_counts, MONTH)
        .filter("age < wait")
        .groupBy(col("as_of").alias("event_date"))
        .agg(
            *(
                expr(f"sum(if(age < {days}, count, 0)) AS {name}")
                for name, days in ACTIVITY_PERIODS.items()
            )
        )
    )
    observed_days = (
        active_counts.withColumn(
            "last_date", expr("max(if(dau > 0, event_date, NULL)) OVER ()")
        )
        .filter("event_date <= last_date")
        .drop("last_date")
    )
    return (
        fill_missing_dates(observed_days)
        .fillna(0)
        .withColumn("stickiness", ratio("dau", "mau"))
        .orderBy("event_date")
    )


def cohort_d1_retention(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute day-1 retention per signup week, measured from each user's first event. Users without events are excluded."""
    return (
        _join_user_days_to_cohorts(events, users)
        .filter("day_offset <= 1")
        .groupBy("cohort_week")
        .agg(
            expr("count_if(day_offset = 0) AS cohort_size"),
            expr("count_if(day_offset = 1) AS d1_retained"),
        )
        .withColumn("d1_retention", ratio("d1_retained", "cohort_size"))
        .orderBy("cohort_week")
    )


def cohort_retention_curve(events: DataFrame, users: DataFrame) -> DataFrame:
    """Extend ``cohort_d1_retention`` to every day offset, without adjusting for users too new to have reached it."""
    cohort_size = first("retained_users").over(
        Window.partitionBy("cohort_week").orderBy("day_offset")
    )
    return (
        _join_user_days_to_cohorts(events, users)
        .groupBy("cohort_week", col("day_offset").cast("long").alias("day_offset"))
        .agg(count("*").alias("retained_users"))
        .select(
            "cohort_week",
            "day_offset",
            cohort_size.alias("cohort_size"),
            "retained_users",
        )
        .withColumn("retention", ratio("retained_users", "cohort_size"))
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Compute active_days, total_events and avg_events_per_active_day for each user."""
    return _aggregate_user_activity(user_days(events))


def activity_deciles(events: DataFrame, users: DataFrame) -> DataFrame:
    """Assign active users to deciles by events per active day, sorted with the most active (decile 1) first."""
    return _add_activity_decile(user_activity(events), users).orderBy(
        _activity_sort_order()
    )


def churn_by_activity_decile(
    events: DataFrame, users: DataFrame, as_of: date, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute churn per activity decile and acquisition channel.

    Only user-days whose observation window ended by ``as_of`` count toward churn.
    """
    is_base_day = col("event_date") <= as_of - timedelta(days=horizon)
    activity = _aggregate_user_activity(
        user_days(events),
        count_if(is_base_day).alias("base_days"),
        count_if(is_base_day & ~is_retained(horizon)).alias("churned_days"),
    )
    return (
        _add_activity_decile(activity, users)
        .filter("base_days > 0")
        .groupBy("activity_decile", "acquisition_channel")
        .agg(count("*").alias("users"), *sum_columns("base_days", "churned_days"))
        .withColumn(f"churn_rate_{horizon}d", ratio("churned_days", "base_days"))
    )


def kpi_cube(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute reach, click-through rate and dwell time for all combinations of user attributes.

    A null attribute marks a subtotal over all its values. Each user has one value per attribute, so distinct user
    counts are additive and the cube only has to expand rows pre-aggregated at the finest grain.
    """
    user_metrics = events.groupBy("user_id").agg(
        count_events("impression").alias("impressions"),
        count_events("click").alias("clicks"),
        *dwell_sums(FUNNEL.dwell),
    )
    metric_columns = ("impressions", "clicks", "dwell_total", "dwell_count")
    segment_metrics = (
        user_metrics.join(
            users.select("user_id", *USER_ATTRIBUTES).fillna(UNKNOWN), "user_id"
        )
        .groupBy(*USER_ATTRIBUTES)
        .agg(count("*").alias("users"), *sum_columns(*metric_columns))
    )
    return (
        segment_metrics.cube(*USER_ATTRIBUTES)
        .agg(*sum_columns("users", *metric_columns))
        .withColumns(
            {"ctr": ratio("clicks", "impressions"), "avg_dwell_seconds": mean_dwell()}
        )
        .drop("dwell_total", "dwell_count")
    )


def _join_user_days_to_cohorts(events: DataFrame, users: DataFrame) -> DataFrame:
    cohorts = users.select(
        "user_id", trunc(col("signup_at").cast("date"), "week").alias("cohort_week")
    )
    return user_days(events).join(cohorts, "user_id")


def _aggregate_user_activity(user_days_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        user_days_df.groupBy("user_id")
        .agg(
            count("*").alias("active_days"),
            F.sum("events").alias("total_events"),
            *extra_aggs,
        )
        .withColumn(
            "avg_events_per_active_day",
            ratio("total_events", "active_days", MEAN_PLACES),
        )
    )


def _add_activity_decile(activity: DataFrame, users: DataFrame) -> DataFrame:
    enriched_df = (
        users.select("user_id", "region", "acquisition_channel")
        .fillna(UNKNOWN)
        .join(activity, "user_id")
    )
    return with_ntile(
        enriched_df, _activity_sort_order(), NUM_DECILES, "activity_decile"
    )


def _activity_sort_order() -> list[Column]:
    return [desc("avg_events_per_active_day"), desc("total_events"), asc("user_id")]
