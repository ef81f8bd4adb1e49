"""Traffic KPIs: exposures, clicks and dwell time by day, referrer and metadata. Resent events are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    inline,
)

from dwellmark.functions.json_text import string_members
from dwellmark.functions.measures import (
    count_events,
    dwell_sums,
    is_event_type,
    mean_dwell,
    ratio,
)
from dwellmark.operators.audience import daily_users
from dwellmark.operators.calendar import fill_missing_dates
from dwellmark.vocabulary import FUNNEL, EventTaxonomy


def click_counts() -> list[Column]:
    """Return the aggregate expressions for ``impressions`` and ``clicks``."""
    return [
        count_events("impression").alias("impressions"),
        count_events("click").alias("clicks"),
    ]


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add ``ctr`` (clicks per impression). It may exceed 1 and is null when there are no impressions."""
    return counts.withColumn("ctr", ratio("clicks", "impressions"))


def daily_traffic(events: DataFrame, taxonomy: EventTaxonomy = FUNNEL) -> DataFrame:
    """Compute the base aggregates per event_date for the daily traffic reports."""
    return events.groupBy("event_date").agg(
        count_events(taxonomy.exposure).alias("exposures"),
        count_events("click").alias("clicks"),
        count_events(taxonomy.dwell).alias("dwell_events"),
        *dwell_sums(taxonomy.dwell),
    )


def ctr_daily(events: DataFrame, taxonomy: EventTaxonomy = FUNNEL) -> DataFrame:
    """Compute exposures (named ``impressions`` or ``views``), clicks and CTR for each day that has events."""
    return (
        daily_traffic(events, taxonomy)
        .select(
            "event_date",
            col("exposures").alias(f"{taxonomy.exposure}s"),
            "clicks",
            ratio("clicks", "exposures").alias("ctr"),
        )
        .orderBy("event_date")
    )


def dwell_daily(events: DataFrame, taxonomy: EventTaxonomy = FUNNEL) -> DataFrame:
    """Compute mean dwell time for each day that has events of type ``taxonomy.dwell``."""
    return (
        events.filter(is_event_type(taxonomy.dwell))
        .groupBy("event_date")
        .agg(*dwell_sums())
        .select("event_date", mean_dwell().alias("avg_dwell_seconds"))
        .orderBy("event_date")
    )


def funnel_daily(events: DataFrame) -> DataFrame:
    """Count daily impressions, clicks and completed views independently, ignoring event order and session."""
    return (
        daily_traffic(events)
        .selectExpr(
            "event_date",
            "exposures AS impression_cnt",
            "clicks AS click_cnt",
            "dwell_events AS view_end_cnt",
        )
        .withColumn("click_rate", ratio("click_cnt", "impression_cnt"))
        .withColumn("completion_rate", ratio("view_end_cnt", "click_cnt"))
        .orderBy("event_date")
    )


def daily_overview(events: DataFrame, taxonomy: EventTaxonomy = FUNNEL) -> DataFrame:
    """Compute daily events, active users, exposures, clicks, CTR and mean dwell time in a single pass."""
    exposure_col = f"{taxonomy.exposure}s"
    counts = events.groupBy("event_date").agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("dau"),
        count_events(taxonomy.exposure).alias(exposure_col),
        count_events("click").alias("clicks"),
        *dwell_sums(taxonomy.dwell),
    )
    rates = {"ctr": ratio("clicks", exposure_col), "avg_dwell_seconds": mean_dwell()}
    return (
        counts.withColumns(rates)
        .drop("dwell_total", "dwell_count")
        .orderBy("event_date")
    )


def daily_kpi_sheet(events: DataFrame) -> DataFrame:
    """Join the daily user and traffic KPIs. Days without events have zero counts and null rates."""
    return (
        fill_missing_dates(
            daily_users(events).join(daily_traffic(events), "event_date")
        )
        .select(
            "event_date",
            col("users").alias("dau"),
            "new_users",
            col("exposures").alias("impressions"),
            "clicks",
            ratio("clicks", "exposures").alias("ctr"),
            ratio("dwell_events", "clicks").alias("completion_rate"),
            mean_dwell().alias("avg_dwell_seconds"),
            ratio("revisiting_users", "users").alias("revisit_rate_7d"),
        )
        .fillna(0, ["dau", "new_users", "impressions", "clicks"])
        .orderBy("event_date")
    )


def referrer_ctr(events: DataFrame) -> DataFrame:
    """Compute CTR by event-level referrer, highest first. Null referrers form their own group."""
    ctr_by_referrer = with_ctr(events.groupBy("referrer").agg(*click_counts()))
    return ctr_by_referrer.orderBy(desc_nulls_last("ctr"), asc_nulls_last("referrer"))


def metadata_attribute_ctr(events: DataFrame) -> DataFrame:
    """Compute CTR and distinct users for each key-value pair in the metadata that has a string value."""
    # JSON without a double quote has no keys, so skip parsing it.
    events_with_metadata = events.filter(
        is_event_type("impression", "click") & col("metadata").contains('"')
    )
    attributes = events_with_metadata.select(
        "user_id", "event_type", inline(string_members(col("metadata")))
    )
    return with_ctr(
        attributes.groupBy(col("key").alias("attribute"), "value").agg(
            *click_counts(), count_distinct("user_id").alias("users")
        )
    )
