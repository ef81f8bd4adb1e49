"""Impression, click and dwell time metrics by day, traffic source and session."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dwellmark.operators import anomalies, experiments, restatements, sessions, traffic
from dwellmark.operators.dimensions import filter_facts_by_type
from dwellmark.plans.workspace import read_flat_events, read_star_events
from dwellmark.sources.tables import TableReader
from dwellmark.vocabulary import FEED


def ctr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily impressions, clicks and click-through rate."""
    return traffic.ctr_daily(read_flat_events(spark, data_dir))


def ctr_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily click-through rate, counting views as impressions."""
    return traffic.ctr_daily(read_star_events(spark, data_dir), FEED)


def dwell_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean dwell time of completed views."""
    return traffic.dwell_daily(read_flat_events(spark, data_dir))


def dwell_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean dwell time of feed views."""
    tables = TableReader(spark, data_dir)
    return traffic.dwell_daily(
        filter_facts_by_type(
            tables["fact_events"], tables["dim_event_types"], FEED.dwell
        ),
        FEED,
    )


def funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily impressions, clicks and completed views, with the conversion rates between them."""
    return traffic.funnel_daily(read_flat_events(spark, data_dir))


def referrer_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click-through rate of each traffic source."""
    return traffic.referrer_ctr(read_flat_events(spark, data_dir))


def metadata_attribute_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click-through rate per string attribute in the metadata, such as a module or experiment variant."""
    return traffic.metadata_attribute_ctr(read_flat_events(spark, data_dir))


def daily_kpi_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPIs as one wide table with no missing dates, for dashboards."""
    return traffic.daily_kpi_sheet(read_flat_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its time span, entry point and funnel counts."""
    return sessions.session_summary(read_flat_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the content items that were shown, clicked, started and completed, in that order within a session."""
    return sessions.ordered_funnel(read_flat_events(spark, data_dir))


def explain_kpi_changes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Detect daily anomalies in activity, click-through rate, dwell time and churn, and rank contributing segments."""
    tables = TableReader(spark, data_dir)
    events = tables["fact_user_events"].union(tables["incident_events"])
    # Mean dwell time is long-tailed and deviates by three or four standard deviations even on normal days.
    findings = anomalies.explain_kpi_changes(
        events, tables["dim_users"], tables["dim_contents"], as_of, threshold=5
    )
    return anomalies.rank_root_causes(findings)


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late loads restated each day's activity and click-through rate, to show when the metrics stabilize."""
    tables = TableReader(spark, data_dir)
    event_types = tables["dim_event_types"].selectExpr(
        "event_type_sk", "event_type_code AS event_type"
    )
    return restatements.kpi_restatements(
        tables["fact_events"].join(event_types, "event_type_sk", "left")
    )


def experiment_readout(
    spark: SparkSession, data_dir: str, attribute: str = "variant", control: str = "a"
) -> DataFrame:
    """Test whether each variant's click-through rate, engagement and dwell time differ significantly from control."""
    return experiments.experiment_readout(
        read_flat_events(spark, data_dir), attribute, control
    )
