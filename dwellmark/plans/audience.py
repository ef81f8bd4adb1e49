"""Active user, retention and churn queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dwellmark.operators import audience
from dwellmark.plans.workspace import AS_OF, read_flat_events
from dwellmark.sources.tables import TableReader


def dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users."""
    return audience.dau(read_flat_events(spark, data_dir))


def dau_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users for the 30 most recent days that have events."""
    return audience.dau_latest(read_flat_events(spark, data_dir), expected_end=AS_OF)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily active users into new and returning users."""
    return audience.new_vs_returning(read_flat_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for every day."""
    return audience.rolling_active_users(read_flat_events(spark, data_dir))


def revisit_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's users who return within seven days."""
    return audience.revisit_rate(read_flat_events(spark, data_dir))


def churn_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's feed users who are inactive for the next seven days, and its rolling average."""
    return audience.churn_rate(TableReader(spark, data_dir)["fact_events"])


def cohort_d1_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1 retention for each weekly signup cohort."""
    tables = TableReader(spark, data_dir)
    return audience.cohort_d1_retention(tables["fact_user_events"], tables["dim_users"])


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full retention curve for each weekly signup cohort."""
    tables = TableReader(spark, data_dir)
    return audience.cohort_retention_curve(
        tables["fact_user_events"], tables["dim_users"]
    )


def user_activity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feed users to equal-sized activity deciles, from most to least active."""
    tables = TableReader(spark, data_dir)
    return audience.activity_deciles(tables["fact_events"], tables["dim_users"])


def churn_by_activity_decile(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute churn by activity decile and acquisition channel."""
    tables = TableReader(spark, data_dir)
    return audience.churn_by_activity_decile(
        tables["fact_events"], tables["dim_users"], as_of
    )


def audience_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach, CTR and dwell time for every combination of user attributes, including all subtotals."""
    tables = TableReader(spark, data_dir)
    return audience.kpi_cube(tables["fact_user_events"], tables["dim_users"])
