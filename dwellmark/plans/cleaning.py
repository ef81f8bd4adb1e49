"""Queries that read, clean and validate raw input."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.times import utc_now
from dwellmark.jobs.quarantine import SCREENED_SESSIONS, quarantine_crawlers
from dwellmark.operators import cleaning, constraints, event_files
from dwellmark.plans.workspace import (
    read_flat_events,
    create_temp_warehouse,
    read_raw_extracts,
)
from dwellmark.sources.tables import TableReader
from dwellmark.warehouse import flat


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the user extracts, fill in defaults and deduplicate by load and user."""
    return cleaning.clean_users(TableReader(spark, data_dir)["raw_users"])


def clean_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the content extracts, fill in defaults and deduplicate by load and content item."""
    return cleaning.clean_contents(TableReader(spark, data_dir)["raw_contents"])


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and repair the event extracts, keeping the first valid row per load and event ID."""
    return cleaning.clean_events(TableReader(spark, data_dir)["raw_events"])


def canonical_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw event ID to a canonical UUID, regardless of its input format."""
    return cleaning.canonical_event_ids(TableReader(spark, data_dir)["raw_events"])


def repair_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw event's metadata to valid JSON without discarding malformed text."""
    return cleaning.repair_metadata(TableReader(spark, data_dir)["raw_events"])


def drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by client retries from the flat event log."""
    return cleaning.drop_resent_events(read_flat_events(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the extracts that violate each warehouse constraint."""
    tables = TableReader(spark, data_dir)
    return constraints.check_extracts(
        read_raw_extracts(spark, data_dir), tables["dim_users"], tables["dim_contents"]
    )


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the stored dimension and fact tables that violate each warehouse constraint."""
    tables = TableReader(spark, data_dir)
    table_names = (
        "dim_users",
        "dim_contents",
        "dim_event_types",
        "fact_user_events",
        "fact_events",
    )
    return constraints.audit_stored(*(tables[name] for name in table_names))


def raw_event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the star schema load stores or drops each raw event, with the reason for each drop."""
    tables = TableReader(spark, data_dir)
    existing_tables = tables["dim_users"], tables["dim_contents"], tables["fact_events"]
    return constraints.classify_load_outcomes(
        read_raw_extracts(spark, data_dir), *existing_tables
    )


def read_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event CSV files with varying column order and quoting, mapping fields by header name."""
    return event_files.read_records(
        TableReader(spark, data_dir)["event_csv_lines"]
    ).drop("has_metadata")


def validate_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event CSV file's validation errors and whether the strict flat load accepts it."""
    tables = TableReader(spark, data_dir)
    return event_files.validate_files(
        tables["event_csv_lines"], tables["dim_users"], tables["dim_contents"]
    )


def quarantine_automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine crawler events and return every screened session with its peak burst of content items."""
    warehouse = create_temp_warehouse(spark, data_dir, flat.EVENTS)
    with warehouse.change() as txn:
        txn.append(flat.EVENTS, TableReader(spark, data_dir)["incident_events"])
    quarantine_crawlers(warehouse, utc_now())
    return warehouse.read(SCREENED_SESSIONS)
