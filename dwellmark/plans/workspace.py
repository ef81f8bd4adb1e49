"""Shared query helpers: the default report date, input readers, temporary warehouses and iteration over raw loads."""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dwellmark.functions.times import time_literal, utc_now
from dwellmark.jobs.star_load import create_star_schema
from dwellmark.operators.dimensions import with_event_type
from dwellmark.operators.merging import union_all
from dwellmark.runtime import ScratchDir
from dwellmark.sources.csv_files import Extracts
from dwellmark.sources.tables import TableReader
from dwellmark.warehouse import Table, Warehouse

# Default report date: the last complete day in the input tables.
AS_OF = date(2026, 3, 31)


def read_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat event log."""
    return TableReader(spark, data_dir)["fact_user_events"]


def read_events_and_contents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the flat event log and the content dimension."""
    return (
        read_flat_events(spark, data_dir),
        TableReader(spark, data_dir)["dim_contents"],
    )


def read_star_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the star schema's fact table and add event_type."""
    tables = TableReader(spark, data_dir)
    return with_event_type(tables["fact_events"], tables["dim_event_types"])


def read_raw_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    """Read the raw extracts of all loads."""
    tables = TableReader(spark, data_dir)
    return Extracts(tables["raw_users"], tables["raw_contents"], tables["raw_events"])


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a temporary warehouse, initializing ``seed_tables`` from the input tables of the same names."""
    warehouse = Warehouse(spark, ScratchDir(spark).new_path())
    with warehouse.change() as change:
        for table in seed_tables:
            change.adopt(table, TableReader(spark, data_dir).path(table.name))
    return warehouse


def create_temp_star_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    """Like ``create_temp_warehouse``, but also create all star schema tables and the standard event types."""
    warehouse = create_temp_warehouse(spark, data_dir, *seed_tables)
    create_star_schema(warehouse, utc_now())
    return warehouse


def iter_loads(*extracts: DataFrame) -> Iterator[tuple[datetime, list[DataFrame]]]:
    """Yield each distinct load_ts, oldest first, with every extract filtered to that load."""
    # Only one value per load is collected. Casting to string avoids time zone conversion.
    load_times = (
        union_all(extract.select("load_ts") for extract in extracts)
        .distinct()
        .selectExpr("string(load_ts)")
    )
    for load_ts in sorted(
        datetime.fromisoformat(text) for (text,) in load_times.collect()
    ):
        yield load_ts, [
            extract.filter(col("load_ts") == time_literal(load_ts))
            for extract in extracts
        ]
