"""Warehouse load steps, each run over all load batches in the input tables."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from dwellmark import schemas
from dwellmark.functions.times import time_literal, utc_now
from dwellmark.jobs import flat_load, migration, star_load
from dwellmark.operators import cleaning
from dwellmark.operators.dimensions import resolve_surrogate_keys, with_event_type
from dwellmark.plans.workspace import (
    read_flat_events,
    iter_loads,
    create_temp_star_warehouse,
    create_temp_warehouse,
    read_raw_extracts,
)
from dwellmark.runtime import materialize
from dwellmark.sources.csv_files import Extracts
from dwellmark.sources.tables import TableReader
from dwellmark.warehouse import Change, Warehouse, flat, star

log = logging.getLogger(__name__)

_EVENT_COLUMNS = [name for name in schemas.FACT_USER_EVENTS.names if name != "event_id"]
_EVENT_MONTH = "trunc(event_date, 'month') AS event_month"


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all user extracts and return the resulting user dimension."""
    warehouse = create_temp_warehouse(spark, data_dir, star.USERS)
    _write_each_load(
        warehouse,
        cleaning.clean_users(TableReader(spark, data_dir)["raw_users"]),
        star_load.upsert_users,
    )
    return warehouse.read(star.USERS)


def upsert_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all content extracts and return the resulting content dimension."""
    warehouse = create_temp_warehouse(spark, data_dir, star.CONTENTS)
    _write_each_load(
        warehouse,
        cleaning.clean_contents(TableReader(spark, data_dir)["raw_contents"]),
        star_load.upsert_contents,
    )
    return warehouse.read(star.CONTENTS)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's surrogate key after all loads and, for new users, the load timestamp when it was assigned."""
    existing_users = TableReader(spark, data_dir)["dim_users"].selectExpr(
        "user_id", "true AS was_stored"
    )
    return (
        upsert_users(spark, data_dir)
        .join(existing_users, "user_id", "left")
        .selectExpr(
            "user_id", "user_sk", "if(was_stored, NULL, created_at) AS first_load_ts"
        )
    )


def register_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the event types found in the extracts and return the full dimension, including the standard types."""
    warehouse = create_temp_star_warehouse(spark, data_dir, star.EVENT_TYPES)
    event_types = (
        cleaning.clean_events(TableReader(spark, data_dir)["raw_events"])
        .select("load_ts", "event_type")
        .distinct()
    )
    _write_each_load(warehouse, event_types, star_load.register_event_types)
    return warehouse.read(star.EVENT_TYPES).select(
        "event_type_code", "event_type_sk", "event_group", "description"
    )


def resolve_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up surrogate keys for the cleaned events, dropping events with no match in the stored dimensions."""
    tables = TableReader(spark, data_dir)
    events = cleaning.clean_events(tables["raw_events"])
    keyed_events = resolve_surrogate_keys(
        events, tables["dim_users"], tables["dim_contents"], tables["dim_event_types"]
    )
    business_keys = ("user_id", "content_id", "event_type")
    resolved_events = materialize(
        keyed_events.select(
            "load_ts",
            "event_id",
            "event_date",
            *business_keys,
            "user_sk",
            "content_sk",
            "event_type_sk"
        )
    )
    log.info("%d events are left after the key lookup", resolved_events.count())
    return resolved_events


def insert_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all loads without length constraints and return the newly inserted facts."""
    warehouse = create_temp_star_warehouse(
        spark, data_dir, *star.DIMENSIONS, star.FACTS
    )
    before = warehouse.snapshot()
    for load_ts, extracts in iter_loads(*read_raw_extracts(spark, data_dir)):
        star_load.load_extracts(
            warehouse, Extracts(*extracts), load_ts, star_load.LoadConstraints()
        )
    after = warehouse.snapshot()
    return with_event_type(
        after.added_since(before, star.FACTS), after.read(star.EVENT_TYPES)
    ).selectExpr("event_id", "event_sk", *_EVENT_COLUMNS, _EVENT_MONTH, "created_at")


def write_monthly_facts(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2026, 2, 15)
) -> DataFrame:
    """Write facts by month in two appends (loaded before ``split``, then the rest) and summarize each month."""
    facts = TableReader(spark, data_dir)["fact_events"]
    warehouse = create_temp_warehouse(spark, data_dir)
    is_before_split = col("created_at") < time_literal(split)
    for batch in (facts.filter(is_before_split), facts.filter(~is_before_split)):
        with warehouse.change() as txn:
            txn.append(star.FACTS, batch)
    return (
        warehouse.read(star.FACTS)
        .groupBy(expr(_EVENT_MONTH))
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.sum("dwell_seconds").alias("total_dwell_seconds"),
        )
    )


def migrate_flat_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the flat event log to the star schema and return the facts with their source event IDs."""
    warehouse = create_temp_star_warehouse(spark, data_dir, *star.DIMENSIONS)
    migration.migrate_flat_events(
        warehouse, read_flat_events(spark, data_dir), utc_now()
    )
    return (
        warehouse.read(star.FACTS)
        .join(warehouse.read(star.EVENT_TYPES), "event_type_sk")
        .selectExpr(
            "source_row AS source_event_id",
            "event_id",
            "event_ts",
            _EVENT_MONTH,
            "user_sk",
            "content_sk",
            "event_type_code AS event_type",
            "event_group",
            "dwell_seconds",
            "device_type",
            "referrer",
            "metadata",
        )
    )


def append_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CSV files that pass validation to the flat event log and return the new events."""
    warehouse = create_temp_warehouse(
        spark, data_dir, flat.USERS, flat.CONTENTS, flat.EVENTS
    )
    with warehouse.change() as txn:
        flat_load.append_event_files(
            txn, TableReader(spark, data_dir)["event_csv_lines"], utc_now()
        )
    return txn.added_since(txn.base, flat.EVENTS).selectExpr(
        "bigint(source) AS file_id",
        "source_row AS line_no",
        "event_id",
        *_EVENT_COLUMNS
    )


def _write_each_load(
    warehouse: Warehouse,
    cleaned_df: DataFrame,
    write_fn: Callable[[Change, DataFrame, datetime], int],
) -> None:
    for load_ts, (batch,) in iter_loads(materialize(cleaned_df)):
        with warehouse.change() as txn:
            write_fn(txn, batch, load_ts)
