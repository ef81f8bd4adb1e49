"""Queries that build the content marts from the stored facts and return them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.times import utc_now
from dwellmark.jobs import erasure, marts
from dwellmark.operators.marts import category_weekly
from dwellmark.plans.workspace import read_events_and_contents, create_temp_warehouse
from dwellmark.runtime import run_concurrently
from dwellmark.sources.tables import TableReader
from dwellmark.warehouse import Warehouse, flat, star


def build_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily content mart from the flat event log."""
    warehouse = create_temp_warehouse(spark, data_dir, flat.EVENTS)
    marts.build_flat_mart(warehouse, utc_now())
    return warehouse.read(flat.MART).drop("created_at")


def build_slim_mart(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2026, 3, 25, 12)
) -> DataFrame:
    """Build the slim mart in two runs: first over the events before ``first_run``, then over all events."""
    warehouse = create_temp_warehouse(spark, data_dir, flat.EVENTS)
    marts.build_flat_mart(warehouse, first_run, flat.SLIM_MART, events_before=first_run)
    marts.build_flat_mart(warehouse, utc_now(), flat.SLIM_MART)
    return warehouse.read(flat.SLIM_MART)


def build_star_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily content mart from the star schema facts, covering both event taxonomies."""
    warehouse = create_temp_warehouse(spark, data_dir, star.FACTS, star.EVENT_TYPES)
    marts.refresh_star_mart(warehouse, utc_now())
    return warehouse.read(star.MART).drop("created_at", "updated_at")


def refresh_star_mart(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 3, 25),
    second_run: datetime = datetime(2026, 4, 2),
) -> DataFrame:
    """Build the star mart at ``first_run``, then incrementally refresh the days with new facts at ``second_run``."""
    warehouse = create_temp_warehouse(spark, data_dir, star.FACTS, star.EVENT_TYPES)
    marts.refresh_star_mart(warehouse, first_run, loaded_before=first_run)
    marts.refresh_star_mart(warehouse, second_run, loaded_since=first_run)
    return warehouse.read(star.MART)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase all closed accounts and their events, then return the daily marts of both warehouses."""
    closed_accounts = TableReader(spark, data_dir)["dim_users"].filter("NOT is_active")

    def run_erasure(source: Warehouse) -> Warehouse:
        target = create_temp_warehouse(spark, data_dir)
        erasure.erase_users(source, closed_accounts, target, utc_now())
        return target

    def to_common_schema(
        mart: DataFrame, warehouse_name: str, content_key_col: str, users_col: str
    ) -> DataFrame:
        return mart.selectExpr(
            *(
                f"'{warehouse_name}' AS warehouse",
                "stat_date",
                f"{content_key_col} AS content_key",
                "impressions",
                "clicks",
            ),
            *(
                f"{users_col} AS users",
                "likes",
                "comments",
                "shares",
                "avg_dwell_seconds",
                "ctr",
                "engagement_rate",
            ),
        )

    def build_erased_flat_mart() -> DataFrame:
        source = create_temp_warehouse(
            spark, data_dir, flat.USERS, flat.CONTENTS, flat.EVENTS
        )
        marts.build_flat_mart(source, utc_now())
        return to_common_schema(
            run_erasure(source).read(flat.MART), "flat", "content_id", "unique_viewers"
        )

    def build_erased_star_mart() -> DataFrame:
        source = create_temp_warehouse(spark, data_dir, *star.DIMENSIONS, star.FACTS)
        marts.refresh_star_mart(source, utc_now())
        return to_common_schema(
            run_erasure(source).read(star.MART), "star", "content_sk", "unique_users"
        )

    flat_mart, star_mart = run_concurrently(
        spark, build_erased_flat_mart, build_erased_star_mart
    )
    return flat_mart.union(star_mart)


def category_weekly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mart's metrics per week and category, with exact distinct viewers and pooled rates."""
    return category_weekly(*read_events_and_contents(spark, data_dir))
