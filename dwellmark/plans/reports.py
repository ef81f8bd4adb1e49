"""Queries that publish the report suites and return them in long format."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dwellmark.jobs import reports
from dwellmark.plans.workspace import AS_OF, create_temp_warehouse
from dwellmark.runtime import ScratchDir
from dwellmark.warehouse import flat, star


def core_kpi_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the ten core KPI reports from the flat warehouse."""
    warehouse = create_temp_warehouse(
        spark, data_dir, flat.EVENTS, flat.USERS, flat.CONTENTS
    )
    return reports.to_long_format(
        reports.core_kpis(warehouse, as_of, ScratchDir(spark).new_path())
    )


def application_metrics_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish activity, CTR, dwell time, revisits and both category rankings from the flat warehouse."""
    warehouse = create_temp_warehouse(spark, data_dir, flat.EVENTS, flat.CONTENTS)
    return reports.to_long_format(
        reports.application_metrics(warehouse, as_of, ScratchDir(spark).new_path())
    )


def advanced_analytics_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the seven feed reports from the star warehouse."""
    warehouse = create_temp_warehouse(spark, data_dir, *star.DIMENSIONS, star.FACTS)
    return reports.to_long_format(
        reports.advanced_analytics(warehouse, as_of, ScratchDir(spark).new_path())
    )
