"""Nightly batch job: load the extracts, refresh the star mart and publish category KPIs.

Each of the three steps is atomic, so a failed run can be completed by rerunning it. The next nightly run also
brings the mart up to date.
"""

from datetime import datetime

from pyspark.sql.functions import bool_or, col

from dwellmark.functions.times import time_literal
from dwellmark.jobs.marts import refresh_star_mart_incremental
from dwellmark.jobs.star_load import StageCounts, load_star
from dwellmark.operators.marts import category_daily
from dwellmark.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from dwellmark.warehouse import Grain, Snapshot, Table, Warehouse, star

CATEGORY_REPORTS = Table(
    "category_daily_reports",
    schema(
        load_ts=TIMESTAMP_NTZ,
        stat_date=DATE,
        content_category=STRING,
        contents=LONG,
        impressions=LONG,
        clicks=LONG,
        engagements=LONG,
        ctr=DOUBLE,
        engagement_rate=DOUBLE,
    ),
    key=("load_ts", "stat_date", "content_category"),
    time="load_ts",
    grain=Grain.DAY,
)


def run_nightly(
    warehouse: Warehouse, raw_dir: str, load_ts: datetime, output_dir: str
) -> list[StageCounts]:
    """Run the batch for one raw directory and return the load's row counts, which flag any rejected write.

    The report is written to ``CATEGORY_REPORTS`` in ``output_dir``, even if a write was rejected. It covers the full
    history as of this load, and is immutable once a later load has published its own report.
    """
    counts = load_star(warehouse, raw_dir, load_ts)
    refresh_star_mart_incremental(warehouse, load_ts)
    _publish_report(
        warehouse.snapshot(), load_ts, Warehouse(warehouse.spark, output_dir)
    )
    return counts


def _publish_report(snapshot: Snapshot, load_ts: datetime, output: Warehouse) -> None:
    current_load_ts = time_literal(load_ts)
    load_ts_col = col("load_ts")
    load_date = load_ts.date()
    with output.change() as change:
        published = change.read(CATEGORY_REPORTS, since=load_date)
        if published.agg(
            bool_or(load_ts_col == current_load_ts)
            & bool_or(load_ts_col > current_load_ts)
        ).first()[0]:
            return
        report = category_daily(
            snapshot.read(star.MART), snapshot.read(star.CONTENTS)
        ).withColumn("load_ts", current_load_ts)
        same_day_reports = change.read(CATEGORY_REPORTS, [load_date]).filter(
            load_ts_col != current_load_ts
        )
        change.rewrite(
            CATEGORY_REPORTS, same_day_reports.unionByName(report), [load_date]
        )
