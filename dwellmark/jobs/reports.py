"""Warehouse KPI reports, available individually or as three suites.

A suite reads a single warehouse snapshot, caches the aggregates shared by several reports, and publishes each
report as a table in the output directory. All reports in a suite are committed atomically.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from dwellmark.functions.times import MONTH, DAYS_PER_WEEK, lookback_start, utc_now
from dwellmark.operators import audience, content, traffic
from dwellmark.operators.dimensions import filter_facts_by_type, with_event_type
from dwellmark.operators.merging import union_all
from dwellmark.runtime import cached, map_concurrently
from dwellmark.vocabulary import FEED
from dwellmark.warehouse import Table, Warehouse, flat, star

# Key column of each report.
REPORT_KEYS = {
    "category_engagement": "content_category",
    "category_feed_top10": "content_id",
    "category_slim_top5": "content_id",
    "category_top5": "content_id",
    "churn_7d": "base_date",
    "cohort_d1_retention": "cohort_week",
    "content_ranking": "content_id",
    "ctr_daily": "event_date",
    "ctr_daily_feed": "event_date",
    "dau": "event_date",
    "dau_latest": "event_date",
    "dwell_by_content_type": "content_type",
    "dwell_daily": "event_date",
    "dwell_daily_feed": "event_date",
    "funnel_daily": "event_date",
    "new_vs_returning": "event_date",
    "referrer_ctr": "referrer",
    "revisit_7d": "base_date",
    "top_content_by_viewers": "content_id",
    "user_activity_deciles": "user_id",
}


class WarehouseView:
    """KPI inputs from one snapshot of a flat or star warehouse. Ranking windows end on ``as_of``."""

    def __init__(self, warehouse: Warehouse, as_of: date | None = None):
        self.as_of = as_of or utc_now().date()
        self._tables = warehouse.snapshot()
        self.is_star = star.FACTS.name in self._tables.table_names()
        if not self.is_star and flat.EVENTS.name not in self._tables.table_names():
            raise FileNotFoundError(
                f"{warehouse.path} is no warehouse with an event log"
            )
        layout, self._log = (star, star.FACTS) if self.is_star else (flat, flat.EVENTS)
        self.log, self.users, self.contents = map(
            self._tables.read, (self._log, layout.USERS, layout.CONTENTS)
        )

    def events(self, lookback_days: int | None = None) -> DataFrame:
        """Return events with their event_type, optionally only from the start of the lookback window onward."""
        df = (
            self._tables.read(
                self._log, since=lookback_start(self.as_of, lookback_days)
            )
            if lookback_days
            else self.log
        )
        return (
            with_event_type(df, self._tables.read(star.EVENT_TYPES))
            if self.is_star
            else df
        )

    def feed_views(self) -> DataFrame:
        """Return the star facts whose event type records dwell time."""
        return filter_facts_by_type(
            self.log, self._tables.read(star.EVENT_TYPES), FEED.dwell
        )


Kpis = dict[str, Callable[[WarehouseView], DataFrame]]

_AUDIENCE_KPIS: Kpis = {
    "dau": lambda view: audience.dau(view.log),
    "dau_latest": lambda view: audience.dau_latest(view.log, expected_end=view.as_of),
    "new_vs_returning": lambda view: audience.new_vs_returning(view.log),
    "cohort_d1_retention": lambda view: audience.cohort_d1_retention(
        view.log, view.users
    ),
    "revisit_7d": lambda view: audience.revisit_rate(view.log),
    "churn_7d": lambda view: audience.churn_rate(view.log),
    "user_activity_deciles": lambda view: audience.activity_deciles(
        view.log, view.users
    ),
}
FLAT_KPIS: Kpis = _AUDIENCE_KPIS | {
    "ctr_daily": lambda view: traffic.ctr_daily(view.log),
    "dwell_daily": lambda view: traffic.dwell_daily(view.log),
    "funnel_daily": lambda view: traffic.funnel_daily(view.log),
    "referrer_ctr": lambda view: traffic.referrer_ctr(view.log),
    "category_engagement": lambda view: content.category_engagement(
        view.log, view.contents
    ),
    "dwell_by_content_type": lambda view: content.dwell_by_content_type(
        view.log, view.contents
    ),
    "top_content_by_viewers": lambda view: content.top_by_viewers(
        view.events(DAYS_PER_WEEK), view.contents, view.as_of
    ),
    "content_ranking": lambda view: content.top_by_score(
        view.events(DAYS_PER_WEEK), view.contents, view.as_of
    ),
    "category_top5": lambda view: content.category_chart(
        view.events(MONTH), view.contents, view.as_of
    ),
    "category_slim_top5": lambda view: content.slim_category_chart(
        view.events(MONTH), view.contents, view.as_of
    ),
}
STAR_KPIS: Kpis = _AUDIENCE_KPIS | {
    "ctr_daily_feed": lambda view: traffic.ctr_daily(view.events(), FEED),
    "dwell_daily_feed": lambda view: traffic.dwell_daily(view.feed_views(), FEED),
    "category_feed_top10": lambda view: content.feed_category_chart(
        view.events(MONTH), view.contents, view.as_of
    ),
}


class UnknownKpi(LookupError):
    """Raised when the requested KPI is not defined for the warehouse's layout."""


def kpi(warehouse: Warehouse, name: str, as_of: date | None = None) -> DataFrame:
    """Compute one KPI from stored tables, keeping its sort order. Ranking windows end on ``as_of`` (default: today)."""
    return _build_kpis(WarehouseView(warehouse, as_of), name)[name]


def core_kpis(warehouse: Warehouse, as_of: date, output: str) -> dict[str, DataFrame]:
    """Publish the ten core reports of a flat warehouse and return the published tables."""
    view = WarehouseView(warehouse, as_of)
    reports = _build_kpis(
        view,
        "dau",
        "ctr_daily",
        "top_content_by_viewers",
        "category_engagement",
        "dwell_by_content_type",
    )
    reports |= _build_kpis(
        view,
        "funnel_daily",
        "new_vs_returning",
        "referrer_ctr",
        "cohort_d1_retention",
        "content_ranking",
    )
    with cached(audience.user_days(view.log), traffic.daily_traffic(view.log)):
        return publish_reports(Warehouse(warehouse.spark, output), reports)


def application_metrics(
    warehouse: Warehouse, as_of: date, output: str
) -> dict[str, DataFrame]:
    """Publish the six application metrics of a flat warehouse and return the published tables."""
    view = WarehouseView(warehouse, as_of)
    reports = _build_kpis(
        view,
        "dau",
        "ctr_daily",
        "dwell_daily",
        "revisit_7d",
        "category_top5",
        "category_slim_top5",
    )
    content_totals = content.recent_totals(view.events(MONTH), as_of)
    with cached(audience.daily_users(view.log), content_totals):
        return publish_reports(Warehouse(warehouse.spark, output), reports)


def advanced_analytics(
    warehouse: Warehouse, as_of: date, output: str
) -> dict[str, DataFrame]:
    """Publish the seven feed reports of a star warehouse and return the published tables."""
    view = WarehouseView(warehouse, as_of)
    with cached(audience.user_days(view.log)):
        reports = _build_kpis(
            view,
            "dau",
            "ctr_daily_feed",
            "dwell_daily_feed",
            "revisit_7d",
            "category_feed_top10",
        )
        reports |= _build_kpis(view, "user_activity_deciles", "churn_7d")
        return publish_reports(Warehouse(warehouse.spark, output), reports)


def publish_reports(
    output: Warehouse, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each report to the table of the same name, overwriting it, and return the published tables."""
    tables = [Table(name, report.schema) for name, report in reports.items()]
    with output.change() as change:
        map_concurrently(
            output.spark,
            lambda table: change.rewrite(table, reports[table.name]),
            tables,
        )
    return {name: change.read(name) for name in reports}


def to_long_format(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all reports into one DataFrame for dashboards, with a row per report, row_key and numeric metric."""
    return union_all(_unpivot_report(name, report) for name, report in reports.items())


def _build_kpis(view: WarehouseView, *names: str) -> dict[str, DataFrame]:
    available_kpis = STAR_KPIS if view.is_star else FLAT_KPIS
    if unknown_names := [name for name in names if name not in available_kpis]:
        raise UnknownKpi(
            f"This warehouse has no {unknown_names[0]}. It has: {', '.join(available_kpis)}"
        )
    return {name: available_kpis[name](view) for name in names}


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    key_col = REPORT_KEYS[name]
    metric_cols = [
        field.name
        for field in report.drop(key_col).schema
        if isinstance(field.dataType, NumericType)
    ]
    wide_df = report.selectExpr(
        f"'{name}' AS report",
        f"string({key_col}) AS row_key",
        *(f"double({metric}) AS {metric}" for metric in metric_cols),
    )
    return wide_df.unpivot(["report", "row_key"], metric_cols, "metric", "value")
