"""Daily sketch tables for counting distinct users over any date range without rescanning events."""

from collections.abc import Collection
from datetime import date

from dwellmark.operators.sketches import daily_user_sketches, daily_viewer_sketches
from dwellmark.schemas import BINARY, DATE, LONG, schema
from dwellmark.warehouse import Grain, Table, Warehouse, flat

USER_SKETCHES = Table(
    "daily_user_sketches", schema(event_date=DATE, sketch=BINARY), key=("event_date",)
)
VIEWER_SKETCHES = Table(
    "daily_viewer_sketches",
    schema(event_date=DATE, content_id=LONG, viewer_events=LONG, sketch=BINARY),
    key=("event_date", "content_id"),
    time="event_date",
    grain=Grain.DAY,
)


def store_user_sketches(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Upsert the active-user sketches for the given days (default: all) of the flat event log."""
    with warehouse.change() as change:
        change.upsert(
            USER_SKETCHES, daily_user_sketches(change.read(flat.EVENTS, days))
        )


def store_viewer_sketches(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Overwrite the per-content viewer sketches for the given days (default: all) of the flat event log."""
    with warehouse.change() as change:
        change.rewrite(
            VIEWER_SKETCHES, daily_viewer_sketches(change.read(flat.EVENTS, days)), days
        )
