"""Quarantine of crawler events, to keep them from inflating viewer counts and recommendations."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from dwellmark.jobs.marts import rebuild_flat_tables
from dwellmark.operators.automation import (
    BURST_CONTENTS,
    BURST_SPAN,
    detect_automated_sessions,
)
from dwellmark.operators.sessions import SESSION_KEY
from dwellmark.schemas import BOOLEAN, LONG, STRING, schema
from dwellmark.warehouse import Table, Warehouse, flat

SCREENED_SESSIONS = Table(
    "screened_sessions",
    schema(
        user_id=LONG,
        session_id=STRING,
        events=LONG,
        peak_contents=LONG,
        automated=BOOLEAN,
    ),
    key=tuple(SESSION_KEY),
)
QUARANTINED_EVENTS = replace(flat.EVENTS, name="quarantined_events")


@dataclass(frozen=True)
class QuarantineCounts:
    """Row counts of the event log and the quarantine table after a run."""

    kept: int
    quarantined: int


def quarantine_crawlers(
    warehouse: Warehouse,
    at: datetime,
    window_duration: timedelta = BURST_SPAN,
    min_contents: int = BURST_CONTENTS,
) -> QuarantineCounts:
    """Move all events of automated sessions, unchanged, from the flat log to ``QUARANTINED_EVENTS``.

    Session classifications are written to ``SCREENED_SESSIONS``, and the marts and DAU table are rebuilt in the same
    transaction. Stored sketches and streaming output tables are not updated.

    Each run re-evaluates quarantined events together with the log. As a result, late-arriving events are grouped with
    their session, relaxed thresholds restore sessions that are no longer flagged, and reruns are idempotent.
    """
    with warehouse.change() as change:
        events = change.read(flat.EVENTS).union(change.read(QUARANTINED_EVENTS))
        change.rewrite(
            SCREENED_SESSIONS,
            detect_automated_sessions(events, window_duration, min_contents),
        )
        crawler_sessions = change.hold(
            change.read(SCREENED_SESSIONS).filter("automated").select(SESSION_KEY)
        )
        log_write = change.rewrite(
            flat.EVENTS, events.join(crawler_sessions, SESSION_KEY, "left_anti")
        )
        quarantine_write = change.rewrite(
            QUARANTINED_EVENTS, events.join(crawler_sessions, SESSION_KEY, "left_semi")
        )
        rebuild_flat_tables(change, at)
    return QuarantineCounts(log_write.rows, quarantine_write.rows)
