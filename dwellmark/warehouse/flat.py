"""Table definitions for the flat warehouse, whose event log references users, contents and types by natural key."""

from dwellmark import schemas
from dwellmark.operators.marts import ADDITIVE_METRICS
from dwellmark.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from dwellmark.warehouse.table import Grain, Table, newest_per

USERS = Table(
    "dim_users", schema(schemas.USERS, created_at=TIMESTAMP_NTZ), key=("user_id",)
)
CONTENTS = Table(
    "dim_contents",
    schema(schemas.CONTENTS, created_at=TIMESTAMP_NTZ),
    key=("content_id",),
)
# source and source_row record an event's lineage: a file and line number, or a stream and request id.
EVENTS = Table(
    "fact_user_events",
    schema(schemas.FACT_USER_EVENTS, source=STRING, source_row=LONG),
    key=("event_id",),
    serial="event_id",
    time="event_date",
    grain=Grain.MONTH,
)
MART = Table(
    "mart_content_daily",
    schema(
        stat_date=DATE,
        content_id=LONG,
        impressions=LONG,
        clicks=LONG,
        unique_viewers=LONG,
        likes=LONG,
        comments=LONG,
        shares=LONG,
        avg_dwell_seconds=DOUBLE,
        ctr=DOUBLE,
        engagement_rate=DOUBLE,
        created_at=TIMESTAMP_NTZ,
    ),
    key=("stat_date", "content_id"),
    time="stat_date",
    grain=Grain.DAY,
    qualify=newest_per("stat_date", "content_id"),
)
SLIM_MART = Table(
    "mart_content_daily_slim",
    schema(
        stat_date=DATE,
        content_id=LONG,
        impressions=LONG,
        clicks=LONG,
        unique_viewers=LONG,
        avg_dwell_seconds=DOUBLE,
        ctr=DOUBLE,
        engagement_rate=DOUBLE,
    ),
    key=("stat_date", "content_id"),
    time="stat_date",
    grain=Grain.DAY,
)
# Intermediate aggregates for the mart, which can be updated incrementally as new events arrive.
MART_COUNTS = Table(
    "content_daily_counts",
    schema(
        stat_date=DATE,
        content_id=LONG,
        **dict.fromkeys((*ADDITIVE_METRICS, "unique_viewers"), LONG)
    ),
    key=MART.key,
    time="stat_date",
    grain=Grain.DAY,
    qualify=MART.qualify,
)
VIEWERS = Table(
    "content_daily_viewers",
    schema(stat_date=DATE, content_id=LONG, user_id=LONG),
    key=(*MART.key, "user_id"),
    time="stat_date",
    grain=Grain.MONTH,
)
USER_DAYS = Table(
    "active_user_days",
    schema(event_date=DATE, user_id=LONG),
    key=("event_date", "user_id"),
    time="event_date",
    grain=Grain.MONTH,
)
DAU = Table(
    "daily_active_users", schema(event_date=DATE, dau=LONG), key=("event_date",)
)
REJECTED_FILES = Table(
    "refused_event_files",
    schema(
        load_ts=TIMESTAMP_NTZ,
        file_id=STRING,
        records=LONG,
        malformed_lines=LONG,
        incomplete_lines=LONG,
        mistyped_lines=LONG,
        orphan_lines=LONG,
    ),
)
REJECTED_REQUESTS = Table(
    "rejected_requests",
    schema(schemas.INPUT_TABLES["live_requests"], reason=STRING),
)

TABLES = (
    USERS,
    CONTENTS,
    EVENTS,
    MART,
    SLIM_MART,
    USER_DAYS,
    DAU,
    REJECTED_FILES,
    REJECTED_REQUESTS,
)
