"""Table definitions for the star schema, whose fact table references three dimensions by surrogate key."""

from dwellmark import schemas
from dwellmark.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from dwellmark.warehouse.table import Grain, Table

USERS = Table("dim_users", schemas.DIM_USERS, key=("user_id",), serial="user_sk")
CONTENTS = Table(
    "dim_contents", schemas.DIM_CONTENTS, key=("content_id",), serial="content_sk"
)
EVENT_TYPES = Table(
    "dim_event_types",
    schemas.DIM_EVENT_TYPES,
    key=("event_type_code",),
    serial="event_type_sk",
)
# source and source_row record the lineage of streamed or migrated facts.
FACTS = Table(
    "fact_events",
    schema(schemas.FACT_EVENTS, source=STRING, source_row=LONG),
    key=("event_id",),
    serial="event_sk",
    time="event_date",
    grain=Grain.MONTH,
)
MART = Table(
    "mart_content_daily_star",
    schema(
        stat_date=DATE,
        content_sk=LONG,
        impressions=LONG,
        clicks=LONG,
        unique_users=LONG,
        view_completions=LONG,
        likes=LONG,
        comments=LONG,
        shares=LONG,
        bookmarks=LONG,
        avg_dwell_seconds=DOUBLE,
        ctr=DOUBLE,
        engagement_rate=DOUBLE,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
    ),
    key=("stat_date", "content_sk"),
    time="stat_date",
    grain=Grain.DAY,
)

DIMENSIONS = (USERS, CONTENTS, EVENT_TYPES)
TABLES = (*DIMENSIONS, FACTS, MART)
