"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


USERS = schema(
    user_id=LONG,
    signup_at=TIMESTAMP_NTZ,
    age_group=STRING,
    gender=STRING,
    region=STRING,
    acquisition_channel=STRING,
)
CONTENTS = schema(
    content_id=LONG,
    content_title=STRING,
    content_category=STRING,
    content_type=STRING,
    author_id=LONG,
    publish_at=TIMESTAMP_NTZ,
)
# The nine fields that a client sends for one event, in a CSV line or in a request body.
EVENT_FIELDS = schema(
    event_ts=TIMESTAMP_NTZ,
    user_id=LONG,
    session_id=STRING,
    content_id=LONG,
    event_type=STRING,
    dwell_seconds=INT,
    device_type=STRING,
    referrer=STRING,
    metadata=STRING,
)

DIM_USERS = schema(
    user_id=LONG,
    user_sk=LONG,
    signup_at=TIMESTAMP_NTZ,
    age_group=STRING,
    gender=STRING,
    region=STRING,
    acquisition_channel=STRING,
    is_active=BOOLEAN,
    created_at=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
)
DIM_CONTENTS = schema(
    content_id=LONG,
    content_sk=LONG,
    content_title=STRING,
    content_category=STRING,
    content_type=STRING,
    author_id=LONG,
    publish_at=TIMESTAMP_NTZ,
    is_published=BOOLEAN,
    created_at=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
)
DIM_EVENT_TYPES = schema(
    event_type_sk=LONG,
    event_type_code=STRING,
    event_group=STRING,
    description=STRING,
    created_at=TIMESTAMP_NTZ,
)
FACT_USER_EVENTS = schema(
    event_id=LONG,
    event_ts=TIMESTAMP_NTZ,
    event_date=DATE,
    user_id=LONG,
    session_id=STRING,
    content_id=LONG,
    event_type=STRING,
    dwell_seconds=INT,
    device_type=STRING,
    referrer=STRING,
    metadata=STRING,
)
FACT_EVENTS = schema(
    event_id=STRING,
    event_sk=LONG,
    event_ts=TIMESTAMP_NTZ,
    event_date=DATE,
    user_id=LONG,
    content_id=LONG,
    user_sk=LONG,
    content_sk=LONG,
    event_type_sk=LONG,
    session_id=STRING,
    dwell_seconds=INT,
    scroll_depth=DecimalType(5, 2),
    device_type=STRING,
    referrer=STRING,
    metadata=STRING,
    created_at=TIMESTAMP_NTZ,
)


def _extract_schema(*field_names: str) -> StructType:
    """Build a raw extract schema: line number, load timestamp and the unparsed CSV fields as strings."""
    return schema(
        line_no=LONG, load_ts=TIMESTAMP_NTZ, **dict.fromkeys(field_names, STRING)
    )


INPUT_TABLES = {
    "dim_users": DIM_USERS,
    "dim_contents": DIM_CONTENTS,
    "dim_event_types": DIM_EVENT_TYPES,
    "fact_user_events": FACT_USER_EVENTS,
    "incident_events": FACT_USER_EVENTS,
    "fact_events": FACT_EVENTS,
    "raw_users": _extract_schema(*USERS.names),
    "raw_contents": _extract_schema(*CONTENTS.names),
    "raw_events": _extract_schema("event_id", *EVENT_FIELDS.names),
    "event_csv_lines": schema(file_id=LONG, line_no=LONG, line_text=STRING),
    "live_requests": schema(request_id=LONG, received_at=TIMESTAMP_NTZ, body=STRING),
}
