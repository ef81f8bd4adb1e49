"""Validation of events posted as JSON. Invalid requests are rejected, never repaired."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    regexp_extract,
    rint,
    schema_of_variant,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from dwellmark.functions.json_text import (
    EMPTY_OBJECT,
    STRICT_JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    is_json,
)
from dwellmark.functions.parsing import parse_time
from dwellmark.operators.dimensions import flag_known_keys
from dwellmark.schemas import EVENT_FIELDS

DEFAULT_REFERRER = "home"

# The variant type preserves each field's JSON type and distinguishes an explicit null from a missing field.
_BODY_SCHEMA = ", ".join(
    [
        *(f"{name} variant" for name in EVENT_FIELDS.names),
        f"{CORRUPT_RECORD_COLUMN} string",
    ]
)
_OBJECT_START_PATTERN = r"^\s*\{"
_INTEGER_PATTERN = r"^ *([+-]?[0-9]+)(?:\.0+)? *\z"


def check_requests(
    requests: DataFrame,
    users: DataFrame,
    contents: DataFrame,
    default_referrer: str = DEFAULT_REFERRER,
) -> DataFrame:
    """Parse each request's ``body`` into flat event columns and add a rejection ``reason`` (null if valid).

    The reason is the first match among not_an_object, missing_field, wrong_type (which includes an explicit
    null), bad_time, bad_metadata, unknown_user and unknown_content. Fields outside the event schema are ignored.
    """
    defaults = {
        "dwell_seconds": 0,
        "device_type": "mobile",
        "referrer": default_referrer,
        "metadata": EMPTY_OBJECT,
    }
    body = col("body")
    raw_fields = {name: col(f"sent.{name}") for name in EVENT_FIELDS.names}
    parsed_fields = {
        field.name: when(
            raw_fields[field.name].isNull(), defaults.get(field.name)
        ).otherwise(_parse_json_field(raw_fields[field.name], field))
        for field in EVENT_FIELDS
    }
    schema_error = (
        when(~(is_json(body) & body.rlike(_OBJECT_START_PATTERN)), "not_an_object")
        .when(isnotnull(f"sent.{CORRUPT_RECORD_COLUMN}"), "wrong_type")
        .when(
            reduce(
                or_,
                (
                    raw_fields[name].isNull()
                    for name in raw_fields
                    if name not in defaults
                ),
            ),
            "missing_field",
        )
        .when(reduce(or_, map(isnull, parsed_fields)), "wrong_type")
    )
    value_error = when(isnull("event_ts"), "bad_time").when(
        ~is_json(col("metadata")), "bad_metadata"
    )
    foreign_key_error = when(~col("known_user"), "unknown_user").when(
        ~col("known_content"), "unknown_content"
    )
    events = (
        requests.withColumn("sent", from_json(body, _BODY_SCHEMA, STRICT_JSON_OPTIONS))
        .withColumns(parsed_fields)
        .withColumns({"reason": schema_error, "event_ts": parse_time(col("event_ts"))})
    )
    return flag_known_keys(events, users, contents).select(
        *requests.columns,
        *EVENT_FIELDS.names,
        col("event_ts").cast("date").alias("event_date"),
        coalesce("reason", value_error, foreign_key_error).alias("reason"),
    )


def _parse_json_field(value: Column, field: StructField) -> Column:
    """Parse a variant as an integer (12, 12.0, 1.2e1 or "12") or a string, per ``field``. Mismatches become null."""
    json_type = schema_of_variant(value)
    text = value.cast("string")
    if not isinstance(field.dataType, IntegralType):
        return when(json_type == "STRING", text)
    target_type = field.dataType.simpleString()
    # Only numbers in scientific notation are parsed as doubles.
    as_double = value.try_cast("double")
    return when(
        json_type == "DOUBLE",
        when(as_double == rint(as_double), as_double.try_cast(target_type)),
    ).otherwise(regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(target_type))
