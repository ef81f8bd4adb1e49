"""Permissive cleaning of raw extracts: repair invalid values where possible and drop the remaining invalid rows.

An extract has string columns plus ``load_ts``, which identifies the load, and ``line_no``, which orders the rows
within it. Each load is cleaned independently.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructField, StructType

from dwellmark import schemas
from dwellmark.functions.identifiers import canonical_id, id_kind
from dwellmark.functions.json_text import repair_kind, repaired_json
from dwellmark.functions.parsing import parse_as, unless_missing
from dwellmark.operators.ordering import first_per_group
from dwellmark.vocabulary import UNKNOWN, UNKNOWN_SESSION

# Default values for missing or unparseable fields.
DEFAULT_TIMESTAMP = "2025-01-01 00:00:00"
USER_DEFAULTS = {
    "signup_at": DEFAULT_TIMESTAMP,
    "age_group": UNKNOWN,
    "gender": "U",
    "region": UNKNOWN,
    "acquisition_channel": UNKNOWN,
}
CONTENT_DEFAULTS = {
    "content_title": "untitled",
    "content_category": UNKNOWN,
    "content_type": "article",
    "author_id": 0,
    "publish_at": DEFAULT_TIMESTAMP,
}
EVENT_DEFAULTS = {
    "session_id": UNKNOWN_SESSION,
    "event_type": "view",
    "dwell_seconds": 0,
    "device_type": "mobile",
    "referrer": UNKNOWN,
}

REQUIRED_EVENT_COLUMNS = (
    "event_id",
    "event_ts",
    "user_id",
    "content_id",
    "session_id",
    "event_type",
)


class MissingColumns(ValueError):
    """Raised when an extract is missing required columns."""


def require_columns(raw: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumns`` listing any of ``columns`` that are missing from the extract."""
    missing_columns = [name for name in columns if name not in raw.columns]
    if missing_columns:
        raise MissingColumns(
            f"The extract lacks the columns {', '.join(missing_columns)}"
        )


def add_missing_columns(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a null string column for each of ``columns`` that is missing from the extract."""
    return raw.withColumns(
        {name: lit(None).cast("string") for name in columns if name not in raw.columns}
    )


def clean_users(raw: DataFrame) -> DataFrame:
    """Cast users to their schema, fill defaults and keep the first row per load and numeric user_id."""
    return _clean_dimension(raw, "user_id", schemas.USERS, USER_DEFAULTS)


def clean_contents(raw: DataFrame) -> DataFrame:
    """Cast contents to their schema, fill defaults and keep the first row per load and numeric content_id."""
    return _clean_dimension(raw, "content_id", schemas.CONTENTS, CONTENT_DEFAULTS)


def cast_events(raw: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Cast and repair raw events. Only event_ts, event_date, user_id and content_id can be null in the result.

    Any ``required`` fields are cast first, and rows where one of them is null after casting are dropped.
    """
    require_columns(raw, REQUIRED_EVENT_COLUMNS)
    column_exprs = {
        field.name: _cast_with_default(field, EVENT_DEFAULTS)
        for field in schemas.EVENT_FIELDS
        if field.name != "metadata"
    }
    column_exprs["event_id"] = canonical_id(col("event_id"))
    column_exprs["dwell_seconds"] = greatest(column_exprs["dwell_seconds"], lit(0))
    column_exprs["metadata"] = repaired_json(col("metadata"))
    df = add_missing_columns(raw, column_exprs)
    if required:
        df = df.select("line_no", "load_ts", *column_exprs)
        df = _filter_required_not_null(
            df.withColumns({name: column_exprs.pop(name) for name in required}),
            required,
        )
    return (
        df.withColumns(column_exprs)
        .withColumn("event_date", col("event_ts").cast("date"))
        .select("line_no", "load_ts", *schemas.FACT_USER_EVENTS.names)
    )


def parse_valid_events(raw: DataFrame) -> DataFrame:
    """Apply ``cast_events``, dropping rows with a missing or unparseable event_ts, user_id or content_id."""
    return cast_events(raw, required=["event_ts", "user_id", "content_id"])


def clean_events(raw: DataFrame) -> DataFrame:
    """Keep the first valid row per load and event_id.

    Validation runs before deduplication, so an invalid row cannot displace a later valid duplicate.
    """
    return first_per_group(
        parse_valid_events(raw), ["event_id", "load_ts"], ["line_no"]
    ).drop("line_no")


def canonical_event_ids(raw: DataFrame) -> DataFrame:
    """Return each raw event's canonical ID and whether the original was a UUID, hashed or missing."""
    raw_id = col("event_id")
    return raw.select(
        "line_no",
        canonical_id(raw_id).alias("event_id"),
        id_kind(raw_id).alias("id_kind"),
    )


def repair_metadata(raw: DataFrame) -> DataFrame:
    """Return each raw event's metadata as valid JSON and whether it was kept, defaulted or wrapped."""
    metadata = col("metadata")
    return raw.select(
        "line_no",
        repaired_json(metadata).alias("metadata"),
        repair_kind(metadata).alias("repair"),
    )


def drop_resent_events(events: DataFrame) -> DataFrame:
    """Deduplicate flat events that differ only in event_id, keeping the lowest ID and counting the ``copies``."""
    payload_columns = [
        name for name in schemas.FACT_USER_EVENTS.names if name != "event_id"
    ]
    return (
        events.groupBy(payload_columns)
        .agg(F.min("event_id").alias("event_id"), count("*").alias("copies"))
        .select("event_id", *payload_columns, "copies")
    )


def _clean_dimension(
    raw: DataFrame, key: str, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    require_columns(raw, [key])
    column_exprs = [
        _cast_with_default(field, defaults).alias(field.name) for field in schema
    ]
    typed_df = add_missing_columns(raw, schema.names).select(
        "line_no", "load_ts", *column_exprs
    )
    return first_per_group(
        _filter_required_not_null(typed_df, [key]), [key, "load_ts"], ["line_no"]
    ).drop("line_no")


def _filter_required_not_null(
    typed_df: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Keep rows where all ``required`` columns are non-null after casting.

    Spark would push a plain filter below the casts and inline each column's full expression. Those fields would be
    parsed twice, in a generated method too large for the JVM to compile. Filtering a single-element array prevents
    predicate pushdown, and the steps before and after it are compiled separately.
    """
    valid_row_array = F.filter(
        array(struct("*")),
        lambda row: reduce(and_, (row[name].isNotNull() for name in required)),
    )
    return typed_df.select(inline(valid_row_array))


def _cast_with_default(field: StructField, defaults: Mapping[str, object]) -> Column:
    raw_value = col(field.name)
    parsed_value = (
        unless_missing(raw_value)
        if field.dataType == schemas.STRING
        else parse_as(raw_value, field.dataType)
    )
    if field.name not in defaults:
        return parsed_value
    return coalesce(
        parsed_value, lit(defaults[field.name]).cast(field.dataType.simpleString())
    )
