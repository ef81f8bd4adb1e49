"""Strict CSV parsing for the flat warehouse. Records are never repaired, and one invalid record rejects its file."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    transform,
    when,
)
from pyspark.sql.types import StructType

from dwellmark.functions.csv_text import is_fully_parsed, split_fields, unquote
from dwellmark.functions.json_text import EMPTY_OBJECT, is_json
from dwellmark.functions.parsing import parse_as, unless_missing
from dwellmark.operators.cleaning import add_missing_columns
from dwellmark.operators.constraints import nullify_missing_values
from dwellmark.operators.dimensions import flag_known_keys
from dwellmark.operators.quality import Check, enforce
from dwellmark.runtime import ScratchDir, materialize, spread
from dwellmark.schemas import EVENT_FIELDS, STRING

REQUIRED_FIELDS = ("event_ts", "user_id", "session_id", "event_type")
FAULT_TYPES = ("malformed", "incomplete", "mistyped", "orphan")

_NON_STRING_FIELDS = [field for field in EVENT_FIELDS if field.dataType != STRING]


def cast_strict(
    raw_df: DataFrame, schema: StructType, table: str, scratch: ScratchDir | None = None
) -> DataFrame:
    """Cast a raw extract to ``schema``, raising ``ConstraintViolation`` rather than dropping or defaulting a value.

    The data is parsed once and materialized in ``scratch``, which must outlive any use of the result.
    """
    scratch = scratch or ScratchDir(raw_df.sparkSession)
    string_df = nullify_missing_values(
        add_missing_columns(raw_df, schema.names).select(schema.names)
    )
    casts = {
        field.name: parse_as(col(field.name), field.dataType)
        for field in schema
        if field.dataType != STRING
    }
    presence_flags = {f"{name}_given": isnotnull(name) for name in casts}
    typed_df = scratch.hold(string_df.withColumns(presence_flags).withColumns(casts))
    rules = [
        Check(name, "type", lambda value, n=name: col(f"{n}_given") & value.isNull())
        for name in casts
    ]
    enforce(typed_df, rules, table)
    return typed_df.drop(*presence_flags)


def read_records(lines: DataFrame) -> DataFrame:
    """Parse CSV lines (file_id, line_no, line_text) into the nine event fields, as strings.

    The first line of each file is its header; empty lines are skipped. Absent fields and missing values become null.
    A line with invalid quoting or more fields than its header is flagged ``malformed``, and all its fields are null.
    ``has_metadata`` indicates whether the file has a metadata column.
    """
    headers = lines.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"),
        min_by("line_text", "line_no").alias("line_text"),
    )
    return bind_fields(split_lines(spread(lines)), split_lines(headers))


def split_lines(lines: DataFrame) -> DataFrame:
    """Replace line_text with a ``fields`` array (still quoted) and add is_empty and is_whole (fully parsed) flags.

    This is the expensive step of ``read_records``. It does not need the header, so it can run during the file scan.
    """
    line = col("line_text")
    split_df = lines.withColumn("fields", split_fields(line))
    return split_df.withColumns(
        {"is_empty": line == "", "is_whole": is_fully_parsed(col("fields"), line)}
    ).drop("line_text")


def bind_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Map fields to columns by header, returning ``read_records`` rows. Both inputs come from ``split_lines``."""
    data_lines = (
        lines.filter("NOT is_empty")
        .join(materialize(_get_column_indexes(headers)), "file_id")
        .filter("line_no > header_line")
        .withColumn("malformed", expr("NOT is_whole OR size(fields) > width"))
    )
    quoted_df = data_lines.withColumns(
        {
            name: expr(f"if(malformed, NULL, get(fields, {name}_index))")
            for name in EVENT_FIELDS.names
        }
    )
    return quoted_df.withColumns(
        {name: unquote(col(name)) for name in EVENT_FIELDS.names}
    ).select(
        "file_id",
        "line_no",
        *(unless_missing(col(name)).alias(name) for name in EVENT_FIELDS.names),
        "malformed",
        expr("metadata_index >= 0 AS has_metadata"),
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Cast the output of ``read_records`` to flat events. Unparseable values become null.

    Dwell defaults to 0, and metadata defaults to ``{}`` if the file has no metadata column.
    """
    return _apply_defaults(_parse_fields(records))


def check_records(
    records: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Cast records as in ``cast_records`` and add ``fault``: the first matching ``FAULT_TYPES`` entry, or null."""
    presence_flags = {
        f"{field.name}_given": isnotnull(field.name) for field in _NON_STRING_FIELDS
    }
    typed_df = _parse_fields(
        records.withColumns(
            {"incomplete": reduce(or_, map(isnull, REQUIRED_FIELDS)), **presence_flags}
        )
    )
    cast_failures = [
        expr(f"{field.name}_given AND {field.name} IS NULL")
        for field in _NON_STRING_FIELDS
    ]
    is_invalid_json = isnotnull("metadata") & ~is_json(col("metadata"))
    fault = (
        when(col("malformed"), "malformed")
        .when(col("incomplete"), "incomplete")
        .when(reduce(or_, cast_failures) | is_invalid_json, "mistyped")
        .when(
            expr("NOT known_user OR (content_id IS NOT NULL AND NOT known_content)"),
            "orphan",
        )
    )
    checked_df = _apply_defaults(
        flag_known_keys(typed_df, users, contents).withColumn("fault", fault)
    )
    return checked_df.select(
        "file_id", "line_no", "event_date", *EVENT_FIELDS.names, "fault"
    )


def summarise_file_checks(checked_df: DataFrame) -> DataFrame:
    """Aggregate ``check_records`` output per file: record count, line count per fault type and an accepted flag."""
    return checked_df.groupBy("file_id").agg(
        count("line_no").alias("records"),
        *(
            count_if(col("fault") == fault).alias(f"{fault}_lines")
            for fault in FAULT_TYPES
        ),
        (count("fault") == 0).alias("accepted"),
    )


def validate_files(
    lines: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Validate raw lines and return the ``summarise_file_checks`` report, including files with no records."""
    checked_df = check_records(read_records(lines), users, contents)
    return summarise_file_checks(
        checked_df.unionByName(
            lines.select("file_id").distinct(), allowMissingColumns=True
        )
    )


def _parse_fields(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            field.name: parse_as(col(field.name), field.dataType)
            for field in _NON_STRING_FIELDS
        }
    )


def _apply_defaults(typed_df: DataFrame) -> DataFrame:
    return typed_df.withColumns(
        {
            "event_date": col("event_ts").cast("date"),
            "dwell_seconds": coalesce("dwell_seconds", lit(0)),
            "metadata": when(col("has_metadata"), col("metadata")).otherwise(
                EMPTY_OBJECT
            ),
        }
    )


def _get_column_indexes(headers: DataFrame) -> DataFrame:
    """Return each file's header line number, column count and the index of each event field (-1 if absent)."""
    return headers.withColumn("names", transform("fields", unquote)).selectExpr(
        "file_id",
        "line_no AS header_line",
        "size(names) AS width",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_index"
            for name in EVENT_FIELDS.names
        ),
    )
