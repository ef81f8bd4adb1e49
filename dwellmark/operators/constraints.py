"""Warehouse constraints and data quality reports for raw extracts and stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by

from dwellmark import schemas
from dwellmark.functions.identifiers import canonical_id
from dwellmark.functions.parsing import parse_number, unless_missing
from dwellmark.functions.times import time_literal
from dwellmark.operators.cleaning import REQUIRED_EVENT_COLUMNS, cast_events
from dwellmark.operators.merging import prepare_for_skew_join
from dwellmark.operators.quality import (
    Check,
    ForeignKey,
    Unique,
    audit_tables,
    in_range,
    max_length,
    not_null,
    castable_to,
)
from dwellmark.runtime import materialize
from dwellmark.sources.csv_files import Extracts

USER_NOT_NULL_CHECKS = not_null("user_id", "signup_at")
CONTENT_NOT_NULL_CHECKS = not_null(
    "content_id", "content_title", "content_category", "content_type", "publish_at"
)
EVENT_NOT_NULL_CHECKS = not_null(*REQUIRED_EVENT_COLUMNS)

# Column length limits in the star schema, in characters.
USER_LENGTH_CHECKS = max_length(
    age_group=20, gender=10, region=100, acquisition_channel=50
)
CONTENT_LENGTH_CHECKS = max_length(content_category=100, content_type=30)
EVENT_TYPE_LENGTH_CHECKS = max_length(event_type=30)
FACT_LENGTH_CHECKS = max_length(session_id=100, device_type=30, referrer=100)

MAX_PLAUSIBLE_DWELL = 24 * 60 * 60


def nullify_missing_values(raw: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in all string columns."""
    return raw.withColumns(
        {
            name: unless_missing(col(name))
            for name, dtype in raw.dtypes
            if dtype == "string"
        }
    )


def check_extracts(
    extracts: Extracts, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Count the rows in the raw extracts that violate each constraint, given the stored dimensions.

    Primary keys must be unique within a load. Foreign keys may reference a stored row or a row from the same or an
    earlier load.
    """
    load_key = ("load_ts",)
    user_checks = [
        *USER_NOT_NULL_CHECKS,
        *castable_to(schemas.USERS),
        *USER_LENGTH_CHECKS,
        Unique("user_id", parse_number, load_key),
    ]
    content_checks = [
        *CONTENT_NOT_NULL_CHECKS,
        *castable_to(schemas.CONTENTS),
        *CONTENT_LENGTH_CHECKS,
        Unique("content_id", parse_number, load_key),
    ]
    event_checks = [
        *EVENT_NOT_NULL_CHECKS,
        *castable_to(schemas.EVENT_FIELDS),
        *EVENT_TYPE_LENGTH_CHECKS,
        *FACT_LENGTH_CHECKS,
        Unique("event_id", canonical_id, load_key),
        ForeignKey(
            "user_id",
            _get_first_load_times("user_id", users, extracts.users),
            parse_number,
            "load_ts",
        ),
        ForeignKey(
            "content_id",
            _get_first_load_times("content_id", contents, extracts.contents),
            parse_number,
            "load_ts",
        ),
    ]
    return audit_tables(
        {
            "raw_users": (nullify_missing_values(extracts.users), user_checks),
            "raw_contents": (nullify_missing_values(extracts.contents), content_checks),
            "raw_events": (nullify_missing_values(extracts.events), event_checks),
        }
    )


def audit_stored(
    users: DataFrame,
    contents: DataFrame,
    event_types: DataFrame,
    events: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Count the stored rows that violate each constraint.

    Parquet does not enforce constraints, so this validates tables written by other tools.
    """
    event_date_check = Check(
        "event_date",
        "date_of_event_ts",
        lambda event_date: event_date != col("event_ts").cast("date"),
    )
    event_checks = [
        *not_null("event_id", "event_ts", "event_date", "user_id", "session_id"),
        event_date_check,
        in_range("dwell_seconds", 0, MAX_PLAUSIBLE_DWELL),
        Unique("event_id"),
    ]
    flat_checks = [
        *not_null("event_type"),
        ForeignKey("user_id", users),
        ForeignKey("content_id", contents),
    ]
    star_checks = [
        *not_null("event_sk", "user_sk", "content_sk", "event_type_sk"),
        *FACT_LENGTH_CHECKS,
        in_range("scroll_depth", 0, 100),
        Unique("event_sk"),
        ForeignKey("user_sk", users),
        ForeignKey("content_sk", contents),
        ForeignKey("event_type_sk", event_types),
    ]
    user_checks = [
        *USER_NOT_NULL_CHECKS,
        *USER_LENGTH_CHECKS,
        Unique("user_id"),
        Unique("user_sk"),
    ]
    content_checks = [
        *CONTENT_NOT_NULL_CHECKS,
        *CONTENT_LENGTH_CHECKS,
        Unique("content_id"),
        Unique("content_sk"),
    ]
    return audit_tables(
        {
            "dim_users": (users, user_checks),
            "dim_contents": (contents, content_checks),
            "dim_event_types": (
                event_types,
                [Unique("event_type_code"), Unique("event_type_sk")],
            ),
            "fact_user_events": (events, [*event_checks, *flat_checks]),
            "fact_events": (facts, [*event_checks, *star_checks]),
        }
    )


def classify_load_outcomes(
    extracts: Extracts, users: DataFrame, contents: DataFrame, facts: DataFrame
) -> DataFrame:
    """Label each raw event as inserted, or with the reason the star schema load would reject it.

    The outcome is the first match among bad_time, bad_key, repeated_in_load, unknown_user, unknown_content,
    already_stored and inserted. Length limits are not checked.
    """
    parsed_events = materialize(
        cast_events(extracts.events).selectExpr(
            "line_no",
            "load_ts",
            "event_id",
            "user_id",
            "content_id",
            """CASE WHEN event_ts IS NULL THEN 'bad_time'
                    WHEN user_id IS NULL OR content_id IS NULL THEN 'bad_key' END AS fault""",
        )
    )
    deduped_events = (
        parsed_events.filter("fault IS NULL")
        .groupBy("load_ts", "event_id")
        .agg(
            F.min("line_no").alias("line_no"),
            min_by("user_id", "line_no").alias("user_id"),
            min_by("content_id", "line_no").alias("content_id"),
        )
    )
    for key, dimension, extract in (
        ("user_id", users, extracts.users),
        ("content_id", contents, extracts.contents),
    ):
        first_load_times = _get_first_load_times(
            key, dimension, extract
        ).withColumnRenamed("load_ts", "listed")
        deduped_events = (
            deduped_events.join(first_load_times, key, "left")
            .withColumn(f"{key}_known", expr("listed <= load_ts"))
            .drop("listed")
        )

    # After deduplication, each event_id has at most one row per load, so duplicates cannot skew the window.
    first_valid_load_ts = F.min(
        expr("if(user_id_known AND content_id_known, load_ts, NULL)")
    )
    outcomes = (
        deduped_events.join(
            facts.select("event_id", lit(True).alias("stored")), "event_id", "left"
        )
        .withColumn(
            "first_offer", first_valid_load_ts.over(Window.partitionBy("event_id"))
        )
        .selectExpr(
            "line_no",
            "load_ts",
            """CASE WHEN user_id_known IS NOT TRUE THEN 'unknown_user'
                    WHEN content_id_known IS NOT TRUE THEN 'unknown_content'
                    WHEN stored OR first_offer < load_ts THEN 'already_stored'
                    ELSE 'inserted' END AS verdict""",
        )
    )
    return parsed_events.join(outcomes, ["line_no", "load_ts"], "left").selectExpr(
        "line_no",
        "load_ts",
        "event_id",
        "coalesce(fault, verdict, 'repeated_in_load') AS outcome",
    )


def _get_first_load_times(
    key: str, dimension: DataFrame, extract: DataFrame
) -> DataFrame:
    """Return the earliest load_ts for each key. Keys already stored in the dimension get ``datetime.min``."""
    existing_keys = dimension.select(key, time_literal(datetime.min).alias("load_ts"))
    incoming_keys = extract.select(parse_number(col(key)).alias(key), "load_ts")
    return prepare_for_skew_join(
        existing_keys.unionByName(incoming_keys)
        .groupBy(key)
        .agg(F.min("load_ts").alias("load_ts")),
        key,
    )
