"""Joins between events and dimension tables.

The user and content dimensions grow with the service, so no join here has a broadcast hint. Spark broadcasts a
dimension when it is small enough, and otherwise splits skewed partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, struct, when

from dwellmark.vocabulary import STANDARD_EVENT_TYPES

REGISTERED_TYPE_DESCRIPTION = "Auto-registered event type: "


def flag_known_keys(
    events: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Add ``known_user`` and ``known_content`` flags indicating whether the event's IDs exist in the dimensions."""
    return (
        events.join(
            users.selectExpr("user_id", "true AS known_user"), "user_id", "left"
        )
        .join(
            contents.selectExpr("content_id", "true AS known_content"),
            "content_id",
            "left",
        )
        .fillna(False, ["known_user", "known_content"])
    )


def resolve_surrogate_keys(
    events: DataFrame, users: DataFrame, contents: DataFrame, event_types: DataFrame
) -> DataFrame:
    """Add user_sk, content_sk and event_type_sk, dropping events that are unmatched in any dimension."""
    return (
        events.join(
            event_types.selectExpr("event_type_code AS event_type", "event_type_sk"),
            "event_type",
        )
        .join(users.select("user_id", "user_sk"), "user_id")
        .join(contents.select("content_id", "content_sk"), "content_id")
    )


def filter_facts_by_type(
    facts: DataFrame, event_types: DataFrame, type_code: str
) -> DataFrame:
    """Filter facts to one type and add event_type. The key is collected first to allow predicate pushdown."""
    keys = (
        event_types.filter(col("event_type_code") == type_code)
        .select("event_type_sk")
        .collect()
    )
    return facts.filter(col("event_type_sk").isin([key for (key,) in keys])).withColumn(
        "event_type", lit(type_code)
    )


def with_event_type(facts: DataFrame, event_types: DataFrame) -> DataFrame:
    """Add the ``event_type`` code to star-schema facts so that every flat-event metric also works on them."""
    return facts.join(
        event_types.selectExpr("event_type_sk", "event_type_code AS event_type"),
        "event_type_sk",
    )


def join_dimensions(
    facts: DataFrame, users: DataFrame, contents: DataFrame, event_types: DataFrame
) -> DataFrame:
    """Left join star-schema facts to the current user, content and event-type dimensions on their surrogate keys."""
    return (
        facts.drop("user_id", "content_id")
        .join(
            event_types.selectExpr("event_type_sk", "event_type_code AS event_type"),
            "event_type_sk",
            "left",
        )
        .join(users.select("user_sk", "user_id", "region"), "user_sk", "left")
        .join(
            contents.select("content_sk", "content_id", "content_category"),
            "content_sk",
            "left",
        )
        .select(
            "event_id",
            "event_ts",
            "user_id",
            "region",
            "content_id",
            "content_category",
            "event_type",
            "dwell_seconds",
            "created_at",
        )
    )


def build_standard_event_types(spark: SparkSession) -> DataFrame:
    """Build event-type dimension rows from ``STANDARD_EVENT_TYPES``."""
    columns = ("event_type_code", "event_group", "description")
    rows = [
        struct(*(lit(value).alias(name) for name, value in zip(columns, row)))
        for row in STANDARD_EVENT_TYPES
    ]
    return spark.tvf.inline(array(*rows))


def build_required_event_types(events: DataFrame) -> DataFrame:
    """Build event-type dimension rows for the standard types and any other types found in ``events``."""
    type_col = col("event_type")
    custom_types = (
        events.select(type_col)
        .distinct()
        .filter(~type_col.isin(*(code for code, _, _ in STANDARD_EVENT_TYPES)))
    )
    return build_standard_event_types(events.sparkSession).union(
        custom_types.select(
            type_col,
            when(type_col == "view", "consumption").otherwise("other"),
            concat(lit(REGISTERED_TYPE_DESCRIPTION), type_col),
        )
    )
