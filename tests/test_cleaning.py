"""Tests for lenient cleaning and data quality reports, using synthetic dirty data."""

from datetime import datetime

import pytest

from dwellmark.operators import cleaning, constraints
from dwellmark.operators.quality import (
    ConstraintViolation,
    ForeignKey,
    Unique,
    enforce,
    in_range,
    max_length,
    not_null,
)
from dwellmark.sources.csv_files import Extracts
from tests.support import (
    LOAD_1,
    LOAD_2,
    at,
    row_counts,
    day,
    event,
    make_events_df,
    with_load_metadata,
    raw_event,
    rows,
    table,
)

FALLBACK_TS = datetime(2025, 1, 1)
UUID = "01234567-89ab-cdef-0123-456789abcdef"


def test_clean_users_keeps_first_row_per_load_and_fills_defaults(spark):
    records = [
        {"user_id": "12.9", "signup_at": "2026-02-30", "gender": "N/A", "region": " "},
        {"user_id": "12", "signup_at": "2026-02-03", "gender": "F"},
        {"user_id": "guest"},
        {"user_id": "+12", "signup_at": "2026-02-03", "load_ts": LOAD_2},
    ]
    assert sorted(
        rows(
            cleaning.clean_users(
                table(spark, "raw_users", reversed(with_load_metadata(records)))
            )
        )
    ) == [
        (LOAD_1, 12, FALLBACK_TS, "unknown", "U", " ", "unknown"),
        (LOAD_2, 12, at("02-03 00:00:00"), "unknown", "U", "unknown", "unknown"),
    ]


def test_clean_contents_fills_missing_columns_with_defaults(spark):
    raw_df = table(
        spark, "raw_contents", with_load_metadata([{"content_id": "1e1"}])
    ).select("line_no", "load_ts", "content_id")
    assert rows(cleaning.clean_contents(raw_df)) == [
        (LOAD_1, 10, "untitled", "unknown", "article", 0, FALLBACK_TS)
    ]


def test_clean_events_keeps_first_valid_row_per_normalized_event_id(spark):
    records = [
        raw_event(UUID, event_ts="soon", referrer="invalid"),
        raw_event(UUID.upper(), referrer="first valid"),
        raw_event(f"{{{UUID}}}", referrer="later"),
    ]
    cleaned_df = cleaning.clean_events(
        table(spark, "raw_events", with_load_metadata(records))
    )
    assert rows(cleaned_df, "event_id", "referrer") == [(UUID, "first valid")]


def test_dwell_seconds_is_truncated_and_non_negative(spark):
    records = [
        raw_event(str(n), dwell_seconds=text)
        for n, text in enumerate(["-5", "x", "", "7.9", "3000000000"])
    ]
    cleaned_df = cleaning.clean_events(
        table(spark, "raw_events", with_load_metadata(records))
    )
    assert row_counts(cleaned_df, "dwell_seconds") == {(0,): 4, (7,): 1}


def test_clean_events_fills_missing_optional_columns_and_drops_extra_columns(spark):
    raw_df = table(
        spark,
        "raw_events",
        with_load_metadata([raw_event(UUID, session_id="", event_type="NA")]),
    )
    raw_df = raw_df.drop("dwell_seconds", "device_type", "metadata").withColumnRenamed(
        "referrer", "extra"
    )
    base = (LOAD_1, UUID, at("03-02 10:00:00"), day("03-02"), 1)
    assert rows(cleaning.clean_events(raw_df)) == [
        (*base, "unknown_session", 10, "view", 0, "mobile", "unknown", "{}")
    ]


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(cleaning.MissingColumns, match="user_id, session_id"):
        cleaning.clean_events(
            table(spark, "raw_events", []).drop("session_id", "user_id")
        )


def test_event_deduplication_is_null_safe_and_keeps_near_duplicates(spark):
    duplicates = [event("03-02 10:00:00", content_id=None)] * 3
    similar = [
        event("03-02 10:00:00.000001", content_id=None),
        event("03-02 10:00:00", content_id=None, referrer=""),
    ]
    deduplicated_df = cleaning.drop_resent_events(
        make_events_df(spark, duplicates + similar)
    )
    assert sorted(rows(deduplicated_df, "event_id", "copies")) == [
        (1, 3),
        (4, 1),
        (5, 1),
    ]


def test_enforce_reports_all_constraint_violations(spark):
    users = table(spark, "dim_users", [{"user_id": 1}])
    records = [
        event("03-02 10:00:00", event_id=1, referrer="😀😀", dwell_seconds=-1),
        event("03-02 10:00:00", event_id=1, referrer="abc", user_id=2),
        event("03-02 10:00:00", event_id=1, user_id=None),
    ]
    rules = [
        *not_null("user_id", "event_ts"),
        *max_length(referrer=2),
        in_range("dwell_seconds", 0, 9),
        Unique("event_id"),
        ForeignKey("user_id", users),
    ]
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce(make_events_df(spark, records), rules, "events")
    assert exc_info.value.violations == {
        ("user_id", "not_null"): 1,
        ("referrer", "length"): 1,
        ("dwell_seconds", "range"): 1,
        ("event_id", "unique"): 2,
        ("user_id", "foreign_key"): 1,
    }


def test_raw_events_are_classified_by_first_matching_outcome(spark):
    cases = [
        (raw_event("a", event_ts="", user_id="x"), "bad_time"),
        (raw_event("a", content_id=None), "bad_key"),
        (raw_event("a"), "inserted"),
        (raw_event("a", user_id="9"), "repeated_in_load"),
        (raw_event("b", user_id="2", content_id="9"), "unknown_user"),
        (raw_event("c", content_id="9"), "unknown_content"),
        (raw_event(UUID.upper()), "already_stored"),
        (raw_event("a", load_ts=LOAD_2), "already_stored"),
        (raw_event("b", user_id="2", load_ts=LOAD_2), "inserted"),
    ]
    raw = Extracts(
        table(spark, "raw_users", with_load_metadata([{"user_id": "2.0"}], LOAD_2)),
        table(spark, "raw_contents", []),
        table(spark, "raw_events", with_load_metadata(record for record, _ in cases)),
    )
    users = table(spark, "dim_users", [{"user_id": 1}])
    contents = table(spark, "dim_contents", [{"content_id": 10}])
    result = constraints.classify_load_outcomes(
        raw, users, contents, table(spark, "fact_events", [{"event_id": UUID}])
    )
    assert sorted(rows(result, "line_no", "outcome")) == list(
        enumerate(outcome for _, outcome in cases)
    )


def test_audit_detects_constraint_violations_in_stored_tables(spark):
    users = table(
        spark,
        "dim_users",
        [{"user_id": n, "user_sk": 1, "signup_at": FALLBACK_TS} for n in (1, 2)],
    )
    events = make_events_df(
        spark, [event("03-02 10:00:00") | {"event_date": day("03-03")}]
    )
    contents, types, facts = (
        table(spark, name, [])
        for name in ("dim_contents", "dim_event_types", "fact_events")
    )
    assert sorted(
        rows(
            constraints.audit_stored(users, contents, types, events, facts).filter(
                "violations > 0"
            )
        )
    ) == [
        ("dim_users", "user_sk", "unique", 1),
        ("fact_user_events", "content_id", "foreign_key", 1),
        ("fact_user_events", "event_date", "date_of_event_ts", 1),
    ]
