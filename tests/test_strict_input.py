"""Tests for strict validation of event CSV files and posted requests. All malformed inputs are synthetic."""

import json

import pytest

from dwellmark.operators.event_files import check_records, read_records, validate_files
from dwellmark.operators.requests import check_requests
from dwellmark.sources.csv_files import read_lines
from tests.support import at, day, rows, settings, table

HEADER = "event_ts,user_id,session_id,event_type,content_id,dwell_seconds,metadata"
VALID_PAYLOAD = {
    "event_ts": "2026-04-01T10:00:00+09:00",
    "user_id": 1,
    "session_id": "s",
    "content_id": 10,
    "event_type": "click",
}


@pytest.fixture
def dimensions(spark):
    return table(spark, "dim_users", [{"user_id": 1}]), table(
        spark, "dim_contents", [{"content_id": 10}]
    )


def make_csv_lines_df(spark, *files):
    records = [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=5)
    ]
    return table(spark, "event_csv_lines", reversed(records))


def make_requests_df(spark, bodies):
    return table(
        spark,
        "live_requests",
        [{"request_id": i, "body": body} for i, body in enumerate(bodies)],
    )


def make_request_body(**overrides):
    return json.dumps(VALID_PAYLOAD | overrides)


def test_columns_resolve_to_first_exact_header_match(spark):
    header = 'extra,"referrer",user_id,User_id,referrer'
    records = ['x,"a,""b""\\", 7,8,second', "", 'x,"NA"', "x,a,7,8,b,", 'x,"cut']
    lines_df = make_csv_lines_df(
        spark, [header, *records], ["user_id,referrer", "9,home"]
    )
    assert sorted(
        rows(
            read_records(lines_df),
            "file_id",
            "line_no",
            "referrer",
            "user_id",
            "event_ts",
            "malformed",
        )
    ) == [
        (0, 6, 'a,"b"\\', " 7", None, False),
        (0, 8, None, None, None, False),
        (0, 9, None, None, None, True),
        (0, 10, None, None, None, True),
        (1, 6, "home", "9", None, False),
    ]


def test_invalid_record_is_counted_once_and_rejects_only_its_file(spark, dimensions):
    invalid_file = [
        HEADER,
        '2026-04-01,1,s,click,10,0,"{',
        "never,,s,click",
        "never,1,s,click",
        "2026-04-01,2,s,click,10,3000000000",
        "2026-04-01,1,s,click,10,0,{oops}",
        "2026-04-01,1,s,click,11",
        "2026-04-01,1,s,click,10",
    ]
    lines_df = make_csv_lines_df(
        spark, invalid_file, [HEADER, "2026-04-01,1.9,s,anything,,-5,"], [HEADER]
    )
    assert sorted(rows(validate_files(lines_df, *dimensions))) == [
        (0, 7, 1, 1, 3, 1, False),
        (1, 1, 0, 0, 0, 0, True),
        (2, 0, 0, 0, 0, 0, True),
    ]


def test_metadata_defaults_only_when_column_is_missing(spark, dimensions):
    record = "2026-04-01,1,s,click"
    lines_df = make_csv_lines_df(
        spark, [HEADER, record], [HEADER.removesuffix(",metadata"), record]
    )
    checked_df = check_records(read_records(lines_df), *dimensions)
    assert sorted(rows(checked_df, "file_id", "metadata", "dwell_seconds")) == [
        (0, None, 0),
        (1, "{}", 0),
    ]


def test_line_numbers_are_stable_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{number}\r\n" for number in range(1, 2001)), encoding="utf-8-sig"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, tmp_path)
    # Split sizes can also change if the cluster is resized between two actions on the same DataFrame.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = rows(lines_df, "line_no", "line_text")
    assert sorted(lines) == sorted(
        [(number, str(number)) for number in range(1, 2001)] * 2
    )


def test_requests_are_rejected_with_first_matching_reason(spark, dimensions):
    expected = {
        make_request_body(): None,
        make_request_body(user_id="1", content_id=10.0, dwell_seconds="-5"): None,
        make_request_body().replace("10,", "1e1,"): None,
        make_request_body(client={"user_id": None}).replace(
            "}}", ', "user_id": 2}}'
        ): None,
        make_request_body(user_id=2).replace("}", ', "user_id": 1}'): None,
        json.dumps(VALID_PAYLOAD, indent=2): None,
        None: "not_an_object",
        "": "not_an_object",
        make_request_body()[:-1]: "not_an_object",
        make_request_body() + " x": "not_an_object",
        f"[{make_request_body()}]": "not_an_object",
        str(VALID_PAYLOAD): "not_an_object",
        make_request_body().replace("user_id", "User_id"): "missing_field",
        make_request_body(device_type=None): "wrong_type",
        make_request_body(dwell_seconds=None): "wrong_type",
        make_request_body(session_id=7): "wrong_type",
        make_request_body(user_id=True): "wrong_type",
        make_request_body(user_id="guest"): "wrong_type",
        make_request_body(user_id=[1]): "wrong_type",
        make_request_body(user_id=2**63): "wrong_type",
        make_request_body(dwell_seconds=7.5): "wrong_type",
        make_request_body(dwell_seconds=1e-7): "wrong_type",
        make_request_body(dwell_seconds=2**31): "wrong_type",
        make_request_body(metadata={}): "wrong_type",
        make_request_body(metadata={"a": 1}).replace("1}", '1, "a": 2}'): "wrong_type",
        make_request_body(event_ts="2026-02-30"): "bad_time",
        make_request_body(metadata=""): "bad_metadata",
        make_request_body(user_id=2, content_id=2): "unknown_user",
        make_request_body(content_id=2): "unknown_content",
    }
    assert (
        dict(
            rows(
                check_requests(make_requests_df(spark, expected), *dimensions),
                "body",
                "reason",
            )
        )
        == expected
    )


def test_accepted_requests_get_defaults_without_cleaning_provided_values(
    spark, dimensions
):
    bodies = [
        make_request_body(),
        make_request_body(
            dwell_seconds=-5, device_type="NA", referrer="", metadata=" [1] "
        ),
    ]
    checked_df = check_requests(
        make_requests_df(spark, bodies), *dimensions, default_referrer="portal"
    ).orderBy("request_id")
    assert rows(
        checked_df,
        "event_ts",
        "event_date",
        "dwell_seconds",
        "device_type",
        "referrer",
        "metadata",
    ) == [
        (at("04-01 10:00:00"), day("04-01"), 0, "mobile", "portal", "{}"),
        (at("04-01 10:00:00"), day("04-01"), -5, "NA", "", " [1] "),
    ]
