"""Test the text functions against Python's standard library parsers. All malformed values are synthetic."""

import csv
import io
import json
import random
import re
import uuid
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, transform

from dwellmark.functions.csv_text import is_fully_parsed, split_fields, unquote
from dwellmark.functions.identifiers import canonical_id, id_kind, name_uuid
from dwellmark.functions.json_text import (
    is_json,
    repair_kind,
    repaired_json,
    string_members,
)
from dwellmark.functions.measures import ratio
from dwellmark.functions.parsing import parse_number, parse_time, unless_missing
from dwellmark.schemas import INT
from tests.support import rows, texts

UUID = "01234567-89ab-cdef-0123-456789abcdef"


def apply(spark, column_fn, values):
    return dict(rows(texts(spark, list(values)), "text", column_fn(col("text"))))


def random_texts(tokens, count, max_tokens):
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    }


def test_null_tokens_are_matched_exactly(spark):
    expected = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        None: None,
        " ": " ",
        "na": "na",
        " NA": " NA",
    }
    assert apply(spark, unless_missing, expected) == expected


def test_parse_number_truncates_toward_zero_without_precision_loss(spark):
    expected = {
        "12": 12,
        " +012 ": 12,
        "12.9": 12,
        "-12.9": -12,
        "1.2e1": 12,
        "129E-1": 12,
        "-0.5": 0,
        "0." + "9" * 40: 0,
        "0" * 40 + "7": 7,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9.007199254740993e15": 2**53 + 1,
        "1e-999999999999": 0,
        "0e999999999999": 0,
    }
    too_large = ["9223372036854775808", "1e999999999999"]
    unparseable = ["12.", ".5", "1,2", "0x1", "１２", "12\n", "\t12", "1d", "", None]
    expected |= dict.fromkeys(too_large + unparseable)
    assert apply(spark, parse_number, expected) == expected


def test_parse_number_returns_null_on_overflow(spark):
    expected = {"2147483647": 2**31 - 1, "2147483648": None, "-2147483648.9": -(2**31)}
    assert apply(spark, lambda text: parse_number(text, INT), expected) == expected


def test_parse_number_matches_python_decimal(spark):
    def reference_parse(text):
        if (
            re.fullmatch(r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", text)
            and -(2**63) - 1 < Decimal(text) < 2**63
        ):
            return int(Decimal(text))
        return None

    values = random_texts(
        ["0", "1", "7", "99", "00", ".", "e", "-", "+", " "], 20_000, 8
    )
    assert apply(spark, parse_number, values) == {
        text: reference_parse(text) for text in values
    }


def test_parse_time_accepts_only_valid_iso_timestamps_and_ignores_offsets(spark):
    timestamp = datetime(2026, 3, 8, 2, 30, 5)
    expected = {
        "2026-03-08": datetime(2026, 3, 8),
        " 2026-03-08 02:30:05 ": timestamp,
        "2026-03-08T02:30:05Z": timestamp,
        "2026-03-08T02:30:05-09:00": timestamp,
        "2026-03-08 02:30:05.25+09:00": timestamp.replace(microsecond=250_000),
        "2024-02-29": datetime(2024, 2, 29),
    }
    out_of_range = [
        "2026-02-29",
        "2026-03-08 24:00:00",
        "2026-03-08 02:30:60",
        "0000-01-01",
    ]
    malformed = [
        "2026-3-8",
        "2026-03-08 02:30",
        "2026-03-08Z",
        "2026-03-08 02:30:05.1234567",
        "2026-03-08\n",
    ]
    expected |= dict.fromkeys([*out_of_range, *malformed, "now", None])
    assert apply(spark, parse_time, expected) == expected


def test_uuid_formats_normalize_to_same_id(spark):
    formats = [
        UUID,
        UUID.upper(),
        UUID.replace("-", ""),
        f"{{{UUID}}}",
        f"urn:uuid:{UUID}",
        f"\t{UUID}\xa0 ",
    ]
    assert set(apply(spark, canonical_id, formats).values()) == {UUID}
    assert set(apply(spark, id_kind, formats).values()) == {"uuid"}


def test_non_uuid_ids_are_trimmed_and_hashed(spark):
    trimmed_ids = {
        "evt-1": "evt-1",
        " EVT-1\n": "EVT-1",
        "z" * 32: "z" * 32,
        f"URN:{UUID}": f"URN:{UUID}",
        " ": "",
    }
    expected_kinds = dict.fromkeys(trimmed_ids, "hashed") | {
        None: "missing",
        "NULL": "missing",
    }
    assert apply(spark, id_kind, expected_kinds) == expected_kinds
    assert apply(spark, canonical_id, expected_kinds) == {
        raw: str(uuid.uuid5(uuid.NAMESPACE_DNS, trimmed_ids.get(raw, "nan")))
        for raw in expected_kinds
    }


def test_name_uuid_matches_python_uuid5(spark):
    names = random_texts(["a", "B", "7", "é", "기", "😀", " "], 500, 12)
    assert apply(spark, name_uuid, names) == {
        name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names
    }


def test_is_json_matches_python_json_parser(spark):
    def is_valid(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    tokens = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        '"a":',
        "1",
        "0",
        "-",
        ".5",
        "e3",
        "true",
        "null",
        "NaN",
        " ",
        "'a'",
    ]
    values = random_texts(
        [*tokens, '"', "\\", "\t", "{}", '{"a":1}', '"\\u00e9"', '"\\x"'], 30_000, 6
    )
    values |= {
        '{"a":1,"a":2}',
        '{"a":1} x',
        '1,"b":2',
        "1] [2",
        "1} {",
        "/* */ 1",
        json.dumps(["é\n"] * 20_000),
    }
    flat_json = '{"a": -10.5e+3, "b\\n":"\\u00e9é" ,"c":true}'
    for char in ["", *'{}",:\\0.-eu \n\x1f\x7f']:
        values |= {
            flat_json[:i] + char + flat_json[i + skip :]
            for i in range(len(flat_json) + 1)
            for skip in (0, 1, 2)
        }
    assert apply(spark, is_json, [*values, None]) == {None: False} | {
        text: is_valid(text) for text in values
    }


def test_metadata_is_kept_defaulted_or_wrapped(spark):
    expected = {
        None: ("{}", "defaulted"),
        "null": ("{}", "defaulted"),
        " \t": ("{}", "defaulted"),
        " null": ("null", "kept"),
        '\t{"a": 1, "a": 2} ': ('{"a": 1, "a": 2}', "kept"),
        '{"a": NaN}': ('{"raw":"{\\"a\\": NaN}"}', "wrapped"),
        " é/😀\\\n\x01 ": ('{"raw":"é/😀\\\\\\n\\u0001"}', "wrapped"),
    }
    assert apply(spark, repaired_json, expected) == {
        raw: text for raw, (text, _) in expected.items()
    }
    assert apply(spark, repair_kind, expected) == {
        raw: kind for raw, (_, kind) in expected.items()
    }


def test_string_members_decodes_top_level_strings_and_keeps_last_duplicate_key(spark):
    expected = {
        '{"a": "1", "b": 1, "c": {"d": "x", "d": "y"}, "e": ["x"], "f": null, "g": false}': {
            "a": "1"
        },
        '{"a": "x", "b": "kept", "a": "y", "c": "gone", "c": 3}': {
            "a": "y",
            "b": "kept",
        },
        '{"": "", "q\\"": "\\u00e9\\\\", "A.b": "s"}': {
            "": "",
            'q"': "é\\",
            "A.b": "s",
        },
        json.dumps({"long": '"x' * 30_000}): {"long": '"x' * 30_000},
        '[{"a": "x"}]': {},
        '"a"': {},
        None: {},
    }
    members = apply(spark, string_members, expected)
    actual = {
        text: sorted((pair["key"], pair["value"]) for pair in pairs or [])
        for text, pairs in members.items()
    }
    assert actual == {text: sorted(pairs.items()) for text, pairs in expected.items()}


def test_csv_fields_round_trip(spark):
    rng = random.Random(2)
    values = [
        "",
        '"x' * 30_000,
        *sorted(random_texts(["a", ",", '"', " ", "\\", "é"], 200, 5)),
    ]
    expected = {}
    for _ in range(500):
        fields = rng.choices(values, k=rng.randint(2, 5))
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        expected[buffer.getvalue()] = fields
    assert (
        apply(spark, lambda line: transform(split_fields(line), unquote), expected)
        == expected
    )
    assert all(
        apply(
            spark, lambda line: is_fully_parsed(split_fields(line), line), expected
        ).values()
    )


def test_detects_malformed_csv_quoting(spark):
    malformed = ['a,"cut', '"a"b,c', 'a"b,c', '"a" ,b', '"']
    assert not any(
        apply(
            spark, lambda line: is_fully_parsed(split_fields(line), line), malformed
        ).values()
    )


def test_ratios_round_half_away_from_zero_exactly(spark):
    pairs_df = spark.range(201 * 801).selectExpr(
        "id % 201 - 100 AS n", "id DIV 201 AS d"
    )
    for n, d, rate in rows(pairs_df, "n", "d", ratio("n", "d")):
        assert rate == (
            None
            if d == 0
            else (1 if n > 0 else -1) * ((20_000 * abs(n) + d) // (2 * d)) / 10_000
        )


def test_json_validity_does_not_depend_on_length(spark):
    digits, long_key = "1" * 2000, "n" * 60_000
    valid = [
        digits,
        f"[{digits}.{digits}e{digits}]",
        f'{{"a": {digits}}}',
        f'{{"{long_key}": []}}',
        "[" * 900 + "]" * 900,
    ]
    invalid = [f"[0{digits}]", f'["{long_key}\\x", "a"]', '["' + '\\"' * 50_000]
    assert apply(spark, is_json, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)
