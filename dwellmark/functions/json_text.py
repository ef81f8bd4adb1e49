"""Column expressions for validating, repairing and parsing JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from dwellmark.functions.parsing import trim_white_space, unless_missing

EMPTY_OBJECT = "{}"
CORRUPT_RECORD_COLUMN = "_unreadable"
# Disable Spark's extensions to RFC 8259.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_PREFIX = "s"

# Regex grammar for a flat JSON object, whose values are all scalars.
_SPACE = r"[ \t\n\r]*+"
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = rf"{_VALID_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_MEMBER = rf"{_SPACE}{_VALID_STRING}{_SPACE}:{_SPACE}(?:{_SCALAR}){_SPACE}"
_FLAT_OBJECT = rf"^\{{(?:{_MEMBER}(?:,{_MEMBER})*+)?\}}\z"


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one RFC 8259 value. Returns false for null.

    Flat objects, the common case, take a regex fast path that is far cheaper than setting up a parser. Other input
    is parsed both wrapped in an array and wrapped in an object, because Spark stops reading after the first value:
    trailing text can close one wrapper early, but not both. Strings and numbers are truncated first, so their
    length never affects the result. Values nested 1,000 or more levels deep are rejected.
    """
    without_strings = regexp_replace(text, rf'(?s){_VALID_STRING}|(".*+)', '""$1')
    truncated = regexp_replace(without_strings, "([0-9]{4})[0-9]++", "$1")
    is_single_value = json_array_length(
        concat(lit("["), truncated, lit("]"))
    ).eqNullSafe(1)
    parsed = from_json(
        concat(lit('{"value":'), truncated, lit("}")),
        f"unused int, {CORRUPT_RECORD_COLUMN} string",
        STRICT_JSON_OPTIONS,
    )
    is_flat = text.eqNullSafe(EMPTY_OBJECT) | text.rlike(_FLAT_OBJECT).eqNullSafe(True)
    return is_flat | (is_single_value & parsed[CORRUPT_RECORD_COLUMN].isNull())


def repaired_json(raw: Column) -> Column:
    """Trim a CSV field and coerce it to valid JSON: ``{}`` if blank, wrapped as ``{"raw": ...}`` if malformed."""
    text = _normalize_payload(raw)
    return (
        when(text == "", EMPTY_OBJECT)
        .when(is_json(text), text)
        .otherwise(to_json(struct(text.alias("raw"))))
    )


def repair_kind(raw: Column) -> Column:
    """Classify a field by how ``repaired_json`` handles it: ``defaulted``, ``kept`` or ``wrapped``."""
    text = _normalize_payload(raw)
    return (
        when(text == "", "defaulted").when(is_json(text), "kept").otherwise("wrapped")
    )


def string_members(text: Column) -> Column:
    """Extract the top-level string-valued members of a JSON object as an array of (key, value) structs.

    Duplicate keys resolve to their last value. Returns null if the JSON value is not an object.
    """
    # 1 and "1" are indistinguishable once parsed as strings, so give strings a prefix no other value starts with.
    prefixed = regexp_replace(text, _STRING, f'"{_STRING_PREFIX}$1"')
    parsed = from_json(prefixed, "map<string,string>")
    # Wrap the map in a one-element array so it is parsed only once, however often it is referenced.
    members = transform(array(parsed), _deduplicate_keys)[0]
    return transform(
        F.filter(members, lambda member: member["value"].startswith(_STRING_PREFIX)),
        lambda member: struct(
            *(substr(member[field], lit(2)).alias(field) for field in ("key", "value"))
        ),
    )


def _deduplicate_keys(members: Column) -> Column:
    keys = map_keys(members)
    entries = map_entries(members)
    distinct_keys = array_distinct(keys)
    last_entries = transform(
        distinct_keys,
        lambda key: entries[size(keys) - array_position(reverse(keys), key)],
    )
    return when(size(distinct_keys) == size(keys), entries).otherwise(last_entries)


def _normalize_payload(raw: Column) -> Column:
    return trim_white_space(coalesce(unless_missing(raw), lit("")))
