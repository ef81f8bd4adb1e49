"""Column expressions for normalizing event ids to canonical UUIDs."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    overlay,
    replace,
    sha1,
    substring,
    translate,
    when,
)

from dwellmark.functions.parsing import trim_white_space, unless_missing

# Missing ids are hashed as this placeholder, so within a load they all count as a single event.
MISSING_ID = "nan"

_UUID_DIGITS = r"^[0-9a-fA-F]{32}\z"


def name_uuid(name: Column) -> Column:
    """Return the UUIDv5 of a string in the DNS namespace (RFC 9562)."""
    return _format_uuid(_uuid5_hex(name))


def canonical_id(raw_id: Column) -> Column:
    """Normalize a UUID in any format to lowercase 8-4-4-4-12. Other strings map to their ``name_uuid``."""
    text = _normalize_id(raw_id)
    hex_digits = _strip_uuid_formatting(text)
    return _format_uuid(
        when(hex_digits.rlike(_UUID_DIGITS), lower(hex_digits)).otherwise(
            _uuid5_hex(text)
        )
    )


def id_kind(raw_id: Column) -> Column:
    """Classify an id by how ``canonical_id`` handles it: ``missing``, ``uuid`` or ``hashed``."""
    return (
        when(unless_missing(raw_id).isNull(), "missing")
        .when(
            _strip_uuid_formatting(trim_white_space(raw_id)).rlike(_UUID_DIGITS), "uuid"
        )
        .otherwise("hashed")
    )


def _normalize_id(raw_id: Column) -> Column:
    return trim_white_space(coalesce(unless_missing(raw_id), lit(MISSING_ID)))


def _strip_uuid_formatting(text: Column) -> Column:
    unprefixed = replace(replace(text, lit("urn:")), lit("uuid:"))
    return replace(btrim(unprefixed, lit("{}")), lit("-"))


def _uuid5_hex(name: Column) -> Column:
    digest = sha1(concat(lit(uuid.NAMESPACE_DNS.bytes), name.cast("binary")))
    # Hex digit 13 encodes the version. The two high bits of digit 17 encode the variant (binary 10).
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return overlay(overlay(substring(digest, 1, 32), lit("5"), 13), variant, 17)


def _format_uuid(hex_digits: Column) -> Column:
    for position in (9, 14, 19, 24):
        hex_digits = overlay(hex_digits, lit("-"), position, 0)
    return hex_digits
