"""Column expressions for parsing numbers and timestamps. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    greatest,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from dwellmark.schemas import LONG, TIMESTAMP_NTZ

# Null markers used in CSV exports from spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PLAIN_NUMBER = r"^[0-9]+\z"
# Capture groups: sign, integer part, fraction, exponent.
_NUMBER = r"^ *([+-]?)([0-9]++)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))? *\z"
# One more digit than the largest signed 64-bit integer.
_OVERFLOW_DIGITS = 20

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
# Captures the timestamp without its UTC offset. An offset is only allowed after a time component.
_TIME = rf"^ *({_DATE}(?:{_CLOCK}(?={_ZONE}? *\z)|(?= *\z)))"


def unless_missing(text: Column) -> Column:
    """Replace ``MISSING_TOKENS`` with null. Whitespace-only values are not treated as missing."""
    return when(~text.isin(*MISSING_TOKENS), text)


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def parse_number(text: Column, kind: DataType = LONG) -> Column:
    """Parse a number such as ``+12``, ``12.9`` or ``1.2e1``, truncating toward zero. Null if it overflows ``kind``.

    The decimal point is shifted with string operations, because casting through a double or a decimal would round
    large ids and long fractions.
    """
    sign, int_part, fraction, exponent = (
        regexp_extract(text, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(int_part, fraction), lit("0"))
    point_index = (
        length(digits)
        - length(fraction)
        + when(exponent != "", exponent.cast("double")).otherwise(0)
    )
    width = greatest(lit(0), least(point_index, lit(_OVERFLOW_DIGITS))).cast("int")
    truncated = concat(sign, lit("0"), rpad(digits, width, "0"))
    return (
        when(text.rlike(_PLAIN_NUMBER), text)
        .when(text.rlike(_NUMBER), truncated)
        .try_cast(kind.simpleString())
    )


def parse_time(text: Column) -> Column:
    """Parse a valid ISO date or timestamp as wall-clock time (``timestamp_ntz``), ignoring any UTC offset."""
    return regexp_extract(text, _TIME, 1).try_cast("timestamp_ntz")


def parse_as(text: Column, kind: DataType) -> Column:
    """Parse a string as ``kind`` if that is an integral type or ``timestamp_ntz``; otherwise return it unchanged."""
    if isinstance(kind, IntegralType):
        return parse_number(text, kind)
    return parse_time(text) if kind == TIMESTAMP_NTZ else text
