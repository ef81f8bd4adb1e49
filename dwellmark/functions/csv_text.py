"""Column expressions for parsing individual CSV lines (RFC 4180).

``from_csv`` requires the same column order for all rows and accepts malformed quoting, so it cannot validate files
that each have their own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",]*+'
# In extracts, a quote inside an unquoted field is a literal character, e.g. a 5" screen.
EXTRACT_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,\r\n]*+)'


def split_fields(line: Column, field: str = _FIELD) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first field with malformed quoting."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({field}),"))


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check whether ``split_fields`` consumed the entire line."""
    return array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside it."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_valid_record(text: Column, num_fields: int) -> Column:
    """Check whether the text consists of exactly ``num_fields`` well-formed extract fields."""
    return text.rlike(
        rf"\A{EXTRACT_FIELD}(?:,{EXTRACT_FIELD}){{{max(num_fields - 1, 0)}}}+\z"
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether an extract line ends inside a quoted field. Returns false if its quoting is malformed."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return text.rlike(rf'\A(?:{EXTRACT_FIELD},)*+"{_QUOTED_TEXT}\z')
