"""A raw folder: ``users.csv``, ``contents.csv`` (or ``content.csv``) and ``events.csv``.

Each of the three is a UTF-8 CSV file with a header, or a folder of such files.
"""

import csv
import io
from collections.abc import Callable
from datetime import datetime
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from dwellmark.functions.csv_text import (
    EXTRACT_FIELD,
    ends_in_quotes,
    is_valid_record,
    is_fully_parsed,
    split_fields,
    unquote,
)
from dwellmark.functions.times import time_literal
from dwellmark.runtime import ScratchDir, spread
from dwellmark.sources.files import Folder, read_first_bytes

_ACCEPTED_FILE_NAMES = (
    ("users.csv",),
    ("contents.csv", "content.csv"),
    ("events.csv",),
)
# More than this many bytes without a record boundary is treated as an unclosed quote.
_MAX_RECORD_BYTES = 2**24
_HEADER_BYTES = 2**12
_POSITION_COLUMNS = ("file", "block", "row")
_WHITESPACE_CHARS = bytes(range(0x21)).decode()


class MalformedCsv(ValueError):
    """Raised when a CSV file cannot be parsed unambiguously into records and fields."""


class RawFiles(NamedTuple):
    """Paths of the three inputs in a raw directory."""

    users: str
    contents: str
    events: str


class Extracts(NamedTuple):
    """The user, content and event extracts of one or more loads."""

    users: DataFrame
    contents: DataFrame
    events: DataFrame


def find_raw_files(spark: SparkSession, raw_dir: str) -> RawFiles:
    """Locate the three inputs, or raise ``FileNotFoundError`` naming the first one that is missing."""
    folder = Folder(spark, raw_dir)
    paths = []
    for candidate_names in _ACCEPTED_FILE_NAMES:
        file_name = next(filter(folder.has, candidate_names), None)
        if file_name is None:
            raise FileNotFoundError(f"{raw_dir} has no {' or '.join(candidate_names)}")
        paths.append(folder.child(file_name))
    return RawFiles(*paths)


def read_extract(
    spark: SparkSession, path: str, load_ts: datetime, scratch: ScratchDir | None = None
) -> DataFrame:
    """Read a CSV extract as string columns, adding ``load_ts`` and a ``line_no`` that sorts in file order.

    Files in a directory are ordered by name and must have the same header. Blank lines are skipped. If a column name
    is duplicated, the first occurrence is used.

    Each file is scanned once, in parallel blocks, even if quoted fields contain line breaks. The scan splits and
    validates the lines and materializes them in ``scratch``, which must exist for as long as the result is used.

    Raises ``MalformedCsv`` if any record has invalid quoting or a different number of fields than the header.
    """
    scratch = scratch or ScratchDir(spark)
    column_names, line_sep = _read_first_header(spark, path)
    lines = scratch.hold(
        _split_lines(spark.read.text(path, lineSep=line_sep), column_names)
    )
    if _all_lines_are_records(lines):
        records = lines.filter("fields IS NOT NULL AND NOT is_header").withColumn(
            "line_no", struct(*_POSITION_COLUMNS)
        )
    else:
        records = _parse_multiline_records(lines, len(column_names), scratch)
        scratch.release(lines)
    fields = {name: get("fields", column_names.index(name)) for name in column_names}
    # nullif generates half as much code as CASE. The JVM does not JIT-compile methods larger than 8,000 bytes.
    values = [
        nullif(unquote(field), lit("")).alias(name) for name, field in fields.items()
    ]
    return records.select(*values, "line_no", time_literal(load_ts).alias("load_ts"))


def read_lines(
    spark: SparkSession,
    path: str,
    scratch: ScratchDir | None = None,
    convert: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read every line of the files under ``path`` as file_id (the file path), line_no (1-based) and line_text.

    Large files are read in parallel blocks, and line numbers are derived from the per-block line counts. The lines
    are materialized in ``scratch`` because a second scan could split the files differently if the cluster has been
    resized. ``convert`` runs before materialization and may replace line_text with other columns. It must preserve
    every row.
    """
    scratch = scratch or ScratchDir(spark)
    raw_lines = spark.read.text(str(path), recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row",
        "value AS line_text",
    )
    lines = scratch.hold(convert(raw_lines))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    block_offsets = scratch.hold(
        lines.groupBy("file_id", "block")
        .agg(count("*").alias("lines"), F.max("row").alias("last_row"))
        .select("file_id", "block", (cumulative_lines - col("last_row")).alias("shift"))
    )
    data_cols = [
        name for name in lines.columns if name not in ("file_id", "block", "row")
    ]
    return lines.join(block_offsets, ["file_id", "block"]).selectExpr(
        "file_id", "row + shift AS line_no", *data_cols
    )


def _is_blank(text: Column) -> Column:
    return text.rlike(r"\A[\x00-\x20]*+\z")


def _read_first_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the column names and line separator of the first file that has a header."""
    for file in sorted(spark.read.text(path).inputFiles()):
        read_size, is_truncated = _HEADER_BYTES, True
        while is_truncated:
            prefix = read_first_bytes(spark, file, read_size)
            text = io.StringIO(prefix.decode("utf-8-sig", "replace"), newline="")
            try:
                column_names = next(
                    (
                        row
                        for row in csv.reader(text)
                        if ",".join(row).strip(_WHITESPACE_CHARS)
                    ),
                    None,
                )
            except csv.Error as error:
                raise MalformedCsv(f"{file}: broken quoting in the header") from error
            header = text.getvalue()[: text.tell()]
            is_truncated = len(prefix) == read_size and not text.read()
            read_size = 2 * read_size
        if column_names:
            return column_names, "\r" if header.endswith("\r") else "\n"
    return [], "\n"


def _split_lines(text: DataFrame, column_names: list[str]) -> DataFrame:
    """Split each line into still-quoted ``fields`` if it looks like a complete record.

    The result also has the ``_POSITION_COLUMNS``, any remaining text in ``rest``, and an ``is_header`` flag.
    """
    value = col("value")
    line = col("line")
    fields = col("fields")
    is_complete = (
        (size(fields) == len(column_names))
        & is_fully_parsed(fields, line)
        & ~_is_blank(line)
    )
    header_matches = [
        fields[i].isin(name, '"' + name.replace('"', '""') + '"')
        for i, name in enumerate(column_names)
    ]
    return (
        text.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS row",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
            "value",
        )
        .withColumn("fields", split_fields(line, EXTRACT_FIELD))
        .select(
            *_POSITION_COLUMNS,
            when(is_complete, fields).alias("fields"),
            when(is_complete, substr(value, length(line) + 1))
            .otherwise(value)
            .alias("rest"),
            reduce(and_, header_matches, is_complete).alias("is_header"),
        )
    )


def _all_lines_are_records(lines: DataFrame) -> bool:
    """Check that every non-blank line is a complete record and only the first in each file matches the header."""
    is_plain_sql = """
        count(fields) = count(*) AND count_if(is_header) = 1
        AND min(if(block = 0, row, NULL)) = min(if(block = 0 AND is_header, row, NULL))
    """
    non_blank = lines.filter(isnotnull("fields") | ~_is_blank(col("rest")))
    return (
        non_blank.groupBy("file")
        .agg(expr(is_plain_sql).alias("is_plain"))
        .filter("is_plain IS NOT TRUE")
        .isEmpty()
    )


def _parse_multiline_records(
    lines: DataFrame, num_fields: int, scratch: ScratchDir
) -> DataFrame:
    """Return the fields and line_no of each record, for files in which some lines are not complete records.

    All lines are shuffled once to determine which start inside quotes. Single-line records keep their parsed fields.
    Only the remaining lines are grouped into records and parsed again.
    """
    counted_lines = scratch.hold(_count_records_in_blocks(lines))
    blocks = scratch.hold(_compute_block_start_states(counted_lines))
    assembled = scratch.hold(
        _assemble_records(
            _number_lines(counted_lines, blocks).filter("NOT is_alone"), num_fields
        )
    )

    def build_records(df: DataFrame) -> DataFrame:
        return (
            _number_lines(df, blocks)
            .filter("is_alone")
            .select(assembled.columns)
            .union(assembled)
        )

    header = when(
        col("record") == 1, struct(transform("fields", unquote).alias("header"), "file")
    )
    first_malformed = expr("min(if(fields IS NULL, struct(file, line), NULL))")
    to_validate = build_records(counted_lines).filter("record = 1 OR fields IS NULL")
    malformed, min_header, max_header = to_validate.select(
        first_malformed, F.min(header), F.max(header)
    ).first()
    if malformed:
        raise MalformedCsv(
            f"{malformed.file}, line {malformed.line}: broken quoting, or not {num_fields} fields"
        )
    if min_header.header != max_header.header:
        raise MalformedCsv(
            f"{max_header.file}: the header does not conform to that of {min_header.file}"
        )
    return (
        build_records(spread(counted_lines))
        .filter("record > 1")
        .withColumn("line_no", struct("file", "record"))
    )


def _with_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Determine whether each segment (a line or block) starts inside quotes, without parsing them sequentially.

    ``open_0`` and ``open_1`` indicate whether a segment ends inside quotes when it starts outside or inside them,
    respectively. Each segment therefore sets, toggles or preserves the quote state. Adds ``inside_0`` and
    ``inside_1``, the segment's start state assuming the first segment starts outside or inside quotes.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    flipped = count_if(expr("open_0 AND NOT open_1")).over(preceding) % 2 == 1
    last_set = last(
        expr("if(open_0 = open_1, open_0 != flipped, NULL)"), ignorenulls=True
    ).over(preceding)
    states = {
        f"inside_{start}": coalesce(last_set, lit(bool(start))) != col("flipped")
        for start in (0, 1)
    }
    return segments.withColumn("flipped", flipped).withColumns(states)


def _reconstruct_line_text() -> Column:
    """Rebuild the original line text from a ``_split_lines`` row."""
    return concat(concat_ws(",", "fields"), "rest")


def _count_records_in_blocks(split_lines: DataFrame) -> DataFrame:
    """Add running counts of the records started in each block, assuming it starts outside or inside quotes."""
    window = Window.partitionBy("file", "block").orderBy("row")
    text = col("text")
    lines = split_lines.withColumn("text", _reconstruct_line_text()).select(
        *_POSITION_COLUMNS,
        "fields",
        "rest",
        octet_length(text).alias("bytes"),
        (isnull("fields") & _is_blank(text)).alias("is_blank"),
        (isnull("fields") & ends_in_quotes(text, starts_in_quotes=False)).alias(
            "open_0"
        ),
        ends_in_quotes(text, starts_in_quotes=True).alias("open_1"),
    )
    is_record_start = [~(col(f"inside_{start}") | col("is_blank")) for start in (0, 1)]
    record_counts = {
        f"records_{start}": count_if(is_record_start[start]).over(window)
        for start in (0, 1)
    }
    return _with_quote_state(lines, window).withColumns(
        {**record_counts, "line": row_number().over(window)}
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state, its record and line offsets, and an oversized-record flag."""
    window = Window.partitionBy("file").orderBy("block")
    block_stats = lines.groupBy("file", "block").agg(
        count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        *(expr(f"max(records_{start}) AS records_{start}") for start in (0, 1)),
        *(
            expr(f"max_by(if(inside_{start}, open_1, open_0), row) AS open_{start}")
            for start in (0, 1)
        ),
    )
    record_count = expr("if(inside_0, records_1, records_0)")
    return _with_quote_state(block_stats, window).select(
        "file",
        "block",
        col("inside_0").alias("starts_inside"),
        (F.sum(record_count).over(window) - record_count).alias("records_before"),
        (F.sum("lines").over(window) - col("lines")).alias("lines_before"),
        ((record_count == 0) & (col("bytes") > _MAX_RECORD_BYTES)).alias("runs_on"),
    )


def _number_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign per-file record and line numbers, flag single-line records and drop blank lines outside quotes."""
    is_inside_sql = "if(starts_inside, inside_1, inside_0)"
    return (
        lines.join(blocks, ["file", "block"])
        .filter(f"NOT is_blank OR {is_inside_sql}")
        .selectExpr(
            "file",
            "records_before + if(starts_inside, records_1, records_0) AS record",
            "lines_before + line AS line",
            f"fields IS NOT NULL AND NOT {is_inside_sql} AS is_alone",
            "fields",
            "rest",
            "runs_on",
        )
    )


def _assemble_records(numbered: DataFrame, num_fields: int) -> DataFrame:
    """Group lines into records with their first line number and fields, which are null if malformed or oversized."""
    parts = sort_array(
        collect_list(
            when(
                ~col("runs_on"), struct("line", _reconstruct_line_text().alias("text"))
            )
        )
    )
    record_text = regexp_replace(array_join(parts["text"], "\n"), r"\r\z", "")
    text = col("text")
    return (
        numbered.groupBy("file", "record")
        .agg(
            F.min("line").alias("line"),
            when(~bool_or("runs_on"), record_text).alias("text"),
        )
        .withColumn(
            "fields",
            when(is_valid_record(text, num_fields), split_fields(text, EXTRACT_FIELD)),
        )
        .drop("text")
    )
