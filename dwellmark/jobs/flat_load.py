"""Load CSV files into a flat warehouse with strict validation. Each load is atomic, including the mart refresh."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dwellmark import schemas
from dwellmark.functions.times import time_literal
from dwellmark.jobs.marts import refresh_dau, refresh_flat_mart
from dwellmark.operators.constraints import (
    CONTENT_NOT_NULL_CHECKS,
    USER_NOT_NULL_CHECKS,
)
from dwellmark.operators.event_files import (
    bind_fields,
    check_records,
    summarise_file_checks,
    read_records,
    split_lines,
    cast_strict,
    cast_records,
)
from dwellmark.operators.merging import prepare_for_skew_join
from dwellmark.operators.quality import Unique, enforce
from dwellmark.runtime import ScratchDir, run_concurrently
from dwellmark.sources.csv_files import find_raw_files, read_extract, read_lines
from dwellmark.warehouse import Change, Table, Warehouse, flat

log = logging.getLogger(__name__)

MAX_LOGGED_REJECTIONS = 5


@dataclass(frozen=True)
class FlatLoadCounts:
    """Counts of rows written and event files rejected by a load."""

    users: int
    contents: int
    events: int
    refused_files: int


def append_event_files(
    change: Change, lines: DataFrame, load_ts: datetime
) -> tuple[int, int]:
    """Append all records from valid CSV files, including duplicates, and assign them new event ids.

    Invalid files are rejected entirely and recorded in ``refused_event_files`` with their validation errors. Returns
    the number of appended events and the number of rejected files.
    """
    records = read_records(lines)
    rejected_files = _find_rejected_files(
        change, records, change.read(flat.USERS), change.read(flat.CONTENTS)
    )
    return _append_events(change, records, rejected_files), _record_rejected_files(
        change, rejected_files, load_ts
    )


def load_flat(warehouse: Warehouse, raw_dir: str, load_ts: datetime) -> FlatLoadCounts:
    """Run ``load_tables`` on the CSV files in ``raw_dir``. Events are read and split once, and written twice.

    Raises ``MalformedCsv`` if the users or contents are not well-formed CSV, and ``ConstraintViolation`` if
    either contains an unparseable value. Both are raised before anything is written.
    """
    spark = warehouse.spark
    files = find_raw_files(spark, raw_dir)
    with ScratchDir(spark) as scratch:
        read_csv = partial(read_extract, spark, load_ts=load_ts, scratch=scratch)
        input_dfs = run_concurrently(
            spark,
            lambda: cast_strict(
                read_csv(files.users), schemas.USERS, flat.USERS.name, scratch
            ),
            lambda: cast_strict(
                read_csv(files.contents), schemas.CONTENTS, flat.CONTENTS.name, scratch
            ),
            lambda: _read_event_files(files.events, scratch),
        )
        return load_tables(warehouse, *input_dfs, load_ts)


def load_tables(
    warehouse: Warehouse,
    users: DataFrame,
    contents: DataFrame,
    records: DataFrame,
    load_ts: datetime,
) -> FlatLoadCounts:
    """Append typed users and contents and the event records from ``read_records``, then refresh the daily tables.

    Raises ``ConstraintViolation`` before anything is written if a user or content row has a null required field, or
    a key that is duplicated or already exists. This also prevents the same input from being loaded twice.
    """
    with warehouse.change() as change:
        change.create(*flat.TABLES)
        all_users = users.to(flat.USERS.schema).union(change.read(flat.USERS))
        all_contents = contents.to(flat.CONTENTS.schema).union(
            change.read(flat.CONTENTS)
        )
        *_, rejected_files = run_concurrently(
            change.spark,
            partial(
                enforce,
                all_users,
                [*USER_NOT_NULL_CHECKS, Unique(*flat.USERS.key)],
                flat.USERS.name,
            ),
            partial(
                enforce,
                all_contents,
                [*CONTENT_NOT_NULL_CHECKS, Unique(*flat.CONTENTS.key)],
                flat.CONTENTS.name,
            ),
            partial(
                _find_rejected_files,
                change,
                records,
                *map(_distinct_keys, (all_users, all_contents))
            ),
        )

        def append_dimension(table: Table, df: DataFrame) -> int:
            return change.append(
                table, df.withColumn("created_at", time_literal(load_ts))
            ).rows

        row_counts = run_concurrently(
            change.spark,
            partial(append_dimension, flat.USERS, users),
            partial(append_dimension, flat.CONTENTS, contents),
            partial(_append_events, change, records, rejected_files),
            partial(_record_rejected_files, change, rejected_files, load_ts),
        )
        refresh_flat_mart(change, load_ts)
        if not change.is_empty(flat.USER_DAYS):
            refresh_dau(change)
    counts = FlatLoadCounts(*row_counts)
    log.info("Load of %s: %s", load_ts, counts)
    return counts


def _read_event_files(path: str, scratch: ScratchDir) -> DataFrame:
    lines = read_lines(scratch.spark, path, scratch, split_lines)
    return bind_fields(lines, lines.filter("line_no = 1"))


def _distinct_keys(dimension: DataFrame) -> DataFrame:
    """Deduplicate the join keys of a dimension not yet checked for uniqueness, so the event join cannot fan out."""
    join_key = dimension.columns[0]
    return prepare_for_skew_join(dimension.select(join_key).distinct(), join_key)


def _find_rejected_files(
    change: Change, records: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    return change.hold(
        summarise_file_checks(check_records(records, users, contents)).filter(
            "NOT accepted"
        )
    )


def _append_events(change: Change, records: DataFrame, refused: DataFrame) -> int:
    events = cast_records(records.join(refused, "file_id", "left_anti"))
    with_lineage = events.withColumns(
        {"source": col("file_id").cast("string"), "source_row": col("line_no")}
    )
    return change.append(flat.EVENTS, with_lineage).rows


def _record_rejected_files(
    change: Change, refused: DataFrame, load_ts: datetime
) -> int:
    num_rejected = change.append(
        flat.REJECTED_FILES, refused.withColumn("load_ts", time_literal(load_ts))
    ).rows
    if num_rejected:
        sample_ids = [row.file_id for row in refused.take(MAX_LOGGED_REJECTIONS)]
        log.warning(
            "Refused %d event files, such as %s. All are in %s",
            num_rejected,
            sample_ids,
            flat.REJECTED_FILES.name,
        )
    return num_rejected
