"""Jobs that load extracts into a star schema warehouse.

A load writes the user, content and event type dimensions, and then the facts. Both steps are atomic and
idempotent, so a load that fails at any point can be completed by rerunning it.
"""

import logging
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from enum import StrEnum
from functools import partial
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from dwellmark.functions.times import time_literal
from dwellmark.operators import constraints
from dwellmark.operators.cleaning import clean_contents, clean_events, clean_users
from dwellmark.operators.dimensions import (
    build_required_event_types,
    resolve_surrogate_keys,
    build_standard_event_types,
)
from dwellmark.operators.merging import filter_new_rows
from dwellmark.operators.quality import (
    ConstraintViolation,
    ValidationResult,
    Rule,
    validate_batch,
)
from dwellmark.runtime import (
    ScratchDir,
    map_concurrently,
    iter_prefetched,
    run_concurrently,
)
from dwellmark.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from dwellmark.sources.csv_files import Extracts, find_raw_files, read_extract
from dwellmark.warehouse import Change, Snapshot, Table, Warehouse, star

log = logging.getLogger(__name__)

# Target tables of the three extracts, in extract order.
_TARGET_TABLES = (star.USERS, star.CONTENTS, star.FACTS)


class Status(StrEnum):
    """Outcome of a table write. Once a write is rejected, the remaining writes are skipped."""

    WRITTEN = "written"
    REFUSED = "refused"
    SKIPPED = "skipped"


@dataclass
class StageCounts:
    """Row counts for one table at each stage of a load."""

    table_name: str
    status: Status = Status.SKIPPED
    raw_rows: int = 0
    cleaned_rows: int = 0
    offered_rows: int = 0
    inserted_rows: int = 0
    stored_rows: int = 0

    def offer(self, validation: ValidationResult) -> None:
        """Record the number of rows submitted for writing, and raise if any violate a constraint."""
        self.offered_rows = validation.rows
        if validation.violations:
            self.status = Status.REFUSED
        validation.require_clean(self.table_name)

    def confirm(self, inserted_count: int) -> None:
        """Mark the write as committed and update the row counts."""
        self.status = Status.WRITTEN
        self.inserted_rows = inserted_count
        self.stored_rows += inserted_count


@dataclass(frozen=True)
class LoadConstraints:
    """Constraints that incoming rows must satisfy for each of the four writes."""

    users: Sequence[Rule] = ()
    contents: Sequence[Rule] = ()
    event_types: Sequence[Rule] = ()
    facts: Sequence[Rule] = ()


# Cleaning and key lookup already guarantee non-null, unique keys and referential integrity, so only check lengths.
LENGTH_CONSTRAINTS = LoadConstraints(
    constraints.USER_LENGTH_CHECKS,
    constraints.CONTENT_LENGTH_CHECKS,
    constraints.EVENT_TYPE_LENGTH_CHECKS,
    constraints.FACT_LENGTH_CHECKS,
)


def create_star_schema(warehouse: Warehouse, at: datetime) -> None:
    """Create any missing star tables and seed any missing standard event types."""
    with warehouse.change() as change:
        change.create(*star.TABLES)
        _add_event_types(change, build_standard_event_types(change.spark), at)


def upsert_users(change: Change, users: DataFrame, load_ts: datetime) -> int:
    """Upsert cleaned users, preserving existing surrogate keys. Return the dimension's row count."""
    return _upsert_dimension(change, star.USERS, "is_active", users, load_ts)


def upsert_contents(change: Change, contents: DataFrame, load_ts: datetime) -> int:
    """Upsert cleaned contents, preserving existing surrogate keys. Return the dimension's row count."""
    return _upsert_dimension(change, star.CONTENTS, "is_published", contents, load_ts)


def register_event_types(change: Change, events: DataFrame, at: datetime) -> int:
    """Insert missing standard and observed event types, assigning keys in code order. Return the inserted count."""
    return _add_event_types(change, build_required_event_types(events), at)


def with_surrogate_keys(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """Add the three surrogate keys to the events, dropping those with no match in the stored dimensions."""
    return resolve_surrogate_keys(
        events, *map(snapshot.read, (star.USERS, star.CONTENTS, star.EVENT_TYPES))
    )


def insert_facts(
    change: Change, events: DataFrame, existing_ids: DataFrame | None = None
) -> int:
    """Append the keyed events whose ID is new, using load_ts as created_at. Return the inserted count.

    IDs are checked across all monthly partitions, because a redelivered event can have a different date. On conflict
    the existing row is kept. If the IDs that may already exist are known, pass ``existing_ids`` to skip the scan.
    """
    new_events = filter_new_rows(
        events,
        change.read(star.FACTS) if existing_ids is None else existing_ids,
        star.FACTS.key,
    )
    return change.append(
        star.FACTS, new_events.withColumnRenamed("load_ts", "created_at")
    ).rows


def load_star(
    warehouse: Warehouse, raw_dir: str, load_ts: datetime
) -> list[StageCounts]:
    """Load the CSV files in a raw directory, creating the star tables first if needed."""
    with ScratchDir(warehouse.spark) as scratch:
        return _write_staged_files(
            warehouse, _stage_files(scratch, raw_dir, load_ts), load_ts
        )


def load_backlog(warehouse: Warehouse, raw_dirs: Mapping[datetime, str]) -> DataFrame:
    """Load several raw directories, keyed by load time, oldest first. Return their ``StageCounts`` with load_ts.

    The next load is read and cleaned while the current one is being written.
    """

    def stage_load(scratch: ScratchDir, load_ts: datetime) -> list[_StagedExtract]:
        return _stage_files(scratch, raw_dirs[load_ts], load_ts)

    with closing(
        iter_prefetched(warehouse.spark, stage_load, sorted(raw_dirs))
    ) as loads:
        report_rows = [
            {
                **asdict(counts),
                "load_ts": load_ts.isoformat(),
                "status": counts.status.value,
            }
            for load_ts, staged in loads
            for counts in _write_staged_files(warehouse, staged, load_ts)
        ]
    column_types = {
        field.name: LONG if field.type is int else STRING
        for field in fields(StageCounts)
    }
    report_schema = schema(load_ts=STRING, **column_types)
    report_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(report_rows, to_arrow_schema(report_schema)), report_schema
    )
    return report_df.withColumn("load_ts", col("load_ts").cast(TIMESTAMP_NTZ))


def load_extracts(
    warehouse: Warehouse,
    extracts: Extracts,
    load_ts: datetime,
    rules: LoadConstraints = LENGTH_CONSTRAINTS,
) -> list[StageCounts]:
    """Clean and write one set of extracts, and return the row counts for users, contents and facts.

    Any constraint violation rejects that table's entire write and stops the load. Earlier writes are not rolled back.
    """
    with ScratchDir(warehouse.spark) as scratch:
        staged = map_concurrently(
            warehouse.spark,
            lambda args: _stage_extract(scratch, rules, *args),
            zip(_TARGET_TABLES, extracts),
        )
        return _write_staged_extracts(warehouse, staged, load_ts, rules)


@dataclass(frozen=True)
class _StagedExtract:
    """A cleaned extract with its validation result and row counts."""

    rows: DataFrame
    inspection: ValidationResult
    counts: StageCounts


def _stage_files(
    scratch: ScratchDir, raw_dir: str, load_ts: datetime
) -> list[_StagedExtract]:
    def stage_file(table: Table, path: str) -> _StagedExtract:
        with ScratchDir(scratch.spark) as read_scratch:
            return _stage_extract(
                scratch,
                LENGTH_CONSTRAINTS,
                table,
                read_extract(scratch.spark, path, load_ts, read_scratch),
            )

    return map_concurrently(
        scratch.spark,
        lambda args: stage_file(*args),
        zip(_TARGET_TABLES, find_raw_files(scratch.spark, raw_dir)),
    )


def _stage_extract(
    scratch: ScratchDir, rules: LoadConstraints, table: Table, raw_df: DataFrame
) -> _StagedExtract:
    clean_fn, dimension_rules = {
        star.USERS.name: (clean_users, rules.users),
        star.CONTENTS.name: (clean_contents, rules.contents),
        star.FACTS.name: (clean_events, rules.event_types),
    }[table.name]
    cleaned_df, raw_count = run_concurrently(
        scratch.spark, lambda: scratch.hold(clean_fn(raw_df)), raw_df.count
    )
    validation = validate_batch(cleaned_df, dimension_rules)
    return _StagedExtract(
        cleaned_df,
        validation,
        StageCounts(table.name, raw_rows=raw_count, cleaned_rows=validation.rows),
    )


def _write_staged_files(
    warehouse: Warehouse, staged: Sequence[_StagedExtract], load_ts: datetime
) -> list[StageCounts]:
    if warehouse.snapshot().is_empty(star.EVENT_TYPES):
        create_star_schema(warehouse, load_ts)
    return _write_staged_extracts(warehouse, staged, load_ts, LENGTH_CONSTRAINTS)


def _write_staged_extracts(
    warehouse: Warehouse,
    staged: Sequence[_StagedExtract],
    load_ts: datetime,
    rules: LoadConstraints,
) -> list[StageCounts]:
    users, contents, events = staged
    try:
        _write_dimensions(warehouse, users, contents, events, load_ts)
        _write_facts(warehouse, events, rules.facts)
    except ConstraintViolation as exc:
        log.warning("The load of %s ends early. %s", load_ts, exc)
    report = [extract.counts for extract in staged]
    for counts in report:
        log.info(
            "Load of %s: %s",
            load_ts,
            " ".join(f"{name}={value}" for name, value in asdict(counts).items()),
        )
    return report


def _write_dimensions(
    warehouse: Warehouse,
    users: _StagedExtract,
    contents: _StagedExtract,
    events: _StagedExtract,
    at: datetime,
) -> None:
    """Write the dimensions concurrently. If one failed validation, write only those before it and then raise."""
    writes = (
        (users, upsert_users),
        (contents, upsert_contents),
        (events, register_event_types),
    )
    valid_writes = takewhile(lambda write: not write[0].inspection.violations, writes)
    with warehouse.change() as change:
        count_tasks = [change.base.read(table).count for table in _TARGET_TABLES]
        write_tasks = [
            partial(write_fn, change, extract.rows, at)
            for extract, write_fn in valid_writes
        ]
        row_counts = iter(run_concurrently(change.spark, *count_tasks, *write_tasks))
    for extract in (users, contents, events):
        extract.counts.stored_rows = next(row_counts)
    for extract in (users, contents):
        extract.counts.offer(extract.inspection)
        extract.counts.confirm(next(row_counts) - extract.counts.stored_rows)
    events.inspection.require_clean(star.EVENT_TYPES.name)


def _write_facts(
    warehouse: Warehouse, events: _StagedExtract, rules: Sequence[Rule]
) -> None:
    with warehouse.change() as change:
        keyed_events = change.hold(with_surrogate_keys(change, events.rows))
        events.counts.offer(validate_batch(keyed_events, rules))
        inserted_count = insert_facts(change, keyed_events)
    events.counts.confirm(inserted_count)


def _upsert_dimension(
    change: Change, table: Table, flag_col: str, df: DataFrame, load_ts: datetime
) -> int:
    audit_ts = time_literal(load_ts)
    updates = df.withColumns(
        {flag_col: lit(True), "created_at": audit_ts, "updated_at": audit_ts}
    )
    return change.upsert(
        table, updates, keep=(table.serial, flag_col, "created_at")
    ).rows


def _add_event_types(change: Change, event_types: DataFrame, at: datetime) -> int:
    missing_types = event_types.join(
        change.read(star.EVENT_TYPES), "event_type_code", "left_anti"
    )
    new_rows = missing_types.withColumn("created_at", time_literal(at))
    return change.append(star.EVENT_TYPES, new_rows.orderBy("event_type_code")).rows
