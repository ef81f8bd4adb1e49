"""Shared test data builders and assertion helpers. All generated data is synthetic."""

import csv
import random
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dwellmark.plans.sql import SqlRegistry
from dwellmark.schemas import INPUT_TABLES
from dwellmark.warehouse import Warehouse

STATEMENTS = SqlRegistry()
LOAD_1 = datetime(2026, 4, 1, 3)
LOAD_2 = datetime(2026, 4, 2, 3)
LOAD_3 = datetime(2026, 4, 3, 3)


def at(text):
    """Parse ``MM-DD hh:mm:ss`` as a timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def day(text):
    """Parse ``MM-DD`` as a date in 2026."""
    return date.fromisoformat(f"2026-{text}")


def arrow_table(name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(INPUT_TABLES[name]))


def table(spark, name, records):
    """Build a DataFrame from dicts using the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(arrow_table(name, records), INPUT_TABLES[name])


def texts(spark, values):
    """Build a DataFrame with a single string column, ``text``."""
    return spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))


def with_load_metadata(records, load_ts=LOAD_1):
    """Add ``line_no`` (in input order) and ``load_ts`` to each record, unless already set."""
    return [
        {"line_no": line_no, "load_ts": load_ts, **record}
        for line_no, record in enumerate(records)
    ]


def raw_event(event_id="e1", **fields):
    keys = {"user_id": "1", "content_id": "10", "session_id": "s"}
    return {
        "event_id": event_id,
        "event_ts": "2026-03-02 10:00:00",
        "event_type": "view",
        **keys,
        **fields,
    }


def event(time, event_type="click", user_id=1, content_id=10, session_id="s", **fields):
    event_ts = at(time) if isinstance(time, str) else time
    keys = {"user_id": user_id, "content_id": content_id, "session_id": session_id}
    return {
        "event_ts": event_ts,
        "event_date": event_ts.date(),
        "event_type": event_type,
        **keys,
        **fields,
    }


def with_event_ids(records):
    return [
        {"event_id": event_id, **record}
        for event_id, record in enumerate(records, start=1)
    ]


def make_events_df(spark, records):
    return table(spark, "fact_user_events", with_event_ids(records))


def random_events(count, seed, days=12, users=12, contents=8):
    """Generate events with timestamp ties, exact 30-minute gaps, midnight crossings and skew (1/3 from one user)."""
    rng = random.Random(seed)
    types = (
        ["impression"] * 5
        + ["click"] * 3
        + ["view_start", "view_end"] * 2
        + ["like", "bookmark", "share", "Click"]
    )
    records = []
    for _ in range(count):
        offset = timedelta(
            days=rng.randrange(days),
            minutes=10 * rng.randrange(24),
            microseconds=rng.choice([0, 0, 1]),
        )
        records.append(
            event(
                at("03-02 23:00:00") + offset,
                rng.choice(types),
                user_id=1 if rng.random() < 1 / 3 else rng.randint(2, users),
                content_id=rng.choice([None, 1, 1, 1, *range(1, contents + 1)]),
                session_id=rng.choice(["a", "a", "b", "unknown_session"]),
                dwell_seconds=rng.choice([None, 0, -3, 7, 45, 2**31 - 1]),
                device_type=rng.choice([None, "mobile", "tv"]),
                referrer=rng.choice([None, "", "home", "Home"]),
            )
        )
    return with_event_ids(records + rng.sample(records, count // 10))


def rows(df, *columns):
    """Collect rows as tuples in result order. Uses Arrow to avoid time zone conversion of timestamps."""
    result = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns)))


def row_counts(df, *columns):
    return Counter(rows(df, *columns))


def connect_duckdb(data_dir=None, **tables):
    """Open a DuckDB connection over the input tables in ``data_dir``, or over tables given as lists of dicts."""
    connection = duckdb.connect()
    for name in INPUT_TABLES if data_dir else ():
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, records in tables.items():
        connection.from_arrow(arrow_table(name, records)).create(name)
    return connection


def assert_matches_sql(df, connection, name, statements=STATEMENTS, ordered=False):
    """Assert that ``df`` matches the named SQL statement's result, comparing only the columns the SQL returns."""
    cursor = connection.execute(statements[name])
    actual = rows(df, *(column[0] for column in cursor.description))
    expected = cursor.fetchall()
    assert actual == expected if ordered else Counter(actual) == Counter(expected)


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet from lists of dicts. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(path, records, columns=None):
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        fieldnames = columns or list(
            dict.fromkeys(name for record in records for name in record)
        )
        writer = csv.DictWriter(file, fieldnames, lineterminator="\n")
        writer.writeheader()
        writer.writerows(records)


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


class CrashingWarehouse(Warehouse):
    """Warehouse at the same path that raises ``SimulatedCrash`` just before or after a commit to ``table``."""

    def __init__(self, warehouse, table, after_commit=False):
        super().__init__(warehouse.spark, warehouse.path)
        self._table = table
        self._after_commit = after_commit

    def commit(self, change):
        should_crash = self._table.name in change.changed_tables()
        if self._after_commit or not should_crash:
            super().commit(change)
        if should_crash:
            raise SimulatedCrash
