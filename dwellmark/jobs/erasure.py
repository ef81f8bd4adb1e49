"""Erase users by writing a new copy of the warehouse that excludes their data.

Rewriting tables in place would leave their rows in superseded directories, orphaned files from interrupted jobs and
streaming state, so the retained data is written to a new directory instead. The source warehouse is not modified:
point readers and load jobs at the new one, then delete the source. The data is only destroyed by that last step.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from dwellmark.functions.times import time_literal
from dwellmark.jobs.marts import refresh_dau
from dwellmark.jobs.quarantine import QUARANTINED_EVENTS, SCREENED_SESSIONS
from dwellmark.jobs.sketches import USER_SKETCHES, VIEWER_SKETCHES
from dwellmark.operators.dimensions import with_event_type
from dwellmark.operators.marts import content_daily, content_daily_star
from dwellmark.operators.merging import union_all
from dwellmark.operators.sketches import daily_user_sketches, daily_viewer_sketches
from dwellmark.runtime import map_concurrently
from dwellmark.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from dwellmark.warehouse import (
    Change,
    ConcurrentChange,
    Snapshot,
    Table,
    Warehouse,
    flat,
    star,
)

ERASURES = Table(
    "erasures", schema(erased_at=TIMESTAMP_NTZ, table_name=STRING, removed_rows=LONG)
)

_SUMMARY_BUILDERS: dict[Table, Callable[[Snapshot], DataFrame]] = {
    flat.MART: lambda snapshot: content_daily(snapshot.read(flat.EVENTS)),
    flat.SLIM_MART: lambda snapshot: content_daily(snapshot.read(flat.EVENTS)),
    USER_SKETCHES: lambda snapshot: daily_user_sketches(snapshot.read(flat.EVENTS)),
    VIEWER_SKETCHES: lambda snapshot: daily_viewer_sketches(snapshot.read(flat.EVENTS)),
    star.MART: lambda snapshot: content_daily_star(
        with_event_type(*map(snapshot.read, (star.FACTS, star.EVENT_TYPES)))
    ),
}
_RECORD_TABLES = (
    flat.EVENTS,
    flat.REJECTED_FILES,
    QUARANTINED_EVENTS,
    SCREENED_SESSIONS,
    star.FACTS,
    ERASURES,
)


def erase_users(
    source: Warehouse, users: DataFrame, target: Warehouse, at: datetime
) -> dict[str, int]:
    """Copy a flat or star warehouse to the empty ``target``, excluding ``users`` (user_id) and all their events.

    All other rows keep their values and keys, and surrogate keys are never reused. Existing marts, sketches and DAU
    tables are recomputed from the remaining events, so rows derived only from erased users are dropped. Rejected
    requests are not copied, because their bodies may reference any user. Streaming tables and checkpoints are not
    copied either: restart those streams with new landing directories.

    Returns the number of rows removed per table, which is also appended to ``ERASURES``. Unknown, duplicate and null
    ids are harmless. The target is committed atomically, so an interrupted run can be retried with the same arguments.

    Raises ``FileExistsError`` if the target already contains a warehouse, and ``ConcurrentChange`` if the source is
    modified during the run.
    """
    snapshot = source.snapshot()
    if not snapshot.version:
        raise FileNotFoundError(f"{source.path} holds no warehouse")
    if target.snapshot().version:
        raise FileExistsError(f"{target.path} holds a warehouse already")
    with target.change() as change:
        _copy_retained_rows(snapshot, users, change)
        _summarise_again(snapshot, change, at)
        removed_counts = change.hold(_count_removed_rows(snapshot, change))
        change.append(
            ERASURES, removed_counts.withColumn("erased_at", time_literal(at))
        )
        report = dict(sorted(removed_counts.collect()))
        if source.snapshot().version != snapshot.version:
            raise ConcurrentChange(
                f"Another job changed {source.path}, and its successor would lack that change"
            )
    return report


def _copy_retained_rows(snapshot: Snapshot, users: DataFrame, change: Change) -> None:
    is_star = star.FACTS.name in snapshot.table_names()
    erased_keys = {
        "user_id": change.hold(users.select(col("user_id").cast(LONG)).distinct())
    }
    if is_star:
        erased_users = snapshot.read(star.USERS).join(
            erased_keys["user_id"], "user_id", "left_semi"
        )
        erased_keys["user_sk"] = change.hold(erased_users.select("user_sk"))

    def copy_table(table: Table) -> None:
        df = snapshot.read(table)
        for join_key, keys_df in erased_keys.items():
            if join_key in table.schema.names:
                df = df.join(keys_df, join_key, "left_anti")
        change.create(table, last_key=snapshot.last_key(table))
        change.append(table, df)

    dimensions = star.DIMENSIONS if is_star else (flat.USERS, flat.CONTENTS)
    map_concurrently(
        change.spark,
        copy_table,
        [
            table
            for table in (*dimensions, *_RECORD_TABLES)
            if table.name in snapshot.table_names()
        ],
    )


def _summarise_again(snapshot: Snapshot, change: Change, at: datetime) -> None:
    def rebuild_summary(table: Table) -> None:
        df = _SUMMARY_BUILDERS[table](change).withColumn("updated_at", time_literal(at))
        if "created_at" in table.schema.names:
            df = df.join(
                snapshot.read(table).select(*table.key, "created_at"),
                list(table.key),
                "left",
            )
            df = df.withColumn("created_at", coalesce("created_at", "updated_at"))
        change.append(table, df)

    map_concurrently(
        change.spark,
        rebuild_summary,
        [table for table in _SUMMARY_BUILDERS if not snapshot.is_empty(table)],
    )
    if not snapshot.is_empty(flat.DAU):
        refresh_dau(change)
    change.create(
        *(
            table
            for table in (*flat.TABLES, *_SUMMARY_BUILDERS)
            if table.name in snapshot.table_names()
        )
    )


def _count_removed_rows(snapshot: Snapshot, change: Change) -> DataFrame:
    """Return removed_rows per table_name, ignoring rows added by rebuilding a stale summary table."""
    source_dfs = {
        name: snapshot.read(name) for name in snapshot.table_names() - {ERASURES.name}
    }
    retained_dfs = {
        name: change.read(name) for name in change.table_names() & source_dfs.keys()
    }
    for table in (*_SUMMARY_BUILDERS, flat.USER_DAYS, flat.DAU):
        if table.name in retained_dfs:
            retained_dfs[table.name] = change.read(
                table, matching=source_dfs[table.name].select(*table.key)
            )
    signed_counts = (
        df.select(lit(name).alias("table_name"), (sign * count("*")).alias("size"))
        for dfs, sign in ((source_dfs, 1), (retained_dfs, -1))
        for name, df in dfs.items()
    )
    return (
        union_all(signed_counts)
        .groupBy("table_name")
        .agg(F.sum("size").alias("removed_rows"))
    )
