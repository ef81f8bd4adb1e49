"""Transactional storage for a directory of Parquet tables, backed by a commit log.

Spark cannot atomically overwrite or append to a Parquet directory. Each write therefore goes to a new directory and
becomes visible only once a numbered commit file references it. A job that fails before committing leaves only
orphaned directories, which readers ignore.
"""

import json
import sys
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from dwellmark.operators.merging import null_safe_join, union_all, upsert_rows
from dwellmark.runtime import ScratchDir
from dwellmark.sources.files import Folder
from dwellmark.warehouse.table import UNPARTITIONED, Table, Written


class ConcurrentChange(RuntimeError):
    """Raised on a write conflict between two transactions. The later one commits nothing and can be retried."""


@dataclass(frozen=True)
class CommitEntry:
    """Commit log metadata for a single table write.

    Attributes:
        folders: the directory of each partition written, relative to the warehouse root.
        replaces: the partitions that this write overwrites. ``UNPARTITIONED`` means the whole table.
        adopted: the path of an external Parquet dataset used as the table's initial data.
        last_key: the table's highest surrogate key so far, if known.
    """

    table: str
    schema: str
    qualify: str | None
    folders: dict[str, str] = field(default_factory=dict)
    replaces: Sequence[str] = ()
    adopted: str | None = None
    last_key: int | None = 0


class Snapshot:
    """A view of all warehouse tables as of commit ``version``, isolated from later commits.

    ``batches`` maps each stream to its last committed batch id.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        version: int,
        writes: Iterable[CommitEntry],
        batches: dict[str, int],
    ):
        self.spark = warehouse.spark
        self.version = version
        self.writes = list(writes)
        self.batches = dict(batches)
        self._folder = warehouse.folder

    def table_names(self) -> set[str]:
        """Return the names of all existing tables."""
        return {entry.table for entry in self.writes}

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has no data files."""
        return not self.folders(table)

    def folders(self, table: Table) -> list[tuple[str, str]]:
        """Return (partition, path) for each of the table's active data directories."""
        return list(self._folders_of(self._newest_first(table.name)))

    def read(
        self,
        table: Table | str,
        days: Collection[date] | None = None,
        since: date | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to ``days`` or to dates from ``since`` onward, with partition pruning.

        If ``matching`` is given, apply a null-safe semi join against it on all of its columns.
        """
        if isinstance(table, str):
            latest_entry = next(self._newest_first(table))
            table = Table(
                table,
                StructType.fromJson(json.loads(latest_entry.schema)),
                qualify=latest_entry.qualify,
            )
        folders, predicate = self.folders(table), lit(True)
        if days is not None:
            partitions = {UNPARTITIONED, *map(table.grain.period_of, days)}
            folders = [
                (partition, path)
                for partition, path in folders
                if partition in partitions
            ]
            predicate &= table.on_days(days)
        if since is not None:
            min_partition = table.grain.period_of(since)
            folders = [
                (partition, path)
                for partition, path in folders
                if partition == UNPARTITIONED or partition >= min_partition
            ]
            predicate &= table.day() >= expr(f"DATE '{since}'")
        df = self._scan(table, folders).filter(predicate)
        if matching is not None:
            df = null_safe_join(df, matching, matching.columns, "left_semi")
        if not table.qualify:
            return df
        has_updates = len(folders) > len(dict(folders))
        return (table.current(df) if has_updates else df).drop("batch_id")

    def rows_above(self, table: Table, watermark: int) -> DataFrame:
        """Return the rows whose surrogate key is greater than ``watermark``, skipping older directories."""
        recent_entries = takewhile(
            lambda entry: entry.last_key is None or entry.last_key > watermark,
            self._newest_first(table.name),
        )
        return self._scan(table, self._folders_of(recent_entries)).filter(
            col(table.serial) > watermark
        )

    def added_since(self, base_snapshot: "Snapshot", table: Table) -> DataFrame:
        """Return the rows written to the table after ``base_snapshot``."""
        new_entries = (
            entry
            for entry in reversed(self.writes[len(base_snapshot.writes) :])
            if entry.table == table.name
        )
        return self._scan(table, self._folders_of(new_entries))

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key the table has ever held, or 0 if there is none."""
        max_key = self._noted_key(table)
        if max_key is None and table.serial:
            max_key = max(self.read(table).agg(F.max(table.serial)).first()[0] or 0, 0)
        return max_key or 0

    def _noted_key(self, table: Table) -> int | None:
        return next((entry.last_key for entry in self._newest_first(table.name)), 0)

    def _scan(self, table: Table, folders: Iterable[tuple[str, str]]) -> DataFrame:
        # Scan external datasets separately: Spark's partition discovery cannot combine their layout with ours.
        paths = {path for _, path in folders}
        external_paths = paths & {entry.adopted for entry in self.writes}
        return union_all(
            table.scan(self.spark, path_group)
            for path_group in [sorted(paths - external_paths), *zip(external_paths)]
        )

    def _newest_first(self, table_name: str) -> Iterator[CommitEntry]:
        return (entry for entry in reversed(self.writes) if entry.table == table_name)

    def _folders_of(
        self, entries_newest_first: Iterable[CommitEntry]
    ) -> Iterator[tuple[str, str]]:
        overwritten = set()
        for entry in takewhile(
            lambda _: UNPARTITIONED not in overwritten, entries_newest_first
        ):
            if entry.adopted:
                yield UNPARTITIONED, entry.adopted
            for partition in sorted(entry.folders.keys() - overwritten):
                yield partition, self._folder.child(entry.folders[partition])
            overwritten.update(entry.replaces)


class Change(Snapshot):
    """A transaction whose writes are committed atomically. Reads within it see its own uncommitted writes."""

    def __init__(self, warehouse: "Warehouse", base: Snapshot, scratch: ScratchDir):
        super().__init__(warehouse, base.version, base.writes, base.batches)
        self.base = base
        self._scratch = scratch

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse until the transaction ends."""
        return self._scratch.hold(df)

    def create(self, *tables: Table, last_key: int = 0) -> None:
        """Create each table, empty, if it does not exist. Its surrogate keys will start above ``last_key``."""
        for table in tables:
            if table.name not in self.table_names():
                self._record(table, last_key=last_key)

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet data as an empty table's initial contents. It is never copied or modified."""
        if not self.is_empty(table) or table.qualify:
            raise ValueError(
                f"{table.name} has rows already, or is updated by appending"
            )
        self._record(table, adopted=Folder(self.spark, path).path, last_key=None)

    def append(self, table: Table, df: DataFrame) -> Written:
        """Append ``df`` to the table."""
        return self._write(table, df, ())

    def rewrite(
        self, table: Table, df: DataFrame, days: Collection[date] | None = None
    ) -> Written:
        """Overwrite the whole table with ``df``, or only the given ``days``, which must cover whole partitions."""
        if days is None:
            return self._write(table, df, [UNPARTITIONED])
        partitions = sorted(set(map(table.grain.period_of, days)))
        if UNPARTITIONED in dict(self.folders(table)) or set(days) != set().union(
            *map(table.grain.days_in, partitions)
        ):
            raise ValueError(
                f"These days of {table.name} do not have folders of their own"
            )
        return self._write(table, df, partitions)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        if not self.is_empty(table):
            self._record(table, replaces=[UNPARTITIONED], last_key=self.last_key(table))

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keep: Sequence[str] = (),
        days: Collection[date] | None = None,
    ) -> Written:
        """Upsert ``df`` on the table's key, preserving the existing values of the columns in ``keep``.

        If ``days`` lists the dates present in ``df``, only those partitions are read and rewritten.
        """
        if not self.is_empty(table):
            df = upsert_rows(
                self.read(table, days), df.to(table.schema), table.key, keep
            )
        return self.rewrite(table, df, days)

    def last_key(self, table: Table) -> int:
        """Return ``Snapshot.last_key``, recording it in the commit if it required a scan of external data."""
        max_key = super().last_key(table)
        if table.serial and self._noted_key(table) is None:
            self._record(table, last_key=max_key)
        return max_key

    def changed_tables(self) -> set[str]:
        """Return the names of the tables modified by this transaction."""
        return {entry.table for entry in self.writes[len(self.base.writes) :]}

    def _write(self, table: Table, df: DataFrame, replaces: Sequence[str]) -> Written:
        last_key = self.last_key(table)
        batch_id = sum(1 for _ in self._newest_first(table.name))
        output_dir = self._folder.reserve(f"{table.name}/{batch_id:06d}-")
        result = table.write(df, self._folder.child(output_dir), last_key, batch_id)
        folders = {
            partition: output_dir + subpath
            for partition, subpath in result.subfolders().items()
        }
        if folders or replaces or not batch_id:
            self._record(
                table,
                folders=folders,
                replaces=replaces,
                last_key=max(last_key, result.last_key),
            )
        return result

    def _record(self, table: Table, **entry_fields) -> None:
        self.writes.append(
            CommitEntry(table.name, table.schema.json(), table.qualify, **entry_fields)
        )


class Warehouse:
    """The tables stored under ``path``. Each table should have one writer at a time; readers need no coordination."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self._markers = Folder(spark, f"{self.path}/_commits")
        self._known = Snapshot(self, 0, [], {})

    def snapshot(self) -> Snapshot:
        """Return a snapshot as of the latest commit."""
        cached = self._known
        snapshot = Snapshot(self, cached.version, cached.writes, cached.batches)
        while self._markers.has(filename := _next_commit_filename(snapshot)):
            commit_data = json.loads(self._markers.read_text(filename))
            snapshot.version += 1
            snapshot.writes += (
                CommitEntry(**entry | {"schema": sys.intern(entry["schema"])})
                for entry in commit_data["writes"]
            )
            snapshot.batches |= commit_data["batches"]
        self._known = snapshot
        return snapshot

    def read(
        self, table: Table | str, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a table from the latest snapshot. See ``Snapshot.read``."""
        return self.snapshot().read(table, days)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction that commits atomically on exit. Nothing is committed if the block raises."""
        with ScratchDir(self.spark) as scratch:
            change = Change(self, self.snapshot(), scratch)
            yield change
            self.commit(change)

    def commit(self, change: Change) -> None:
        """Write the transaction's commit file under the next available version number."""
        base_entry_count = len(change.base.writes)
        commit_data = {
            "writes": [asdict(entry) for entry in change.writes[base_entry_count:]],
            "batches": dict(change.batches.items() - change.base.batches.items()),
        }
        while any(commit_data.values()):
            latest = self.snapshot()
            if conflicts := change.changed_tables() & {
                entry.table for entry in latest.writes[base_entry_count:]
            }:
                raise ConcurrentChange(
                    f"Another job changed {', '.join(sorted(conflicts))} in {self.path}"
                )
            if self._markers.publish_text(
                _next_commit_filename(latest), json.dumps(commit_data)
            ):
                return


def _next_commit_filename(snapshot: Snapshot) -> str:
    return f"{snapshot.version + 1:012d}.json"
