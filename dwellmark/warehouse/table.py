"""Table definitions and their physical file layout."""

from calendar import monthrange
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    trunc,
)
from pyspark.sql.types import StructType

from dwellmark.schemas import LONG, schema
from dwellmark.sources.files import Folder

# Sentinel partition value for the directories of an unpartitioned table.
UNPARTITIONED = ""


class Grain(StrEnum):
    """The granularity of a table's date partitions."""

    DAY = "day"
    MONTH = "month"

    def period_of(self, day: date) -> str:
        """Return the partition value for ``day``: the partition's start date in ISO format."""
        return (day.replace(day=1) if self is Grain.MONTH else day).isoformat()

    def days_in(self, partition: str) -> list[date]:
        """Return all dates in a partition."""
        start_date = date.fromisoformat(partition)
        num_days = (
            monthrange(start_date.year, start_date.month)[1]
            if self is Grain.MONTH
            else 1
        )
        return [start_date + timedelta(days=offset) for offset in range(num_days)]

    def period_column(self, date_col: Column) -> Column:
        """Truncate ``date_col`` to the start date of its partition."""
        return trunc(date_col, "month") if self is Grain.MONTH else date_col


def newest_per(*key_cols: str) -> str:
    """Build a ``qualify`` predicate that keeps the most recently appended row for each key."""
    return f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY batch_id DESC) = 1"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        key: the primary key columns, which upserts match on.
        serial: the surrogate key column. Nulls in it are replaced with new unique values on write.
        time: the date or timestamp column used to partition and sort the data.
        grain: the partition granularity.
        qualify: for a merge-on-read table, the SQL window predicate that selects the current version of each row.
            The files of such a table have an extra batch_id column with the sequence number of the write.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    serial: str | None = None
    time: str | None = None
    grain: Grain | None = None
    qualify: str | None = None

    def day(self) -> Column:
        """Return the table's time column cast to a date."""
        return col(self.time).cast("date")

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the sorted distinct dates in ``df``. Dates have low cardinality, so they are safe to collect."""
        return sorted(day for (day,) in df.select(self.day()).distinct().collect())

    def on_days(self, days: Collection[date]) -> Column:
        """Build a filter for the given dates that supports Parquet predicate pushdown."""
        if not days:
            return lit(False)
        time_type = self.schema[self.time].dataType.simpleString()
        range_predicate = f"{self.time} >= {time_type} '{min(days)}' AND {self.time} < CAST(DATE '{max(days)}' + 1 AS {time_type})"
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return expr(f"{range_predicate} AND date({self.time}) IN ({date_literals})")

    def scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read all rows under ``paths``, including superseded versions."""
        file_schema = (
            schema(self.schema, batch_id=LONG) if self.qualify else self.schema
        )
        if not paths:
            # limit(0) lets the optimizer prune the empty relation from joins and unions.
            return spark.range(0).to(file_schema.toNullable()).limit(0)
        return spark.read.schema(file_schema).parquet(*paths)

    def current(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the current row versions using the ``qualify`` predicate."""
        return (
            df.withColumn("_qualifies", expr(self.qualify))
            .filter("_qualifies")
            .drop("_qualifies")
        )

    def write(
        self, df: DataFrame, path: str, last_key: int, batch_id: int
    ) -> "Written":
        """Write ``df`` to a new directory. Missing columns are null; new surrogate keys start above ``last_key``."""
        df = df.to(self.schema)
        if self.qualify:
            df = df.withColumn("batch_id", lit(batch_id).cast(LONG))
        partition_cols = [self.grain.value] if self.grain else []
        if self.grain:
            # Rebalancing coalesces small days into one task and splits skewed days across several. Each file in a
            # month partition then covers few days, so Parquet min/max statistics allow data skipping.
            df = (
                df.withColumns(
                    {
                        "_day": self.day(),
                        self.grain.value: self.grain.period_column(self.day()),
                    }
                )
                .hint("rebalance", "_day")
                .drop("_day")
                .sortWithinPartitions(*partition_cols, self.time)
            )
        if self.serial:
            # Each write task generates keys from its own range. No shuffle follows and only one attempt per
            # task is committed, so keys stay unique across task retries. The key space is large enough for
            # about a billion write tasks per table.
            generated_key = monotonically_increasing_id() + (last_key + 1)
            df = df.withColumn(self.serial, coalesce(self.serial, generated_key))
        df.write.partitionBy(*partition_cols).parquet(path)
        return Written(df.sparkSession, self, path)


@dataclass
class Written:
    """The output directory and statistics of a single write."""

    spark: SparkSession
    table: Table
    path: str

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self._totals["rows"]

    @property
    def last_key(self) -> int:
        """The highest surrogate key written, or 0 if there is none."""
        return self._totals["last_key"] if self.table.serial else 0

    def subfolders(self) -> dict[str, str]:
        """Map each non-empty partition to its subpath within the output directory."""
        if not self.table.grain:
            return {UNPARTITIONED: ""} if self.rows else {}
        partition_dirs = Folder(self.spark, self.path).matches(
            f"{self.table.grain.value}=*"
        )
        return {name.partition("=")[2]: f"/{name}" for name in partition_dirs}

    @cached_property
    def _totals(self) -> Row:
        written_df = self.spark.read.schema(self.table.schema).parquet(self.path)
        return written_df.selectExpr(
            "count(*) AS rows",
            f"coalesce(max({self.table.serial or 0}), 0) AS last_key",
        ).first()
