"""Helpers for materializing intermediate results and running Spark jobs concurrently."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from itertools import chain, pairwise
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dwellmark.sources.files import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def shared_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate data, which must be accessible to every executor."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


class ScratchDir:
    """A private folder under ``spark.checkpoint.dir``.

    Used in a ``with`` block it is removed at the block's end, otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = TemporaryFolder(spark, shared_root(spark))
        self._held: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.discard()

    def new_path(self) -> str:
        """Return a unique, unused path inside the directory."""
        return self._folder.child(self._folder.reserve())

    def hold(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, so the result survives executor loss.

        Besides truncating lineage, this helps downstream joins. Spark gets accurate size statistics for choosing a
        broadcast join, and can split skewed partitions, which it does not do when one side comes directly from an
        aggregation.
        """
        name = self._folder.reserve()
        df.write.parquet(self._folder.child(name), compression=compression)
        materialized_df = self.spark.read.schema(df.schema).parquet(
            self._folder.child(name)
        )
        self._held[materialized_df] = name
        return materialized_df

    def release(self, *frames: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``hold``. They must not be read afterwards."""
        for df in frames:
            self._folder.remove(self._held.pop(df))

    def replace(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize a loop's next state, which may depend on ``previous_df``, then release ``previous_df``."""
        materialized_df = self.hold(next_df)
        self.release(previous_df)
        return materialized_df


def materialize(df: DataFrame) -> DataFrame:
    """Like ``ScratchDir.hold``, but keep the files until the application ends, for lazy results that depend on them."""
    return ScratchDir(df.sparkSession).hold(df)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Use before work far costlier than the read."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item as independent, concurrent Spark jobs, so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def iter_prefetched(
    spark: SparkSession,
    prepare: Callable[[ScratchDir, Item], Result],
    items: Iterable[Item],
) -> Iterator[tuple[Item, Result]]:
    """Yield each item with its ``prepare`` result while prefetching the next in the background.

    An item's ``ScratchDir`` is deleted when the next item is requested. An exception from ``prepare`` is raised when
    iteration reaches the item that failed.
    """
    with ExitStack() as stack, ThreadPoolExecutor(2) as pool:

        def submit_item(item: Item) -> tuple:
            scratch = stack.enter_context(ScratchDir(spark))
            return (
                item,
                scratch,
                pool.submit(inheritable_thread_target(spark)(prepare), scratch, item),
            )

        for (item, scratch, future), _ in pairwise(
            chain(map(submit_item, items), [None])
        ):
            with scratch:
                yield item, future.result()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each job's shuffle files when it ends instead of waiting for garbage collection.

    A chain of materialized steps then needs disk space only for its largest step rather than for all steps combined.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Eagerly cache ``frames`` for reuse by any plan that contains them, and unpersist them on exit."""
    try:
        map_concurrently(
            frames[0].sparkSession, lambda df: df.persist().count(), frames
        )
        yield
    finally:
        for df in frames:
            df.unpersist()
