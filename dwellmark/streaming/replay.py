"""Replay historical data through a streaming job in its original order, e.g. for a backfill."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from dwellmark.runtime import ScratchDir
from dwellmark.sources.files import Folder

# Caps the batch size, so a longer history produces more batches rather than larger ones.
SPLITS_PER_CORE = 4


def replay_in_order(
    history_df: DataFrame,
    order_by: Sequence[str],
    start_query: Callable[[DataFrame], StreamingQuery],
    min_batches: int = 3,
) -> None:
    """Replay ``history_df`` in ordered batches, running the query from ``start_query`` to completion on each.

    Spark's file source orders files by modification time, which is unrelated to the row order of a stored table.
    Use this for jobs whose result depends on arrival order.
    """
    spark = history_df.sparkSession
    num_splits = max(history_df.rdd.getNumPartitions(), 1)
    num_cores = spark.sparkContext.defaultParallelism
    files_per_batch = min(num_splits, num_cores * SPLITS_PER_CORE)
    num_batches = max(min_batches, math.ceil(num_splits / files_per_batch))
    partitioned_df = history_df.repartitionByRange(
        num_batches * files_per_batch, *order_by
    )
    with ScratchDir(spark) as scratch:
        staging_dir = Folder(spark, scratch.new_path())
        batch_id_col = floor(spark_partition_id() / files_per_batch)
        partitioned_df.withColumn("waiting", batch_id_col).write.partitionBy(
            "waiting"
        ).parquet(staging_dir.path)
        for batch_id in range(num_batches):
            if staging_dir.has(f"waiting={batch_id}"):
                staging_dir.move(
                    f"waiting={batch_id}", staging_dir.child(f"landed-{batch_id}")
                )
                start_query(
                    spark.readStream.schema(history_df.schema).parquet(
                        staging_dir.child("landed-*")
                    )
                ).awaitTermination()
