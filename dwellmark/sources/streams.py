"""Streaming source for files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_PER_CORE = 512 * 2**20


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Stream the files under ``path``, oldest first.

    A backlog is processed in micro-batches sized to the cluster, which bounds the work repeated after a failure.
    """
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .load(str(path), file_format)
    )
