"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Data cleaning generates methods too large for the JVM to JIT-compile. Above this limit Spark splits the code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streams without a watermark keep more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``. These defaults affect performance only, not results."""
    builder = SparkSession.builder.appName("dwellmark").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    local_mode_conf = {
        # Streaming state partitions are not coalesced, and the default of 200 is slow.
        "spark.sql.shuffle.partitions": sc.defaultParallelism,
        # Launching a job for partition discovery is slower than listing the directories on the driver.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 4096,
    }
    for key, value in local_mode_conf.items():
        if sc.master.startswith("local") and not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
