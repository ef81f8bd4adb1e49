"""High-water marks that track the last serial key an incremental job has processed in an event log.

Each watermark is a single-row table, so it is committed in the same transaction as the job's output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dwellmark.schemas import LONG, schema
from dwellmark.warehouse import Change, Snapshot, Table


def read_watermark(snapshot: Snapshot, job_name: str) -> int | None:
    """Return the highest key the job has processed, or None before its first run."""
    return (
        None
        if snapshot.is_empty(_watermark_table(job_name))
        else snapshot.read(_watermark_table(job_name)).first().last_key
    )


def write_watermark(change: Change, job_name: str, last_key: int) -> None:
    """Record that the job has processed all keys up to and including ``last_key``."""
    change.rewrite(
        _watermark_table(job_name),
        change.spark.range(0, 1, 1, 1).select(lit(last_key).alias("last_key")),
    )


def clear_watermark(change: Change, job_name: str) -> None:
    """Reset the watermark so that the job's next run starts from the beginning."""
    change.clear(_watermark_table(job_name))


def consume_new_rows(change: Change, log_table: Table, job_name: str) -> DataFrame:
    """Return the rows above the job's watermark, regardless of which job appended them, and advance the watermark."""
    watermark = read_watermark(change, job_name)
    last_key = change.last_key(log_table)
    if watermark != last_key:
        write_watermark(change, job_name, last_key)
    return (
        change.read(log_table)
        if watermark is None
        else change.rows_above(log_table, watermark)
    )


def _watermark_table(job_name: str) -> Table:
    return Table(f"{job_name}_progress", schema(last_key=LONG))
