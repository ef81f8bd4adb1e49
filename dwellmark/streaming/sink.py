"""Exactly-once streaming writes to a warehouse.

On restart, Spark replays the micro-batch that was in progress. To keep writes idempotent, each batch is committed
in a single warehouse transaction along with its batch id, and a batch that is already committed is not reapplied.

Every job takes a trigger ``interval``. If it is set, e.g. to ``"1 minute"``, the query keeps running. Otherwise it
processes the available data and stops. Either way, the next run resumes from the checkpoint in the warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellmark.warehouse import Change, Table, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[Change, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with the new or updated rows of each micro-batch."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change() as change:
            last_committed_id = change.batches.get(checkpoint_name, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"The checkpoint of {checkpoint_name} is older than its tables in {warehouse.path}"
                )
            if batch_id == last_committed_id:
                # Already committed, but the batch must still execute so that Spark saves its streaming state.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(change, batch_df)
            change.batches[checkpoint_name] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option(
            "checkpointLocation", f"{warehouse.path}/_checkpoints/{checkpoint_name}"
        )
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    updates_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the output of a stateful stream into ``table`` by appending rows that supersede earlier versions.

    Existing data is never read or rewritten. The rows are this stream's running totals, so it must be the only writer.
    """

    def append_batch(change: Change, batch_df: DataFrame) -> None:
        # Materializing moves the rows to the warehouse's session, which can size output files adaptively.
        # A stateful stream's session cannot.
        change.append(table, change.hold(batch_df) if table.grain else batch_df)

    return start_stream(updates_df, warehouse, table.name, append_batch, interval)
