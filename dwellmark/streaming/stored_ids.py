"""Track stored fact ids in streaming state, so batches can deduplicate without a full scan of the fact table.

Each committed fact id is exported once to a landing directory, which the stream reads alongside its events. Only
committed ids enter the state, regardless of which job wrote them. The state may lag behind the table, so facts above
its high-water mark are read directly from the table. This covers the last batch or two of a long-running stream, or
otherwise the facts added by the current run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from dwellmark.jobs.progress import read_watermark, write_watermark
from dwellmark.schemas import LONG, STRING, schema
from dwellmark.sources.files import Folder
from dwellmark.warehouse import Change, Warehouse, star

_ID_SCHEMA = schema(event_id=STRING, event_sk=LONG)
_EXPORT_PREFIX = "up-to-"


class StoredFactIds:
    """Index of stored fact ids for the stream ``name``. Construction exports any ids added since the last export."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._name = name
        self._landing = Folder(
            warehouse.spark, f"{warehouse.path}/_checkpoints/{name}_stored_ids"
        )
        with warehouse.change() as change:
            self._land(change)

    def look_up(self, events: DataFrame) -> DataFrame:
        """Return a stream of (event_id, event_sk) with each batch's already stored ids and the newly exported ids."""
        exported_ids = events.sparkSession.readStream.schema(_ID_SCHEMA).parquet(
            self._landing.child(f"{_EXPORT_PREFIX}*")
        )
        return (
            exported_ids.unionByName(
                events.select("event_id"), allowMissingColumns=True
            )
            .groupBy("event_id")
            .agg(F.max("event_sk").alias("event_sk"))
            .filter("event_sk IS NOT NULL")
        )

    def complete(self, change: Change, lookup_df: DataFrame) -> DataFrame:
        """Union a ``look_up`` batch with the stored ids not yet in the state. Call this before inserting facts."""
        self._land(change)
        previous_watermark = read_watermark(change, self._name)
        watermark = lookup_df.agg(
            greatest(F.max("event_sk"), lit(previous_watermark))
        ).first()[0]
        if watermark != previous_watermark:
            write_watermark(change, self._name, watermark)
        untracked_facts = (
            change.read(star.FACTS)
            if watermark is None
            else change.rows_above(star.FACTS, watermark)
        )
        return lookup_df.select("event_id").union(untracked_facts.select("event_id"))

    def _land(self, change: Change) -> None:
        last_export = self._landing.last_match(f"{_EXPORT_PREFIX}*")
        last_key = change.last_key(star.FACTS)
        last_exported_key = (
            int(last_export.removeprefix(_EXPORT_PREFIX)) if last_export else None
        )
        if last_exported_key != last_key:
            new_facts = (
                change.read(star.FACTS)
                if last_export is None
                else change.rows_above(star.FACTS, last_exported_key)
            )
            staging_name = self._landing.reserve("draft-")
            new_facts.select(_ID_SCHEMA.names).write.parquet(
                self._landing.child(staging_name)
            )
            self._landing.move(
                staging_name, self._landing.child(f"{_EXPORT_PREFIX}{last_key:019d}")
            )
