"""Migration of the flat event log, which receives live events, into a star schema warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from dwellmark.functions.identifiers import name_uuid
from dwellmark.functions.json_text import EMPTY_OBJECT
from dwellmark.functions.times import time_literal
from dwellmark.jobs.star_load import (
    insert_facts,
    register_event_types,
    with_surrogate_keys,
)
from dwellmark.operators.cleaning import EVENT_DEFAULTS
from dwellmark.warehouse import Warehouse, flat


def migrate_flat_events(warehouse: Warehouse, events: DataFrame, at: datetime) -> int:
    """Insert the flat events whose user and content exist in the star dimensions, and return the inserted count.

    Fact IDs are derived deterministically from the flat event_id, so a rerun inserts only new events.
    """
    defaults = {name: EVENT_DEFAULTS[name] for name in ("device_type", "referrer")} | {
        "metadata": EMPTY_OBJECT
    }
    converted_events = events.fillna(defaults).withColumns(
        {
            "source": lit(flat.EVENTS.name),
            "source_row": col("event_id"),
            "event_id": name_uuid(col("event_id").cast("string")),
            "dwell_seconds": greatest("dwell_seconds", lit(0)),
            "load_ts": time_literal(at),
        }
    )
    with warehouse.change() as change:
        register_event_types(change, converted_events.dropna(subset=["content_id"]), at)
        return insert_facts(change, with_surrogate_keys(change, converted_events))
