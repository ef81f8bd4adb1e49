"""Streaming jobs that ingest events into a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from dwellmark.functions.times import utc_now
from dwellmark.jobs.star_load import (
    insert_facts,
    register_event_types,
    with_surrogate_keys,
)
from dwellmark.operators.cleaning import parse_valid_events
from dwellmark.operators.ordering import first_per_group
from dwellmark.operators.requests import DEFAULT_REFERRER, check_requests
from dwellmark.runtime import spread
from dwellmark.streaming.sink import start_stream
from dwellmark.streaming.stored_ids import StoredFactIds
from dwellmark.warehouse import Change, Warehouse, flat, star

LIVE_SOURCE = "live_requests"
EXTRACT_SOURCE = "raw_events"

# Callback that refreshes a table derived from the flat event log.
RefreshCallback = Callable[[Change], None]


def ingest_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    refresh_callbacks: Sequence[RefreshCallback] = (),
    default_referrer: str = DEFAULT_REFERRER,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate a stream of requests (request_id, received_at, body) and append the valid events to the flat log.

    Every valid request is stored, including late arrivals and duplicates. Invalid requests are written to
    ``rejected_requests`` with a rejection reason. Each batch is validated against the current dimension tables.

    ``refresh_callbacks``, such as ``jobs.marts.refresh_flat_mart``, run after each batch and commit atomically with
    its events, so readers always see the event log and the derived tables in a consistent state.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        users = change.read(flat.USERS)
        contents = change.read(flat.CONTENTS)
        validated_df = change.hold(
            check_requests(spread(batch_df), users, contents, default_referrer)
        )
        accepted_df = _with_lineage(
            validated_df.filter("reason IS NULL"), LIVE_SOURCE, "request_id"
        )
        change.append(flat.REJECTED_REQUESTS, validated_df.filter("reason IS NOT NULL"))
        change.append(flat.EVENTS, accepted_df)
        for refresh in refresh_callbacks:
            refresh(change)

    return start_stream(requests, warehouse, LIVE_SOURCE, process_batch, interval)


def load_star_events(
    raw_events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Clean a stream of raw events, deduplicate it by event id and append it to the star fact table.

    Among valid rows with a known user and content, the first row per id is kept. Stored ids are tracked in streaming
    state, so duplicates are detected across all month partitions and only the initial run scans the full fact table.
    """
    events = parse_valid_events(raw_events)
    stored_ids = StoredFactIds(warehouse, EXTRACT_SOURCE)

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        materialized_df = change.hold(batch_df)
        existing_ids = stored_ids.complete(
            change, materialized_df.filter("event_sk IS NOT NULL")
        )
        matched_df = (
            materialized_df.filter("event_sk IS NULL")
            .join(change.read(star.USERS), "user_id", "left_semi")
            .join(change.read(star.CONTENTS), "content_id", "left_semi")
        )
        deduped_df = change.hold(
            first_per_group(matched_df, ["event_id"], ["load_ts", "line_no"])
        )
        register_event_types(change, deduped_df, utc_now())
        insert_facts(
            change,
            with_surrogate_keys(
                change, _with_lineage(deduped_df, EXTRACT_SOURCE, "line_no")
            ),
            existing_ids,
        )

    events_with_lookups = events.unionByName(
        stored_ids.look_up(events), allowMissingColumns=True
    )
    return start_stream(
        events_with_lookups, warehouse, EXTRACT_SOURCE, process_batch, interval
    )


def _with_lineage(events: DataFrame, source: str, source_row_col: str) -> DataFrame:
    return events.withColumns(
        {"source": lit(source), "source_row": col(source_row_col)}
    )
