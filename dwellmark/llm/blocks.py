"""Sharded lookup of a corpus-wide value for nearly every position in every document.

A plain join would shuffle several rows per word, about thirty times the size of the corpus. Instead, documents are
stored once in compressed *blocks*, and the hash space is range-partitioned into *shards*. A block sends each shard one
packed request with its distinct hashes in that range, the shard answers them in request order, and the responses are
joined back to the block. Positions are never shuffled, and even the hottest key costs only one entry per block.

The numbers of blocks and shards both grow with the corpus. Above ``MAX_FAN_OUT`` shards, requests are therefore routed
through *relays*. Each relay collects requests from a subset of blocks for a range of shards and repartitions them into
narrower ranges. Responses take the reverse route. This keeps the message count linear rather than quadratic in the
corpus size. The entries from one block to one shard stay contiguous, as a *run* with a single address.

A task processes one block, relay or shard at a time, and needs about fifty times ``block_bytes`` of memory.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from dwellmark.llm.arrays import mix64, sizes_to_offsets, concat_ranges, run_offsets
from dwellmark.llm.batches import Batches, binary_column, column_to_bytes, split_batches
from dwellmark.runtime import ScratchDir

# Sized for executors with 1 GB per core.
BLOCK_BYTES = 2**22
# Maximum number of messages sent by a block, relay or shard. A relay shuffles every entry again, which is not worth it
# while a block's messages still contain a hundred entries each. Two hops reach 16 million shards.
MAX_FAN_OUT = 4096

_BLOCK_BYTES_PER_SHARD_KEY = 4
_RUN_DTYPE = np.dtype([("block", np.int64), ("shard", np.int32), ("size", np.int32)])
_ENVELOPE_SCHEMA = "to long, sender long, _runs binary"
_RESPONSE_SCHEMA = f"{_ENVELOPE_SCHEMA}, answers binary, tallies array<long>"


def store_blocks(texts: DataFrame, scratch: ScratchDir, block_bytes: int) -> DataFrame:
    """Pack rows with a ``text`` column into blocks (block, text_bytes, payload) and store them, without a shuffle."""

    def to_block_row(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        text_bytes = sum(len(column_to_bytes(chunk["text"])[0]) for chunk in chunks)
        return pa.record_batch(
            {
                "text_bytes": [text_bytes],
                "payload": [serialize_payload(pa.Table.from_batches(chunks))],
            }
        )

    def build_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for chunk in split_batches(batches):
            chunks.append(chunk)
            buffered_bytes += chunk.nbytes
            if buffered_bytes >= block_bytes:
                yield to_block_row(chunks)
                chunks, buffered_bytes = [], 0
        if chunks:
            yield to_block_row(chunks)

    # Assign block IDs in the task that writes the blocks, so a retry cannot mix IDs from different attempts.
    blocks = texts.mapInArrow(build_blocks, "text_bytes long, payload binary")
    return scratch.hold(
        blocks.withColumn("block", monotonically_increasing_id()), compression="none"
    )


def serialize_payload(rows: pa.Table) -> bytes:
    """Serialize the rows as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def estimate_shard_count(blocks: DataFrame, keys: float, block_bytes: int) -> int:
    """Estimate how many shards are needed to fit about ``keys`` keys in memory and keep all cores busy."""
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(keys * _BLOCK_BYTES_PER_SHARD_KEY / block_bytes))


def query_shards(
    blocks: DataFrame,
    num_shards: int,
    field_dtypes: dict[str, type],
    ask: Callable[[pa.Table], tuple[np.ndarray, dict[str, np.ndarray]]],
    answer: Callable[..., tuple[np.ndarray, list[int]]],
) -> DataFrame:
    """Send each block's hashes to their shards and return the responses (block, sender, answers, tallies).

    Args:
        field_dtypes: the names and NumPy dtypes of the fields sent for each hash.
        ask: takes a block's rows and returns their distinct hashes in ascending order, with the fields for each.
        answer: takes the fields that all blocks sent to one shard and returns one answer per entry, plus any
            shard-level counters. Summing ``tallies`` over all result rows gives the totals across all shards.
    """
    widths = _range_widths(num_shards)

    def build_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                hashes, values = ask(_deserialize_payload(payload))
                shard_ids = ((hashes >> 32) * np.uint64(num_shards)) >> 32
                offsets = run_offsets(shard_ids)
                runs = np.empty(len(offsets) - 1, _RUN_DTYPE)
                runs["block"], runs["shard"], runs["size"] = (
                    block_id,
                    shard_ids[offsets[:-1]],
                    np.diff(offsets),
                )
                entries = {
                    name: values[name].astype(dtype, copy=False)
                    for name, dtype in field_dtypes.items()
                }
                yield _post(block_id, _next_hop(runs, widths[0]), runs, entries)

    def make_request_relay(width: int) -> Callable[[pa.Table], pa.Table]:
        def forward_requests(requests: pa.Table) -> pa.Table:
            runs, entries = _open(requests, field_dtypes)
            return pa.table(
                _post(requests["to"][0].as_py(), _next_hop(runs, width), runs, entries)
            )

        return forward_requests

    def handle_requests(requests: pa.Table) -> pa.Table:
        runs, entries = _open(requests.sort_by("sender"), field_dtypes)
        answers, counters = answer(**entries)
        return _route_responses(requests, runs, answers, [None, *widths][-2], counters)

    request_schema = ", ".join(
        [_ENVELOPE_SCHEMA, *(f"{name} binary" for name in field_dtypes)]
    )
    messages = blocks.select("block", "payload").mapInArrow(
        build_requests, request_schema
    )
    for width in widths[1:]:
        messages = messages.groupBy("to").applyInArrow(
            make_request_relay(width), request_schema
        )
    messages = messages.groupBy("to").applyInArrow(handle_requests, _RESPONSE_SCHEMA)
    for width in reversed([None, *widths][:-2]):
        messages = messages.groupBy("to").applyInArrow(
            _make_response_relay(width), _RESPONSE_SCHEMA
        )
    return messages.select(col("to").alias("block"), "sender", "answers", "tallies")


def collect_responses(responses: pa.Table, kind: type) -> np.ndarray:
    """Return one block's answers from ``query_shards`` in request order, as an array of dtype ``kind``."""
    return column_to_bytes(responses.sort_by("sender")["answers"])[0].view(kind)


def map_blocks_with_messages(
    blocks: DataFrame,
    messages: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    columns: str,
) -> DataFrame:
    """Call ``func`` with each block's ID, its rows and the ``messages`` addressed to it, if any."""

    def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
        return func(
            block["addressee"][0].as_py(),
            _deserialize_payload(block["payload"][0]),
            block_messages,
        )

    keyed_blocks = blocks.select(col("block").alias("addressee"), "payload")
    return (
        keyed_blocks.groupBy("addressee")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(process_block, columns)
    )


def _deserialize_payload(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _range_widths(num_shards: int) -> list[int]:
    """Return the number of shards per range at each hop. The last hop addresses individual shards."""
    num_hops = 1
    while MAX_FAN_OUT**num_hops < num_shards:
        num_hops += 1
    fan_out = min(math.ceil(num_shards ** (1 / num_hops)), MAX_FAN_OUT)
    return [fan_out**level for level in reversed(range(num_hops))]


def _next_hop(runs: np.ndarray, width: int) -> np.ndarray:
    """Return each run's next address. A shard range has as many relays as shards, and each block hashes to one."""
    return runs["shard"].astype(np.int64) // width * width + (
        mix64(runs["block"].view(np.uint64)) % width
    ).view(np.int64)


def _post(
    sender: int, addresses: np.ndarray, runs: np.ndarray, entries: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack runs and their entries into one message per address, preserving their relative order."""
    if np.any(addresses[1:] < addresses[:-1]):
        order = np.argsort(addresses, kind="stable")
        entry_indices = concat_ranges(
            sizes_to_offsets(runs["size"])[order], runs["size"][order]
        )
        addresses, runs = addresses[order], runs[order]
        entries = {name: values[entry_indices] for name, values in entries.items()}
    offsets = run_offsets(addresses)
    entry_offsets = sizes_to_offsets(runs["size"])[offsets]
    headers = {
        "to": addresses[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, sender),
    }
    entry_columns = {
        name: binary_column(values, entry_offsets) for name, values in entries.items()
    }
    return pa.record_batch(
        {**headers, "_runs": binary_column(runs, offsets), **entry_columns}
    )


def _open(
    messages: pa.Table, field_dtypes: dict[str, type]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Unpack messages into their runs and entries."""
    runs = column_to_bytes(messages["_runs"])[0].view(_RUN_DTYPE)
    return runs, {
        name: column_to_bytes(messages[name])[0].view(dtype)
        for name, dtype in field_dtypes.items()
    }


def _route_responses(
    messages: pa.Table,
    runs: np.ndarray,
    answers: np.ndarray,
    width: int | None,
    counters: list,
) -> pa.Table:
    """Route ``answers`` back to the relays of ``width`` that forwarded the requests, or to their blocks if it is None."""
    addresses = _next_hop(runs, width) if width else runs["block"]
    responses = _post(messages["to"][0].as_py(), addresses, runs, {"answers": answers})
    counter_column = pa.array(
        [counters or None] + [None] * (responses.num_rows - 1), pa.list_(pa.int64())
    )
    return pa.table(responses.append_column("tallies", counter_column))


def _make_response_relay(width: int | None) -> Callable[[pa.Table], pa.Table]:
    def forward_responses(responses: pa.Table) -> pa.Table:
        # Sender IDs follow shard order, so sorting by sender restores each block's request order.
        responses = responses.sort_by("sender")
        runs, entries = _open(responses, {"answers": np.uint8})
        answers = entries["answers"].view(
            f"V{len(entries['answers']) // runs['size'].sum()}"
        )
        counters = list(map(sum, zip(*responses["tallies"].drop_null().to_pylist())))
        return _route_responses(responses, runs, answers, width, counters)

    return forward_responses
