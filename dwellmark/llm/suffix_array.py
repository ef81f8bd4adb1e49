"""Build a distributed suffix array over the positions where a long repeat can start.

Sorting every suffix would shuffle fifty times the corpus size. However, a maximal repeat starts with a minimum-length
*window* that occurs at least twice and is not always preceded by the same byte. Two hash-based filters find those
windows:

1. Each window's *anchor* is its minimizer: the half-length substring with the minimum hash. Equal windows have equal
   anchors, and about 13 adjacent windows share one. Text whose anchors occur only once is unique and is filtered
   out. The remaining spans are called *stretches*.
2. Individual windows are looked up only where their anchor occurs with different preceding contexts.

The remaining suffixes are range-partitioned and sorted by their bytes, which distributes even equal suffixes evenly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.llm.arrays import (
    HashGroups,
    SpanHashes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from dwellmark.llm.batches import binary_column, column_to_bytes, split_batches
from dwellmark.llm.blocks import (
    collect_responses,
    query_shards,
    map_blocks_with_messages,
    estimate_shard_count,
    serialize_payload,
)
from dwellmark.operators.ordering import add_global_row_number
from dwellmark.runtime import ScratchDir

# Sentinel for a string that starts a document or has differing left contexts. A preceding byte b is encoded as b + 1.
MIXED_CONTEXT = 0

_SUFFIX_SCHEMA = "suffix binary, doc_id long, start long, preceding short, resumes boolean, block long, row int"
_UNIQUE, _REPEATED, _BRANCHING = range(3)
_POSITION_MASK = np.uint64(2**32 - 1)


def build_suffix_array(
    blocks: DataFrame, min_length: int, max_overlap: int, block_bytes: int
) -> DataFrame:
    """Return the sorted suffixes of the stored document ``blocks``, with their 0-based ``position`` in sort order.

    doc_id and start, or block and row, identify a suffix's source, and preceding is its left context. A suffix is
    truncated where its text stops being repeated, or at the ``max_overlap``-th following suffix, so that no byte is
    sorted more than about ``max_overlap`` times. Every ``max_overlap``-th suffix of a stretch has ``resumes`` set,
    marking it as the continuation of a truncated suffix.
    """
    with ScratchDir(blocks.sparkSession) as scratch:
        text_bytes = blocks.agg(F.sum("text_bytes")).first()[0] or 0
        n_shards = estimate_shard_count(
            blocks, 4 * text_bytes / min_length, block_bytes
        )
        statuses = scratch.hold(
            _classify_hashes(
                blocks, n_shards, np.uint64, lambda rows: _Anchors(rows, min_length)
            )
        )

        def extract_stretches(
            block_id: int, rows: pa.Table, messages: pa.Table
        ) -> pa.Table:
            anchors = _Anchors(rows, min_length)
            stretches, n_probes = anchors.stretches(_decode_verdicts(anchors, messages))
            return pa.table(
                {
                    "block": [block_id],
                    "probes": [n_probes],
                    "payload": [serialize_payload(stretches)],
                }
            )

        stretch_blocks = scratch.hold(
            map_blocks_with_messages(
                blocks,
                statuses,
                extract_stretches,
                "block long, probes long, payload binary",
            ),
            "none",
        )
        scratch.release(statuses)
        n_shards = estimate_shard_count(
            blocks, stretch_blocks.agg(F.sum("probes")).first()[0] or 0, block_bytes
        )
        statuses = _classify_hashes(
            stretch_blocks,
            n_shards,
            np.uint16,
            lambda stretches: _ProbeWindows(stretches, min_length),
        )

        def extract_suffixes(
            block_id: int, stretches: pa.Table, messages: pa.Table
        ) -> pa.Table:
            windows = _ProbeWindows(stretches, min_length)
            return windows.suffixes(
                _decode_verdicts(windows, messages) == _BRANCHING, max_overlap, block_id
            )

        suffixes = scratch.hold(
            map_blocks_with_messages(
                stretch_blocks, statuses, extract_suffixes, _SUFFIX_SCHEMA
            ),
            compression="zstd",
        )
        scratch.release(stretch_blocks)
        return add_global_row_number(suffixes, ["suffix", "block", "row", "start"])[0]


def _classify_hashes(
    blocks: DataFrame, n_shards: int, context_type: type, extract_fn
) -> DataFrame:
    """Classify the ``hashes`` from ``extract_fn`` as unique, repeated or branching by their corpus-wide ``contexts``.

    Within a shard, only 32 bits of each hash are compared. A collision only lets extra candidates through the filter.
    """

    def build_requests(rows: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        candidates = extract_fn(rows)
        groups = HashGroups(candidates.hashes)
        contexts = _common_contexts(groups, candidates.contexts)
        return groups.keys, {
            "hashes": groups.keys,
            "contexts": contexts,
            "repeated": groups.sizes > 1,
        }

    def resolve_requests(
        hashes: np.ndarray, contexts: np.ndarray, repeated: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        groups = HashGroups(hashes.astype(np.uint64) << 32)
        statuses = np.where(
            _common_contexts(groups, contexts) == MIXED_CONTEXT, _BRANCHING, _REPEATED
        ).astype(np.uint8)
        statuses[groups.sizes + groups.sum(repeated) == 1] = _UNIQUE
        return groups.spread(statuses), []

    fields = {"hashes": np.uint32, "contexts": context_type, "repeated": np.bool}
    return query_shards(
        blocks, n_shards, fields, build_requests, resolve_requests
    ).drop("tallies")


def _common_contexts(groups: HashGroups, contexts: np.ndarray) -> np.ndarray:
    group_contexts = groups.first(contexts)
    group_contexts[groups.sum(groups.spread(group_contexts) != contexts) > 0] = (
        MIXED_CONTEXT
    )
    return group_contexts


def _decode_verdicts(
    candidates: "_Anchors | _Windows", messages: pa.Table
) -> np.ndarray:
    return HashGroups(candidates.hashes).spread(collect_responses(messages, np.uint8))


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


class _Anchors:
    """The anchors of a block's documents, with their hashes, left-context hashes and window ranges."""

    def __init__(self, rows: pa.Table, window_size: int):
        self._rows, self._window = rows, window_size
        parts, byte_offset = [], 0
        for batch in rows.to_batches():
            data, offsets = column_to_bytes(batch["text"])
            hashes, contexts, first_windows, window_counts = _find_anchors(
                data, offsets, window_size
            )
            has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            is_valid = has_id[np.searchsorted(offsets, first_windows, "right") - 1]
            parts.append(
                (
                    hashes[is_valid],
                    contexts[is_valid],
                    first_windows[is_valid] + byte_offset,
                    window_counts[is_valid],
                )
            )
            byte_offset += len(data)
        self.hashes, self.contexts, self._first_window, self._windows = map(
            np.concatenate, zip(*parts)
        )

    def stretches(self, statuses: np.ndarray) -> tuple[pa.Table, int]:
        """Return the runs of windows with repeated anchors, and the number of windows ``probes`` flags for lookup."""
        data, offsets = column_to_bytes(self._rows["text"])
        is_repeated = statuses != _UNIQUE
        first_windows = self._first_window[is_repeated]
        window_counts = self._windows[is_repeated]
        probe_mask = np.repeat(statuses[is_repeated] == _BRANCHING, window_counts)
        run_bounds = run_offsets(first_windows - sizes_to_offsets(window_counts)[:-1])
        starts = first_windows[run_bounds[:-1]]
        ends = (first_windows + window_counts)[run_bounds[1:] - 1] + self._window - 1
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        stretches = {
            "doc_id": self._rows["doc_id"].take(row_ids),
            "row": row_ids.astype(np.int32),
            "start": starts - offsets[row_ids],
            "preceding": np.where(
                starts == offsets[row_ids],
                MIXED_CONTEXT,
                data[starts - 1].astype(np.int16) + 1,
            ),
            "text": _slice_bytes(data, starts, ends),
            "probes": binary_column(
                probe_mask, sizes_to_offsets(window_counts)[run_bounds]
            ),
        }
        return pa.table(stretches), int(probe_mask.sum())


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, left context, first window and window count of each anchor."""
    if len(data) < window_size:
        return tuple(
            np.empty(0, dtype) for dtype in (np.uint64, np.uint64, np.int64, np.int64)
        )
    anchor_length = window_size // 2
    n_candidates = window_size - anchor_length + 1
    span_hashes = SpanHashes(data)
    min_hashes = span_hashes.rolling(anchor_length) & ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step

    min_positions = (min_hashes & _POSITION_MASK).view(np.int64)
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    boundary_windows = concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
    min_positions[boundary_windows[boundary_windows < len(min_positions)]] = -1
    run_bounds = run_offsets(min_positions)
    is_valid = min_positions[run_bounds[:-1]] >= 0
    first_windows = run_bounds[:-1][is_valid]
    window_counts = np.diff(run_bounds)[is_valid]
    anchor_starts = min_positions[first_windows]

    # The context starts one byte before the earliest window that could select the anchor.
    document_starts = offsets[np.searchsorted(offsets, anchor_starts, "right") - 1]
    contexts = span_hashes.of(
        np.maximum(anchor_starts - n_candidates, document_starts), anchor_starts
    )
    contexts[anchor_starts - n_candidates < document_starts] = MIXED_CONTEXT
    return (
        span_hashes.of(anchor_starts, anchor_starts + anchor_length),
        contexts,
        first_windows,
        window_counts,
    )


def _locate_probe_windows(
    stretches: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe window's stretch index and its byte offset in the concatenated stretches."""
    probe_mask, offsets = column_to_bytes(stretches["probes"])
    probe_indices = np.flatnonzero(probe_mask.view(bool))
    stretch_ids = np.searchsorted(offsets, probe_indices, "right") - 1
    return (
        stretch_ids,
        probe_indices
        - offsets[stretch_ids]
        + column_to_bytes(stretches["text"])[1][stretch_ids],
    )


class _ProbeWindows:
    """The windows flagged for lookup in a block's stretches, with their hashes and preceding bytes as contexts."""

    def __init__(self, stretches: pa.Table, window_size: int):
        self._stretches = stretches
        self._window = window_size
        self._data, self._offsets = column_to_bytes(stretches["text"])
        self._stretch, self._starts = _locate_probe_windows(stretches)
        self.contexts = np.where(
            self._starts == self._offsets[self._stretch],
            stretches["preceding"].to_numpy()[self._stretch],
            self._data[self._starts - 1].astype(np.int16) + 1,
        )
        hashes = [np.empty(0, np.uint64)]
        for chunk in split_batches(stretches.to_batches()):
            _, starts = _locate_probe_windows(chunk)
            hashes.append(
                SpanHashes(column_to_bytes(chunk["text"])[0]).of(
                    starts, starts + window_size
                )
            )
        self.hashes = np.concatenate(hashes)

    def suffixes(self, mask: np.ndarray, max_overlap: int, block_id: int) -> pa.Table:
        """Return the suffixes that start at the windows selected by ``mask``."""
        starts = self._starts[mask]
        stretch_ids = self._stretch[mask]
        run_bounds = run_offsets(stretch_ids)
        indices = np.arange(len(starts))
        run_ids = offsets_to_segment_ids(run_bounds)
        ends = self._offsets[stretch_ids + 1]
        is_truncated = indices + max_overlap < run_bounds[run_ids + 1]
        ends[is_truncated] = (
            starts[indices[is_truncated] + max_overlap] + self._window - 1
        )
        source_rows = self._stretches.select(["doc_id", "row", "start"]).take(
            stretch_ids
        )
        return pa.table(
            {
                "suffix": _slice_bytes(self._data, starts, ends),
                "doc_id": source_rows["doc_id"],
                "start": source_rows["start"].to_numpy()
                + starts
                - self._offsets[stretch_ids],
                "preceding": self.contexts[mask],
                "resumes": (indices > run_bounds[run_ids])
                & ((indices - run_bounds[run_ids]) % max_overlap == 0),
                "block": np.full(len(starts), block_id),
                "row": source_rows["row"],
            }
        )
