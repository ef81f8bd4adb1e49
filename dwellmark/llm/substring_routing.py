"""Partition a corpus into reference shards so that each passage is matched against only one shard.

The *anchor* of a word window is its minimizer: the minimum hash among its shorter n-grams. Equal windows have equal
anchors, and adjacent windows usually do. An anchor's *home* is its routing key: the region of the first document that
contains it. Each window is routed to the home of its anchor, as a reference if a later document also contains the
anchor, and as a search candidate if an earlier one does. Duplicated text is therefore shuffled in long passages, and
text with unique anchors is not shuffled at all.

A frequent (*crowded*) anchor would cause skew. Its windows are routed in a second pass that uses full-window hashes as
anchors and needs only the first occurrence as a reference. This bounds the size of every home, regardless of how
often a text repeats.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dwellmark.llm.arrays import (
    HashGroups,
    SpanHashes,
    combine_hashes,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from dwellmark.llm.batches import arrow_schema, column_to_bytes
from dwellmark.llm.blocks import (
    collect_responses,
    query_shards,
    map_blocks_with_messages,
    estimate_shard_count,
    store_blocks,
)
from dwellmark.runtime import ScratchDir

# A passage is ``n_words`` words starting at ``first_word``, in the document identified by ``block`` and ``row``.
PASSAGE_SCHEMA = "role byte, home long, doc_id long, block long, row int, first_word long, n_words int, text string"

# Windows per region, and therefore the maximum number of windows in a passage.
_REGION_WINDOWS = 1024
# An anchor shared by more windows than this is crowded. That takes about twenty copies of a text.
_MAX_ANCHOR_WINDOWS = 256
# Estimated word size, used to choose the number of hash shards.
_BYTES_PER_WORD = 6

_REQUEST_FIELDS = {
    "anchors": np.uint64,
    "homes": np.int64,
    "first": np.int64,
    "last": np.int64,
    "windows": np.int32,
}
# A home of 0 means that the anchor occurs in only one document.
_RESPONSE_DTYPE = np.dtype(
    [("home", np.int64), ("first", np.int64), ("last", np.int64), ("is_crowded", bool)]
)


class PassageRole(IntEnum):
    """How an extracted passage is used downstream."""

    REFERENCE = 0
    SEARCHED = 1
    CROWDED = 2


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace. Return the flattened words and each text's offset, followed by the total count."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words between each pair of consecutive offsets with single spaces."""
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), " ")


def route_passages(
    blocks: DataFrame, window_size: int, scratch: ScratchDir, block_bytes: int
) -> DataFrame:
    """Extract the reference and searched passages (``PASSAGE_SCHEMA``) from blocks of (doc_id, text).

    Any window of ``window_size`` words that also occurs under a smaller doc_id is contained in a searched passage,
    and in a reference passage with a smaller doc_id and the same home.
    """
    is_crowded = col("role") == PassageRole.CROWDED.value
    passages = scratch.hold(
        _route_passages(blocks, window_size, window_size // 2 + 1, block_bytes),
        compression="zstd",
    )
    crowded_blocks = store_blocks(
        passages.filter(is_crowded).drop("role", "home", "n_words"),
        scratch,
        block_bytes,
    )
    rerouted = scratch.hold(
        _route_passages(crowded_blocks, window_size, window_size, block_bytes),
        compression="zstd",
    )
    scratch.release(crowded_blocks)
    return passages.filter(~is_crowded).union(rerouted)


class _AnchorRuns:
    """Runs of consecutive windows with the same row, region and anchor. Rows with a null doc_id are skipped."""

    def __init__(self, rows: pa.Table, window_size: int, anchor_words: int):
        chunks = rows["text"].chunks
        row_offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        chunk_runs = [
            _find_anchor_runs(chunk, row_offset, window_size, anchor_words)
            for chunk, row_offset in zip(chunks, row_offsets)
        ]
        columns = list(map(np.concatenate, zip(*chunk_runs)))
        has_id = rows["doc_id"].is_valid().to_numpy()[columns[0]]
        self.rows, self.starts, self.sizes, self.anchors = (
            column[has_id] for column in columns
        )
        self.doc_ids = rows["doc_id"].fill_null(0).to_numpy()[self.rows]
        # Rows that are already passages carry their word offset in the source document.
        word_offset = (
            rows["first_word"].to_numpy()[self.rows]
            if "first_word" in rows.column_names
            else 0
        )
        self.first_words = self.starts + word_offset
        regions = (self.first_words // _REGION_WINDOWS).view(np.uint64)
        self.regions = (
            combine_hashes(mix64(self.doc_ids.view(np.uint64)), regions).view(np.int64)
            | 1
        )


def _find_anchor_runs(
    texts: pa.Array, row_offset: int, window_size: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return the row, first window, window count and anchor of each run."""
    words, offsets = split_words(texts)
    data, byte_offsets = column_to_bytes(words)
    min_hashes = mix64(
        SpanHashes(SpanHashes(data).of(byte_offsets[:-1], byte_offsets[1:])).rolling(
            anchor_words
        )
    )
    covered = anchor_words
    while covered < window_size:
        step = min(covered - anchor_words + 1, window_size - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_counts = (np.diff(offsets) - window_size + 1).clip(0)
    rows = offsets_to_segment_ids(sizes_to_offsets(window_counts))
    flat_starts = concat_ranges(offsets[:-1], window_counts)
    starts = flat_starts - offsets[rows]
    anchors = min_hashes[flat_starts]
    run_bounds = run_offsets(rows, starts // _REGION_WINDOWS, anchors)
    # The minimum of several hashes is biased towards small values, so rehash it.
    return (
        rows[run_bounds[:-1]] + row_offset,
        starts[run_bounds[:-1]],
        np.diff(run_bounds),
        mix64(anchors[run_bounds[:-1]]),
    )


def _aggregate_by_anchor(
    groups: HashGroups,
    homes: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    windows: np.ndarray,
) -> dict:
    """Aggregate per-occurrence ``_REQUEST_FIELDS`` into one entry per distinct anchor."""
    group_starts = groups.offsets[:-1]
    min_doc_ids = np.minimum.reduceat(first[groups.order], group_starts)
    first_homes = np.where(
        first == groups.spread(min_doc_ids), homes, np.iinfo(np.int64).max
    )
    return {
        "anchors": groups.keys,
        "homes": np.minimum.reduceat(first_homes[groups.order], group_starts),
        "first": min_doc_ids,
        "last": np.maximum.reduceat(last[groups.order], group_starts),
        "windows": groups.sum(windows),
    }


def _resolve_anchor_requests(
    anchors: np.ndarray, **fields: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    groups = HashGroups(anchors)
    stats = _aggregate_by_anchor(groups, **fields)
    responses = np.zeros(len(groups.keys), _RESPONSE_DTYPE)
    is_shared = stats["first"] < stats["last"]
    columns = (
        stats["homes"],
        stats["first"],
        stats["last"],
        stats["windows"] > _MAX_ANCHOR_WINDOWS,
    )
    for name, values in zip(_RESPONSE_DTYPE.names, columns):
        responses[name][is_shared] = values[is_shared]
    return groups.spread(responses), []


def _route_passages(
    blocks: DataFrame, window_size: int, anchor_words: int, block_bytes: int
) -> DataFrame:
    schema = arrow_schema(PASSAGE_SCHEMA)

    def build_requests(rows: pa.Table) -> tuple[np.ndarray, dict]:
        runs = _AnchorRuns(rows, window_size, anchor_words)
        groups = HashGroups(runs.anchors)
        return groups.keys, _aggregate_by_anchor(
            groups, runs.regions, runs.doc_ids, runs.doc_ids, runs.sizes
        )

    def extract_passages(block_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        runs = _AnchorRuns(rows, window_size, anchor_words)
        responses = HashGroups(runs.anchors).spread(
            collect_responses(messages, _RESPONSE_DTYPE)
        )
        role_masks = _get_role_masks(
            runs, responses, is_whole=anchor_words == window_size
        )
        roles, first_runs, window_counts = map(
            np.concatenate,
            zip(
                *(
                    _merge_adjacent_runs(runs, responses, *item)
                    for item in role_masks.items()
                )
            ),
        )
        row_ids = runs.rows[first_runs]
        n_words = window_counts + window_size - 1
        source_columns = (
            rows.select(["block", "row"]).take(row_ids)
            if "row" in rows.column_names
            else ([block_id] * len(row_ids), row_ids)
        )
        words, offsets = split_words(rows["text"])
        texts = join_words(
            words.take(
                concat_ranges(offsets[row_ids] + runs.starts[first_runs], n_words)
            ),
            sizes_to_offsets(n_words),
        )
        columns = (
            roles,
            responses["home"][first_runs],
            runs.doc_ids[first_runs],
            *source_columns,
            runs.first_words[first_runs],
            n_words,
            texts,
        )
        return pa.table(list(columns), schema.names).cast(schema)

    estimated_words = (
        blocks.agg(F.sum("text_bytes")).first()[0] or 0
    ) / _BYTES_PER_WORD
    n_shards = estimate_shard_count(
        blocks, 2 * estimated_words / (window_size - anchor_words + 2), block_bytes
    )
    return map_blocks_with_messages(
        blocks,
        query_shards(
            blocks, n_shards, _REQUEST_FIELDS, build_requests, _resolve_anchor_requests
        ).drop("tallies"),
        extract_passages,
        PASSAGE_SCHEMA,
    )


def _get_role_masks(
    runs: _AnchorRuns, responses: np.ndarray, is_whole: bool
) -> dict[PassageRole, np.ndarray]:
    """Return a boolean mask over the runs for each role. ``is_whole`` means that anchors are full-window hashes."""
    is_shared = responses["home"] != 0
    is_later = runs.doc_ids > responses["first"]
    if is_whole:
        return {
            PassageRole.REFERENCE: runs.regions == responses["home"],
            PassageRole.SEARCHED: is_shared & is_later,
        }
    is_routable = is_shared & ~responses["is_crowded"]
    return {
        PassageRole.REFERENCE: is_routable & (runs.doc_ids < responses["last"]),
        PassageRole.SEARCHED: is_routable & is_later,
        PassageRole.CROWDED: responses["is_crowded"],
    }


def _merge_adjacent_runs(
    runs: _AnchorRuns, responses: np.ndarray, role: PassageRole, role_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent runs of a role that share a home. Return each passage's role, first run and window count."""
    merged_bounds = run_offsets(runs.rows, runs.regions, responses["home"], role_mask)
    has_role = role_mask[merged_bounds[:-1]]
    return (
        np.full(has_role.sum(), role.value),
        merged_bounds[:-1][has_role],
        np.diff(sizes_to_offsets(runs.sizes)[merged_bounds])[has_role],
    )
