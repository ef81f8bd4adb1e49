"""Find maximal repeats using the LCP interval tree of a suffix array, and remove them from later documents.

Suffixes that share a prefix form an interval of the suffix array. A stack-based scan visits these intervals
bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004). Every interval is right-maximal, and it is also left-maximal if
its suffixes are not all preceded by the same byte. Such an interval is a maximal repeat and lists all of its
occurrences.

Each task scans its own partition of the array. Intervals that touch a partition boundary may continue in the next
partition, so they are merged in a second scan, each as a single entry. No task ever holds all occurrences of a
frequent repeat in memory.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, substring

from dwellmark.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batches,
    batches_to_rows,
    select_texts,
)
from dwellmark.llm.blocks import BLOCK_BYTES, map_blocks_with_messages, store_blocks
from dwellmark.llm.suffix_array import MIXED_CONTEXT, build_suffix_array
from dwellmark.runtime import ScratchDir, materialize, short_lived_shuffles

CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"

_INTERVAL_SCHEMA = """
    prefix binary, length long, first_position long, last_position long, first_doc_id long,
    preceding short, resumes boolean
"""
# Number of suffix array positions per cell, the bucket used to range-join suffixes with their intervals.
_CELL_SIZE = 2**14
# Exceeds the number of suffixes in any text, which disables truncation.
_UNTRUNCATED_LENGTH = 2**31


class RepeatIndex:
    """Index of repeated substrings of at least ``min_length`` UTF-8 bytes in ``documents`` (doc_id, text).

    Occurrences are compared bytewise, may overlap, and never cross a document boundary. Null texts are treated as
    empty, and texts are searched in full regardless of length. Rows with a null doc_id and extra columns are
    ignored. Empty input produces empty results.

    A cluster of m near duplicates contains about m * m maximal repeats per member. Removal only needs the bytes they
    cover, so to stay linear it splits a repeat into overlapping segments when ``reach`` other repeats start inside
    it. This does not affect the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        min_length: int = 50,
        reach: int = 8,
        block_bytes: int = BLOCK_BYTES,
    ):
        if min_length < 2 or reach < 1:
            raise ValueError("min_length must be at least 2 and reach at least 1")
        self._spark = documents.sparkSession
        self._min_length = min_length
        self._reach = reach
        self._block_bytes = block_bytes
        self._blocks = store_blocks(
            select_texts(documents), ScratchDir(self._spark), block_bytes
        )

    @property
    def groups(self) -> DataFrame:
        """All maximal repeats, untruncated, with length, n_occurrences, first_doc_id and suffix array interval."""
        return self._whole[1]

    def occurrences(self) -> DataFrame:
        """Return one row per occurrence of each repeat in ``groups``, with its doc_id and start byte offset."""
        suffixes, groups = self._whole
        bounds = f"greatest(first_position, cell * {_CELL_SIZE}), least(last_position, (cell + 1) * {_CELL_SIZE} - 1)"
        return (
            _explode_cells(groups)
            .withColumn("position", explode(expr(f"sequence({bounds})")))
            .join(suffixes, "position")
            .select(*groups.columns, "doc_id", "start")
        )

    def remove_later_copies(self) -> DataFrame:
        """Return doc_id, n_bytes, the ``removed`` byte spans and the ``kept`` bytes for each row.

        Every occurrence of a repeat is removed, except those in the smallest doc_id that contains it. Rows with the
        same doc_id are therefore not deduplicated against each other. A span may start or end inside a multibyte
        character.
        """
        suffixes, groups = self._build(self._reach)
        suffixes = suffixes.selectExpr(
            f"position DIV {_CELL_SIZE} AS own_cell",
            "position",
            "doc_id",
            "block",
            "row",
            "start",
        )
        groups = _explode_cells(groups).drop("n_occurrences", "left_maximal")
        with short_lived_shuffles(self._spark):
            duplicates = materialize(
                suffixes.groupBy("own_cell")
                .cogroup(groups.groupBy("cell"))
                .applyInArrow(
                    _find_longest_duplicates,
                    "block long, row int, start long, length long",
                )
            )
        schema = arrow_schema(CLEANED_SCHEMA)

        def deduplicate_block(_block: int, rows: pa.Table, spans: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                rows_to_batches(_remove_duplicate_spans(rows, spans), schema), schema
            )

        return map_blocks_with_messages(
            self._blocks, duplicates, deduplicate_block, CLEANED_SCHEMA
        )

    @cached_property
    def _whole(self) -> tuple[DataFrame, DataFrame]:
        return self._build(_UNTRUNCATED_LENGTH)

    def _build(self, reach: int) -> tuple[DataFrame, DataFrame]:
        """Build the suffix array and return it with its repeats."""
        with short_lived_shuffles(self._spark):
            suffixes = build_suffix_array(
                self._blocks, self._min_length, reach, self._block_bytes
            )
            return suffixes, _find_maximal_repeats(suffixes, self._min_length)


def _explode_cells(groups: DataFrame) -> DataFrame:
    cells = expr(
        f"sequence(first_position DIV {_CELL_SIZE}, last_position DIV {_CELL_SIZE})"
    )
    return groups.withColumn("cell", explode(cells))


class Interval(NamedTuple):
    """A range of one or more suffixes that start with the first ``length`` bytes of ``prefix``."""

    prefix: bytes | None
    length: int
    first_position: int
    last_position: int
    first_doc_id: int
    preceding: int
    resumes: bool

    def including(self, other: "Interval") -> "Interval":
        """Return an interval with the same prefix, extended to cover the suffixes of ``other``."""
        return Interval(
            self.prefix,
            self.length,
            min(self.first_position, other.first_position),
            max(self.last_position, other.last_position),
            min(self.first_doc_id, other.first_doc_id),
            self.preceding if self.preceding == other.preceding else MIXED_CONTEXT,
            self.resumes or other.resumes,
        )

    def is_repeat(self) -> bool:
        """Check that the prefix occurs at least twice and is not known to lie inside a repeat that starts earlier."""
        return self.last_position > self.first_position and (
            self.preceding == MIXED_CONTEXT or self.resumes
        )


def scan_intervals(
    entries: Iterable[Interval], min_length: int
) -> Iterator[tuple[Interval, bool]]:
    """Traverse the LCP interval tree of prefix-sorted entries in post-order.

    Yield each node with a flag indicating whether it contains the last entry.
    """
    stack: list[Interval] = []
    for entry in chain(entries, [None]):
        lcp = (
            _common_prefix_length(stack[-1].prefix, entry.prefix)
            if stack and entry
            else 0
        )
        while stack and stack[-1].length > lcp:
            child = stack.pop()
            yield child, entry is None
            if stack and stack[-1].length >= lcp:
                stack[-1] = stack[-1].including(child)
            elif lcp >= min_length:
                stack.append(Interval(child.prefix, lcp, *child[2:]))
        if stack and stack[-1].length == entry.length:
            stack[-1] = stack[-1].including(entry)
        elif entry:
            stack.append(entry)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    if right.startswith(left):
        return len(left)
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _find_maximal_repeats(suffixes: DataFrame, min_length: int) -> DataFrame:
    schema = arrow_schema(_INTERVAL_SCHEMA)

    def scan_partition(batches: Batches) -> Iterator[Interval]:
        """Yield complete repeats without their prefix, and each contiguous range's boundary intervals with it."""
        entries = enumerate(map(Interval._make, batches_to_rows(batches, 4096)))
        for _, indexed_entries in groupby(
            entries, lambda pair: pair[1].first_position - pair[0]
        ):
            range_entries = (entry for _, entry in indexed_entries)
            first = next(range_entries)
            for interval, contains_last in scan_intervals(
                chain([first], range_entries), min_length
            ):
                if contains_last or interval.first_position == first.first_position:
                    yield Interval(interval.prefix[: interval.length], *interval[1:])
                elif interval.is_repeat():
                    yield Interval(None, *interval[1:])

    def merge_boundaries(batches: Batches) -> Iterator[Interval]:
        intervals = scan_intervals(
            map(Interval._make, batches_to_rows(batches)), min_length
        )
        return (
            Interval(None, *interval[1:])
            for interval, _ in intervals
            if interval.is_repeat()
        )

    scanned = materialize(
        suffixes.selectExpr(
            "suffix",
            "octet_length(suffix) AS length",
            "position",
            "position AS last",
            "doc_id",
            "preceding",
            "resumes",
        ).mapInArrow(
            lambda batches: rows_to_batches(scan_partition(batches), schema, 4096),
            _INTERVAL_SCHEMA,
        )
    )
    boundary_repeats = (
        scanned.filter("prefix IS NOT NULL")
        .repartition(substring("prefix", 1, min_length))
        .sortWithinPartitions("prefix")
        .mapInArrow(
            lambda batches: rows_to_batches(merge_boundaries(batches), schema),
            _INTERVAL_SCHEMA,
        )
    )
    return (
        scanned.filter("prefix IS NULL")
        .union(materialize(boundary_repeats))
        .selectExpr(
            "length",
            "last_position - first_position + 1 AS n_occurrences",
            "first_doc_id",
            "first_position",
            "last_position",
            f"preceding = {MIXED_CONTEXT} AS left_maximal",
        )
    )


def _find_longest_duplicates(suffixes: pa.Table, groups: pa.Table) -> pa.Table:
    """For each suffix in a cell, find the longest repeat it shares with a smaller doc_id, if any."""
    suffixes = suffixes.sort_by("position")
    offset = suffixes["position"][0].as_py()
    doc_ids = suffixes["doc_id"].to_numpy()
    longest = np.zeros(len(doc_ids), np.int64)
    shortest_first = groups.sort_by("length").select(
        ["first_position", "last_position", "first_doc_id", "length"]
    )
    for first, last, first_doc_id, length in batches_to_rows(
        shortest_first.to_batches(), 4096
    ):
        members = slice(max(first - offset, 0), last - offset + 1)
        longest[members][doc_ids[members] > first_doc_id] = length
    return (
        suffixes.select(["block", "row", "start"])
        .append_column("length", pa.array(longest))
        .filter(longest > 0)
    )


def _remove_duplicate_spans(rows: pa.Table, duplicates: pa.Table) -> Iterator[tuple]:
    """Remove the duplicate spans from one block and yield rows matching ``CLEANED_SCHEMA``."""
    # Pack the row index into the upper bits so that the spans of all rows can be merged in one pass.
    starts = (
        duplicates["row"].to_numpy().astype(np.int64) << 32
        | duplicates["start"].to_numpy()
    )
    ends = np.sort(starts + duplicates["length"].to_numpy())
    starts.sort()
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    spans = list(zip((starts % 2**32).tolist(), (ends - starts).tolist()))
    span_offsets = np.searchsorted(starts >> 32, np.arange(rows.num_rows + 1))

    texts = rows["text"].cast(pa.binary()).to_pylist()
    for doc_id, text, (first, last) in zip(
        rows["doc_id"].to_pylist(), texts, pairwise(span_offsets)
    ):
        kept_chunks, cursor = [], 0
        for start, length in spans[first:last]:
            kept_chunks.append(text[cursor:start])
            cursor = start + length
        yield doc_id, len(text), spans[first:last], b"".join(
            [*kept_chunks, text[cursor:]]
        )
