"""Remove long word sequences that occur in an earlier document, using suffix automata over reference shards.

1. ``substring_routing`` partitions the candidate duplicate passages into shards of bounded size.
2. Executors build a suffix automaton from each shard's reference passages.
3. The automata are broadcast if their measured size is small, and otherwise shuffled to the slices of text that need
   them. In both cases the text is streamed through them to compute its matching statistics.
4. Maximal matches that reach the length threshold are removed from the documents.

Hashes are used only for routing. All removed text has been compared word by word.
"""

import io
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, shiftright, xxhash64

from dwellmark.llm.arrays import sizes_to_offsets, run_offsets
from dwellmark.llm.automaton import SuffixAutomaton
from dwellmark.llm.batches import Batches, arrow_schema, select_texts
from dwellmark.llm.blocks import BLOCK_BYTES, map_blocks_with_messages, store_blocks
from dwellmark.llm.substring_routing import (
    PassageRole,
    join_words,
    route_passages,
    split_words,
)
from dwellmark.runtime import ScratchDir, materialize, short_lived_shuffles

CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"

# Building a shard's automaton takes about 500 bytes of memory per word.
SHARD_WORDS = 2**17
MAX_BROADCAST_BYTES = 2**24

_SPAN_SCHEMA = "block long, row int, start long, end long"
# Approximate number of words streamed through an automaton per call, as a multiple of the shard size.
_SHARDS_PER_SLICE = 4


def remove_repeated_substrings(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = SHARD_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``documents`` (doc_id, text) any ``min_words`` consecutive words that occur under a smaller doc_id.

    Words are split on ASCII whitespace and compared exactly, and duplicates are detected against the original input.
    Returns one row per input row: doc_id, n_words, n_removed, the ``removed`` half-open [start, end) ranges of word
    indices, and the remaining words as ``text``, joined by single spaces.

    A null or empty text has no words, and long texts are never truncated. Rows with the same doc_id each produce a
    result and are not deduplicated against each other; repeats within a single text are also kept. Rows with a null
    doc_id keep all their words and cause no removals from other rows. Other columns are ignored, and an empty input
    produces an empty result.

    Very frequent windows are routed by their 64-bit hash. A collision can leave a duplicate window in place, but
    never causes an incorrect removal.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch, short_lived_shuffles(spark):
        blocks = store_blocks(select_texts(documents), ScratchDir(spark), block_bytes)
        passages = route_passages(blocks, min_words, scratch, block_bytes)
        references, candidates = (
            passages.filter(col("role") == role.value)
            for role in (PassageRole.REFERENCE, PassageRole.SEARCHED)
        )

        n_shards = (references.agg(F.sum("n_words")).first()[0] or 0) // shard_words + 1
        shard_id = pmod(shiftright("home", 1), lit(n_shards))
        automata = scratch.hold(
            _build_automata(references.withColumn("shard", shard_id)),
            compression="none",
        )
        candidates = candidates.withColumn("shard", shard_id).drop("role", "home")

        if (automata.agg(F.sum("bytes")).first()[0] or 0) <= max_broadcast_bytes:
            spans = _match_with_broadcast(candidates, automata, min_words)
        else:
            spans = _match_with_shuffle(
                candidates,
                automata,
                min_words,
                shard_words * _SHARDS_PER_SLICE,
                scratch,
            )
        spans = materialize(spans)
    schema = arrow_schema(CLEANED_SCHEMA)
    return map_blocks_with_messages(
        blocks,
        spans,
        lambda _block_id, rows, block_spans: _remove_spans(rows, block_spans, schema),
        CLEANED_SCHEMA,
    )


class _Shard:
    """The suffix automaton of one shard's reference passages. Its symbols are word indices into ``vocabulary``."""

    def __init__(self, vocabulary: pa.Array, automaton: SuffixAutomaton):
        self._vocabulary = vocabulary
        self._automaton = automaton

    @classmethod
    def of(cls, references: pa.Table) -> "_Shard":
        distinct = references.group_by("text", use_threads=False).aggregate(
            [("doc_id", "min")]
        )
        words, offsets = split_words(distinct["text"])
        words = words.dictionary_encode()
        min_doc_ids = distinct["doc_id_min"].to_numpy()
        return cls(
            words.dictionary,
            SuffixAutomaton.of(words.indices.to_numpy(), offsets, min_doc_ids),
        )

    def to_bytes(self) -> bytes:
        vocabulary_bytes = join_words(
            self._vocabulary, np.array([0, len(self._vocabulary)])
        )[0].as_buffer()
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream:
            for array in (np.frombuffer(vocabulary_bytes, np.uint8), *self._automaton):
                # Most states transition to the next state and share its doc_id, so delta encoding compresses well.
                np.save(stream, np.diff(array, prepend=array.dtype.type(0)))
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, payload: bytes) -> "_Shard":
        stream = io.BytesIO(
            pa.CompressedInputStream(pa.BufferReader(payload), "zstd").read()
        )
        deltas = [np.load(stream) for _ in range(1 + len(SuffixAutomaton._fields))]
        vocabulary_bytes, *arrays = (
            np.cumsum(array, dtype=array.dtype) for array in deltas
        )
        return cls(
            split_words(pa.array([vocabulary_bytes.tobytes()], pa.string()))[0],
            SuffixAutomaton(*arrays),
        )

    def maximal_matches(self, passages: pa.Table, min_words: int) -> pa.Table:
        """Return the maximal spans (``_SPAN_SCHEMA``) of at least ``min_words`` that occur under a smaller doc_id."""
        words, offsets = split_words(passages["text"])
        symbols = (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        match_lengths = self._automaton.matching_statistics(
            symbols, offsets, passages["doc_id"].to_numpy()
        )
        is_extended = np.diff(match_lengths, append=0) > 0
        last_words = np.flatnonzero((match_lengths >= min_words) & ~is_extended)
        row_ids = offsets.searchsorted(last_words, "right") - 1
        ends = (
            passages["first_word"].to_numpy()[row_ids]
            + last_words
            - offsets[row_ids]
            + 1
        )
        source_rows = passages.select(["block", "row"]).take(row_ids)
        return source_rows.append_column(
            "start", pa.array(ends - match_lengths[last_words])
        ).append_column("end", pa.array(ends))


def _build_automata(references: DataFrame) -> DataFrame:
    def build_automaton(passages: pa.Table) -> pa.Table:
        payload = _Shard.of(passages).to_bytes()
        return pa.table(
            {
                "shard": passages["shard"][:1],
                "bytes": [len(payload)],
                "payload": [payload],
            }
        )

    by_shard = references.select("shard", "doc_id", "text").groupBy("shard")
    return by_shard.applyInArrow(
        build_automaton, "shard long, bytes long, payload binary"
    )


def _match_with_broadcast(
    candidates: DataFrame, automata: DataFrame, min_words: int
) -> DataFrame:
    """Broadcast all automata to avoid shuffling the text. The caller must check that they are small enough."""
    payloads = candidates.sparkSession.sparkContext.broadcast(
        dict(automata.select("shard", "payload").collect())
    )

    def match_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        loaded_shard_id = shard = None
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy())):
                if (shard_id := batch["shard"][start].as_py()) != loaded_shard_id:
                    loaded_shard_id = shard_id
                    shard = _Shard.from_bytes(payloads.value[shard_id])
                yield from shard.maximal_matches(
                    pa.table(batch[start:end]), min_words
                ).to_batches()

    return candidates.sortWithinPartitions("shard").mapInArrow(
        match_partition, _SPAN_SCHEMA
    )


def _match_with_shuffle(
    candidates: DataFrame,
    automata: DataFrame,
    min_words: int,
    slice_words: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Salt each shard's passages into slices and replicate its automaton to every slice, bypassing the driver."""
    slice_counts = scratch.hold(
        candidates.groupBy("shard").agg(
            ceil(F.sum("n_words") / slice_words).alias("slices")
        )
    )
    salt = pmod(xxhash64("block", "row", "first_word"), col("slices"))
    salted = candidates.join(slice_counts, "shard").withColumn("slice", salt)
    replicas = automata.join(slice_counts, "shard").selectExpr(
        "shard AS of_shard", "explode(sequence(0L, slices - 1)) AS for_slice", "payload"
    )

    def match_slice(passages: pa.Table, replica: pa.Table) -> pa.Table:
        return _Shard.from_bytes(replica["payload"][0].as_py()).maximal_matches(
            passages, min_words
        )

    return (
        salted.groupBy("shard", "slice")
        .cogroup(replicas.groupBy("of_shard", "for_slice"))
        .applyInArrow(match_slice, _SPAN_SCHEMA)
    )


def _remove_spans(rows: pa.Table, spans: pa.Table, schema: pa.Schema) -> pa.Table:
    """Remove the matched spans from one block's documents and return rows in ``CLEANED_SCHEMA``."""
    words, offsets = split_words(rows["text"])
    start_counts, end_counts = (
        np.bincount(
            offsets[spans["row"].to_numpy()] + spans[column].to_numpy(),
            minlength=len(words) + 1,
        )
        for column in ("start", "end")
    )
    is_kept = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_offsets = sizes_to_offsets(is_kept)[offsets]

    bounds = np.union1d(run_offsets(is_kept), offsets)
    starts = bounds[:-1][~is_kept[bounds[:-1]]]
    ends = bounds[1:][~is_kept[bounds[:-1]]]
    document_starts = offsets[offsets.searchsorted(starts, "right") - 1]
    ranges = pa.StructArray.from_arrays(
        [starts - document_starts, ends - document_starts], ["start", "end"]
    )
    removed = pa.ListArray.from_arrays(starts.searchsorted(offsets), ranges)

    counts = np.diff(offsets), np.diff(offsets - kept_offsets)
    return pa.table(
        [
            rows["doc_id"],
            *counts,
            removed,
            join_words(words.filter(is_kept), kept_offsets),
        ],
        schema=schema,
    )
