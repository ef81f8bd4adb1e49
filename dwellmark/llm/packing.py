"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a sequence of class k holds
exactly k pieces. Placing a piece therefore requires no search and no knowledge of other pieces: each task keeps one
open sequence per class and packs its own partition, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr, inline

from dwellmark.llm.batches import Batches, arrow_schema, rows_to_batches, select_texts
from dwellmark.llm.tokens import TOKEN_TYPE, BatchEncoder

SEQUENCE_SCHEMA = """
    sequence_id long, size_class int, n_tokens int, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>
"""


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    classes: int = 16,
    max_padding: float = 0.03,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text), append ``end_id`` to each and pack the tokens into sequences.

    Returns one row per sequence (see ``SEQUENCE_SCHEMA``). token_ids holds ``capacity`` little-endian unsigned 32-bit
    ids, padded with ``pad_id`` after the first n_tokens. Every token of every document belongs to exactly one piece.
    Which pieces share a sequence depends on how the input is partitioned.

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Duplicate rows are each
    packed, a null doc_id stays null, other columns are ignored, and empty input returns no sequences.

    Args:
        tokenizer_file: path to a ``tokenizers`` JSON file. It only needs to exist on the driver.
        classes: the number of size classes. The last class takes all pieces that are too short for the others.
        max_padding: the maximum fraction of padding in a sequence, except for each task's last one. Documents are
            split to meet this limit. At 1, only documents longer than a sequence are split.
    """
    if capacity < 1 or classes < 2 or not 0 <= max_padding <= 1:
        raise ValueError(
            "Packing needs a positive capacity, two classes and a max_padding from 0 to 1"
        )
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = arrow_schema(SEQUENCE_SCHEMA)
    end_token = np.array([end_id], TOKEN_TYPE)

    def tokenize(batches: Batches) -> Iterator[Piece]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_json.value)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch), strict=True
            ):
                yield Piece(
                    doc_id,
                    0,
                    np.concatenate([token_ids, end_token]),
                    len(token_ids) + 1,
                )

    def build_row(sequence_id: int, size_class: int, pieces: list[Piece]) -> tuple:
        token_ids = np.full(capacity, pad_id, TOKEN_TYPE)
        piece_metadata = []
        offset = 0
        for piece in pieces:
            token_ids[offset : offset + len(piece.ids)] = piece.ids
            piece_metadata.append(
                (piece.doc_id, piece.start, len(piece.ids), offset, piece.doc_tokens)
            )
            offset += len(piece.ids)
        return sequence_id, size_class, offset, token_ids.tobytes(), piece_metadata

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        sequences = HarmonicBinPacker(capacity, classes, max_padding).pack(
            tokenize(batches)
        )
        numbered = enumerate(sequences, TaskContext.get().partitionId() << 32)
        return rows_to_batches(
            (build_row(sequence_id, *sequence) for sequence_id, sequence in numbered),
            schema,
        )

    return select_texts(documents).mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of token_ids and their CRC-32 checksum."""
    bytes_per_token = TOKEN_TYPE.itemsize
    piece_tokens = expr(
        f"substring(token_ids, int(offset * {bytes_per_token} + 1), int(length * {bytes_per_token}))"
    )
    return (
        sequences.select("sequence_id", "size_class", "token_ids", inline("pieces"))
        .withColumn("token_ids", piece_tokens)
        .withColumn("ids_crc32", crc32("token_ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "size_class",
            "token_ids",
        )
    )


class HarmonicBinPacker:
    """Online bin packer that tracks one task's open sequences. See ``pack_documents`` for the arguments."""

    def __init__(self, capacity: int, classes: int, max_padding: float):
        self._capacity = capacity
        self._last_class = classes
        self._slack = int(max_padding * capacity)
        self._open: dict[int, list[Piece]] = {}
        self._short: list[Piece] = []
        self._room = capacity

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield the size class and pieces of each sequence as soon as it is complete."""
        for document in documents:
            for piece in self._cut_to_fit(document):
                size_class = self._capacity // len(piece.ids)
                if size_class >= self._last_class:
                    yield from self._next_fit(piece)
                    continue
                self._open.setdefault(size_class, []).append(piece)
                if len(self._open[size_class]) == size_class:
                    yield size_class, self._open.pop(size_class)
        for size_class in sorted(self._open):
            for piece in self._open.pop(size_class):
                yield from self._next_fit(piece)
        if self._short:
            yield self._close_short()

    def _cut_to_fit(self, piece: Piece) -> Iterator[Piece]:
        """Split off prefixes that exactly fill a slot of the next class, until the rest fits without excess padding."""
        while True:
            size_class, padding = divmod(self._capacity, len(piece.ids))
            if size_class >= self._last_class or (
                size_class and padding <= self._slack
            ):
                yield piece
                return
            head, piece = piece.cut(self._capacity // (size_class + 1))
            yield head

    def _next_fit(self, piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
        """Add a piece to the last class's open sequence using next-fit, yielding that sequence if it overflows."""
        if len(piece.ids) > self._room:
            if self._room > self._slack:
                head, piece = piece.cut(self._room)
                self._short.append(head)
            yield self._close_short()
        self._short.append(piece)
        self._room -= len(piece.ids)

    def _close_short(self) -> tuple[int, list[Piece]]:
        pieces, self._short, self._room = self._short, [], self._capacity
        return self._last_class, pieces
