import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dwellmark.llm.packing import (
    HarmonicBinPacker,
    Piece,
    pack_documents,
    explode_pieces,
)
from dwellmark.llm.queries import TOKENIZER_FILE, packed_pieces
from dwellmark.llm.tokens import BatchEncoder
from tests.llm.support import TextGenerator, documents, read_sample_rows
from tests.support import executed_plan, rows


def vocabulary(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_edge_case_text(name):
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\0\x1c\x85\xa0 　aé1.'’中😀",
        "'s",
        "'ll",
        "word",
        " word",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
    ] + ["x" * 3000, " " * 300]
    encoder = BatchEncoder(Path(vocabulary(name)).read_text(encoding="utf-8"))
    for batch in (
        texts,
        ["", ""],
        ["", "a ", "b"],
        [TextGenerator(1).text(40_000), "", "end"],
    ):
        assert [
            ids.tolist() for ids in encoder.encode(pa.record_batch({"text": batch}))
        ] == expected_token_ids(batch, name)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 128),
    st.integers(2, 20),
    st.sampled_from([0, 0.05, 0.3, 1]),
)
def test_bins_contain_each_token_once_and_fixed_piece_count_per_size_class(
    lengths, capacity, n_classes, max_padding
):
    input_pieces = [
        Piece(doc_id, 0, np.arange(length), length)
        for doc_id, length in enumerate(lengths)
    ]
    sequences = list(
        HarmonicBinPacker(capacity, n_classes, max_padding).pack(input_pieces)
    )
    output_pieces = [piece for _, pieces in sequences for piece in pieces]
    assert all(piece.ids[0] == piece.start for piece in output_pieces)
    assert sorted((piece.doc_id, i) for piece in output_pieces for i in piece.ids) == [
        (piece.doc_id, i) for piece in input_pieces for i in piece.ids
    ]
    token_counts = [sum(len(piece.ids) for piece in pieces) for _, pieces in sequences]
    assert all(0 < n_tokens <= capacity for n_tokens in token_counts)
    if max_padding * capacity >= n_classes:
        assert all(
            n_tokens >= (1 - max_padding) * capacity for n_tokens in token_counts[:-1]
        )
    if max_padding == 1:
        assert len(output_pieces) == sum(-(-length // capacity) for length in lengths)
    for size_class, pieces in sequences:
        if size_class < n_classes:
            assert [capacity // len(piece.ids) for piece in pieces] == [
                size_class
            ] * size_class


def test_edge_case_rows_round_trip(spark):
    records = [
        (1, None),
        (2, ""),
        (3, "twice over"),
        (3, "twice over"),
        (None, "no id"),
        (4, TextGenerator(2).text(5000)),
    ]
    sequences_df = pack_documents(
        documents(spark, records), vocabulary(), end_id=7, capacity=64, pad_id=9
    ).cache()
    actual = Counter()
    for doc_id, start, ids in rows(
        explode_pieces(sequences_df), "doc_id", "start", "token_ids"
    ):
        actual.update(
            (doc_id, *token)
            for token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        )
    expected = zip(records, expected_token_ids(text for _, text in records))
    assert actual == Counter(
        (doc_id, *token)
        for (doc_id, _), ids in expected
        for token in enumerate([*ids, 7])
    )
    for n_tokens, ids in rows(sequences_df, "n_tokens", "token_ids"):
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == [9] * (64 - n_tokens)
    sequences_df.unpersist()


def test_empty_table_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), vocabulary(), end_id=1).count() == 0


def test_query_packs_sample_with_low_padding_and_no_shuffle(spark, tiny_data):
    result = packed_pieces(spark, tiny_data)
    assert "Exchange" not in executed_plan(result)
    doc_ids, texts = zip(*read_sample_rows(tiny_data, "documents", "doc_id", "text"))
    tokens_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(doc_ids, expected_token_ids(texts))
    }
    pieces = result.collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) >= 0.98 * 2048 * len(sequence_lengths)
