"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dwellmark.llm.arrays import sizes_to_offsets, concat_ranges
from dwellmark.llm.batches import binary_column, column_to_bytes, split_batches

TOKEN_TYPE = np.dtype("<u4")

_SPACE = ord(" ")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 64


class BatchEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE never merges across the space before a word, so for these tokenizers each distinct word in a
    batch is encoded only once, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._token_bytes = _get_token_byte_lengths(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the token ids for each value in the ``text`` column."""
        if self._token_bytes is None:
            yield from (
                np.array(ids, TOKEN_TYPE) for ids in self._encode_whole(batch["text"])
            )
            return
        word_chunks = [
            _split_at_word_starts(chunk["text"]) for chunk in split_batches([batch])
        ]
        all_words = pa.chunked_array([words for words, _ in word_chunks], pa.binary())
        # Use the system allocator: Arrow's default pool would retain the old buffers after each hash table resize.
        dict_encoded = pc.dictionary_encode(
            all_words, memory_pool=pa.system_memory_pool()
        )
        distinct_words = (
            dict_encoded.chunks[-1].dictionary
            if len(dict_encoded)
            else pa.array([], pa.binary())
        )
        ids, id_offsets = self._encode_words(distinct_words)
        id_counts, word_offset = np.diff(id_offsets), 0
        for words, text_offsets in word_chunks:
            index_chunks = [
                chunk.indices.to_numpy()
                for chunk in dict_encoded.slice(word_offset, len(words)).chunks
            ]
            word_indices = np.concatenate([np.empty(0, np.int64), *index_chunks])
            word_offset += len(words)
            counts = id_counts[word_indices]
            yield from np.split(
                ids[concat_ranges(id_offsets[word_indices], counts)],
                sizes_to_offsets(counts)[text_offsets[1:-1]],
            )

    def _encode_whole(self, texts: pa.Array) -> Iterator[list[int]]:
        for chunk in split_batches([pa.record_batch({"text": texts})]):
            for encoding in self._tokenizer.encode_batch_fast(
                chunk["text"].to_pylist(), add_special_tokens=False
            ):
                yield encoding.ids

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-word offsets. Words that cannot merge share one tokenizer input."""
        data, offsets = column_to_bytes(words)
        starts = offsets[:-1]
        is_input_start = ~_get_word_start_mask(data)[starts] | (np.diff(offsets) == 1)
        is_input_start[::_WORDS_PER_CALL] = True
        inputs = binary_column(data, np.append(starts[is_input_start], len(data))).cast(
            pa.string()
        )
        ids = np.fromiter(chain.from_iterable(self._encode_whole(inputs)), TOKEN_TYPE)
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)


def _get_word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces followed by a character that cannot be whitespace."""
    space_indices = np.flatnonzero(data[:-1] == _SPACE)
    next_bytes = data[space_indices + 1]
    mask = np.zeros(len(data) + 1, bool)
    mask[
        space_indices[
            (next_bytes > _SPACE) & ~np.isin(next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES)
        ]
    ] = True
    return mask


def _split_at_word_starts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments that tokenize independently. Return the segments and per-text offsets."""
    data, offsets = column_to_bytes(texts)
    is_boundary = _get_word_start_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_column(data, boundaries), np.searchsorted(boundaries, offsets)


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer is not a plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )
