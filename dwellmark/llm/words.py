"""Unicode-aware case folding and tokenization that ignores punctuation."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from dwellmark.llm.arrays import (
    SpanHashes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    hash_sequences,
)
from dwellmark.llm.batches import Batches, split_batches

# Code points from kana through the common CJK ideographs, which are written without spaces between words.
_UNSPACED_SCRIPT_RANGE = range(0x3040, 0xA000)


def build_case_fold_table(with_digits: bool = True) -> np.ndarray:
    """Build a lookup table that maps letters to lower case and all other code points to 0.

    If ``with_digits`` is true, digits and combining marks are also kept.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_token_char = (
        np.strings.isalnum(characters)
        if with_digits
        else np.strings.isalpha(characters)
    )
    if with_digits:
        is_token_char[: _UNSPACED_SCRIPT_RANGE.start] |= [
            unicodedata.category(chr(code))[0] == "M"
            for code in range(_UNSPACED_SCRIPT_RANGE.start)
        ]
    table = code_points * is_token_char
    for code in np.flatnonzero(is_token_char & np.strings.isupper(characters)):
        table[code] = ord(chr(code).lower()[0])
    return table


def fold_case(text: str, table: np.ndarray) -> np.ndarray:
    """Map each character of ``text`` through a table from ``build_case_fold_table``."""
    return table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))


class TokenizedTexts:
    """Tokens of a batch of texts. A token is an alphanumeric run or a single character of an unspaced script.

    Attributes:
        starts, ends: each token's character offsets in the concatenated texts.
        text_starts: each text's character offset in the concatenated texts.
        offsets: the index of each text's first token, followed by the total token count.
        texts: the index of the text that each token belongs to.
        hashes: each token's hash.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray):
        strings = texts.to_pylist()
        characters = fold_case(" ".join(strings), table)
        is_token_char = characters > 0
        is_spaced_script = is_token_char & (
            (characters < _UNSPACED_SCRIPT_RANGE.start)
            | (characters >= _UNSPACED_SCRIPT_RANGE.stop)
        )
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~(is_spaced_script[:-1] & is_spaced_script[1:])
        self.starts = np.flatnonzero(is_token_char & is_boundary[:-1])
        self.ends = np.flatnonzero(is_token_char & is_boundary[1:]) + 1
        self.text_starts = sizes_to_offsets([len(string) + 1 for string in strings])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.texts = offsets_to_segment_ids(self.offsets)
        self._spans = SpanHashes(characters)
        self.hashes = self._spans.of(self.starts, self.ends)

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of tokens with at least ``length`` characters, and their prefix hashes at that length."""
        token_indexes = np.flatnonzero(self.ends - self.starts >= length)
        starts = self.starts[token_indexes]
        # Invert the bits so that a prefix does not collide with a whole token of the same spelling.
        return token_indexes, ~self._spans.of(starts, starts + length)

    def ngrams(self, pattern: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token indexes and hashes of the n-grams defined by ``pattern``, a list of ascending offsets.

        N-grams that cross a text boundary are excluded. The hash does not depend on gaps in the pattern.
        """
        num_windows = max(len(self.hashes) - pattern[-1], 0)
        hashes = hash_sequences(
            [self.hashes[offset : offset + num_windows] for offset in pattern]
        )
        token_indexes = np.flatnonzero(
            self.texts[:num_windows] == self.texts[pattern[-1] :]
        )
        return token_indexes, hashes[token_indexes]


def tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    """Split batches into small chunks and yield each with its tokenized ``text`` column."""
    table = build_case_fold_table()
    for chunk in split_batches(batches):
        yield chunk, TokenizedTexts(chunk["text"], table)
