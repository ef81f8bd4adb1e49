import random
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmark.llm.arrays import sizes_to_offsets
from dwellmark.llm.automaton import SuffixAutomaton
from dwellmark.llm.batches import select_texts
from dwellmark.llm.blocks import BLOCK_BYTES, store_blocks
from dwellmark.llm.queries import deduplicated_substrings
from dwellmark.llm.substring_routing import PassageRole, route_passages
from dwellmark.llm.substrings import remove_repeated_substrings
from dwellmark.runtime import ScratchDir
from tests.llm.support import TextGenerator, documents, read_sample_rows
from tests.support import row_counts, rows

SHARDED_OPTIONS = {"shard_words": 2000, "max_broadcast_bytes": 0, "block_bytes": 2**16}
DOCUMENTS_STRATEGY = st.lists(
    st.tuples(st.integers(-2, 3), st.text("abc", max_size=12)), max_size=6
)


def reference_substring_dedup(records, window):
    tokenized = [
        (doc_id, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in records
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized:
        removed_mask = [False] * len(words)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[words[start : start + window]] < doc_id:
                removed_mask[start : start + window] = [True] * window
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        yield doc_id, len(words), sum(removed_mask), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), cleaned_text


def assert_matches_reference(spark, records, window, **options):
    cleaned_rows = remove_repeated_substrings(
        documents(spark, records), window, **options
    ).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row.text) for row in cleaned_rows
    )
    assert actual == Counter(reference_substring_dedup(records, window))


def as_arrays(records):
    symbols = np.array([ord(char) for _, text in records for char in text], np.int32)
    return (
        symbols,
        sizes_to_offsets([len(text) for _, text in records]),
        np.array([doc_id for doc_id, _ in records], np.int64),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(DOCUMENTS_STRATEGY, DOCUMENTS_STRATEGY)
def test_matching_statistics_match_brute_force_suffix_search(references, queries):
    def longest_suffix_match(doc_id, text):
        earlier_text = "|".join(
            reference for reference_id, reference in references if reference_id < doc_id
        )
        return max(
            length
            for length in range(len(text) + 1)
            if text[len(text) - length :] in earlier_text
        )

    automaton = SuffixAutomaton.of(*as_arrays(references))
    expected = [
        longest_suffix_match(doc_id, text[: end + 1])
        for doc_id, text in queries
        for end in range(len(text))
    ]
    assert automaton.matching_statistics(*as_arrays(queries)).tolist() == expected
    assert len(automaton.lengths) <= 2 * sum(len(text) for _, text in references) + 1


@pytest.mark.parametrize("options", [{}, SHARDED_OPTIONS])
def test_injected_repeats_and_edge_case_rows_match_brute_force(spark, options):
    generator = TextGenerator(1)
    source = generator.words(300)
    frequent_text = generator.text(120)
    long_text = generator.text(40_000)
    null_id_text = generator.text(60)
    texts = [
        " ".join(source),
        "\t " + " \r\n\x0b\x0c".join(source[10:60]) + "\n",
        f"{generator.text(30)} {' '.join(source[100:149])} {generator.text(30)}",
        " ".join(source[:80] + source[200:]).upper(),
        "\N{NO-BREAK SPACE}".join(source[:3])
        + " é😀 \x1c\0 "
        + " ".join(source[3:90] + source[200:]),
        long_text,
        generator.edited(long_text, 40),
        *("ha " * 5000, "ha " * 49, "ha " * 3000, "x" * 5000, None, "", " \n "),
        *(
            f"{generator.text(20)} {generator.edited(frequent_text, i % 3)} {generator.text(20)}"
            for i in range(150)
        ),
    ]
    same_id_text = generator.text(70)
    records = [
        *enumerate(texts, -3),
        (-2, texts[1]),
        (900, same_id_text),
        (900, f"{same_id_text} {same_id_text}"),
    ]
    records += [(None, texts[0]), (None, null_id_text), (901, null_id_text)]
    assert_matches_reference(spark, records, 50, **options)


@pytest.mark.parametrize(
    ("window", "options"), [(1, {}), (4, SHARDED_OPTIONS), (12, {})]
)
def test_overlapping_repeats_from_small_vocabulary_match_brute_force(
    spark, window, options
):
    rng = random.Random(window)
    vocabulary = (
        "ab"
        if window > 10
        else "abcde" if window > 1 else [str(i) for i in range(4000)]
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(200)]
    assert_matches_reference(
        spark, list(zip(rng.sample(range(1000), 200), texts)), window, **options
    )


def test_routing_avoids_skew_from_near_duplicates_and_skips_unique_text(spark):
    generator = TextGenerator(2)
    text = generator.text(400)
    docs_df = documents(
        spark,
        enumerate(
            [*(generator.edited(text, 2) for _ in range(1500)), generator.text(5000)]
        ),
    )
    with ScratchDir(spark) as scratch:
        passages_df = route_passages(
            store_blocks(select_texts(docs_df), scratch, BLOCK_BYTES),
            50,
            scratch,
            BLOCK_BYTES,
        )
        words_per_key = rows(
            passages_df.filter(f"role = {PassageRole.REFERENCE.value}")
            .groupBy("home")
            .sum("n_words")
        )
        assert max(n_words for _, n_words in words_per_key) < 0.01 * 1500 * 400
        assert passages_df.filter("doc_id = 1500").isEmpty()


@pytest.mark.parametrize("records", [[], [(1, None), (2, "too short")]])
def test_empty_table_and_texts_shorter_than_window(spark, records):
    assert_matches_reference(spark, records, 50)


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    reference_rows = reference_substring_dedup(
        read_sample_rows(small_data, "documents", "doc_id", "text"), 50
    )
    expected = Counter(
        (*row[:3], sha256(row[4].encode()).hexdigest()) for row in reference_rows
    )
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert row_counts(deduplicated_substrings(spark, small_data)) == expected
