import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import pytest

from dwellmark.llm.queries import deduplicated_passages
from dwellmark.llm.repeats import RepeatIndex
from tests.llm.support import TextGenerator, documents, read_sample_rows
from tests.support import row_counts, rows, settings

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def reference_remove_repeats(records, min_length):
    """Yield the doc_id, removed (start, length) spans and remaining bytes for each record."""
    records = [(doc_id, (text or "").encode()) for doc_id, text in records]
    first_doc_ids = {}
    for doc_id, text in sorted(record for record in records if record[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    for doc_id, text in records:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1) if doc_id is not None else ():
            if first_doc_ids[text[start : start + min_length]] < doc_id:
                removed_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, tuple((span[0], len(span)) for span in spans), bytes(
            b for b, is_removed in zip(text, removed_mask) if not is_removed
        )


def collect_cleaned_docs(index):
    result = rows(index.remove_later_copies(), "doc_id", "removed", "kept")
    return Counter(
        (doc_id, tuple(tuple(span.values()) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in result
    )


def test_edge_case_rows_match_brute_force(spark):
    generator = TextGenerator(1)
    article = generator.text(300)
    passage = generator.text(30)
    multibyte_text = "é中😀" * 30
    texts = [
        None,
        "",
        passage[:49],
        passage[:49],
        passage[:50],
        passage[:25],
        passage[25:60],
        "a" * 3000,
        "a" * 60,
    ]
    texts += [
        multibyte_text,
        multibyte_text[1:] + "è",
        "\0" * 70,
        "\0" * 51,
        generator.text(40) * 3,
        generator.text(40_000) + article,
    ]
    texts += [generator.edited(article, 4) for _ in range(40)] + [article] * 20
    texts += [f"{generator.text(5)} {passage} {generator.text(5)}" for _ in range(60)]
    records = list(zip(generator.sample(range(-100, 100), len(texts)), texts))
    records += [
        records[20],
        (500, same_id_text := generator.text(40)),
        (500, same_id_text),
        (None, article),
        (None, None),
    ]
    with settings(spark, MULTI_PARTITION_CONF):
        assert collect_cleaned_docs(
            RepeatIndex(documents(spark, records), block_bytes=20_000)
        ) == Counter(reference_remove_repeats(records, 50))


@pytest.mark.parametrize(("length", "reach"), [(2, 1), (9, 2), (14, 3)])
def test_dense_repeats_match_brute_force_regardless_of_suffix_truncation(
    spark, length, reach
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    records = list(
        enumerate(
            texts + [rng.choice(texts)[3:] + rng.choice(texts)[:-3] for _ in range(20)]
        )
    )
    with settings(spark, MULTI_PARTITION_CONF):
        assert collect_cleaned_docs(
            RepeatIndex(documents(spark, records), length, reach)
        ) == Counter(reference_remove_repeats(records, length))


def test_groups_match_maximal_repeats_with_all_occurrences(spark):
    rng = random.Random(5)
    records = [
        (doc_id, "".join(rng.choices(["abcab", "a", "b", "cc"], k=14)))
        for doc_id in range(25)
    ]
    records.append((25, records[0][1]))
    occurrences_by_substring = defaultdict(set)
    for doc_id, text in records:
        for start in range(len(text)):
            for end in range(start + 6, len(text) + 1):
                position = doc_id, start
                occurrences_by_substring[text[start:end]].add(
                    (
                        position,
                        text[start - 1] if start else position,
                        text[end : end + 1] or position,
                    )
                )
    expected = set()
    for substring, occurrences in occurrences_by_substring.items():
        positions, left_contexts, right_contexts = map(frozenset, zip(*occurrences))
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected.add((len(substring), len(positions), min(positions)[0], positions))

    groups = defaultdict(set)
    with settings(spark, MULTI_PARTITION_CONF):
        index = RepeatIndex(documents(spark, records), min_length=6)
        for row in index.occurrences().collect():
            assert row.left_maximal
            groups[
                row.length, row.n_occurrences, row.first_doc_id, row.first_position
            ].add((row.doc_id, row.start))
    assert {
        (*group_key[:3], frozenset(positions))
        for group_key, positions in groups.items()
    } == expected
    assert index.groups.count() == len(expected)


@pytest.mark.parametrize(
    "records", [[], [(1, None), (2, ""), (3, TextGenerator(2).text(50))]]
)
def test_tables_without_repeats_are_unchanged(spark, records):
    assert collect_cleaned_docs(RepeatIndex(documents(spark, records))) == Counter(
        reference_remove_repeats(records, 50)
    )


def test_query_matches_brute_force(spark, tiny_data):
    expected = []
    for doc_id, spans, kept_bytes in reference_remove_repeats(
        read_sample_rows(tiny_data, "documents", "doc_id", "text"), 50
    ):
        n_removed = sum(length for _, length in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert row_counts(deduplicated_passages(spark, tiny_data)) == Counter(expected)
