import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from dwellmark.llm import simhash
from dwellmark.llm.queries import near_duplicate_documents
from tests.llm.support import (
    TextGenerator,
    documents,
    make_df,
    connected_components,
    read_sample_rows,
)
from tests.support import row_counts, rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_components(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def make_edge_case_corpus():
    generator = TextGenerator(1)
    article = generator.text(1500)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "two\x0bwords",
        "Émile É",
        "émile é",
        "a\xa0b c d",
        "a b c d",
    ]
    texts.append(generator.text(20_000))
    records = list(
        enumerate(
            [*texts, article, *(generator.edited(article, 3) for _ in range(12))], -3
        )
    )
    return [*records, records[3], records[4], (None, article)]


def test_edge_case_rows_match_brute_force(spark):
    records = make_edge_case_corpus()
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in records}
    components = reference_components(
        {doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None}
    )
    result = rows(simhash.cluster_by_simhash(documents(spark, records)))
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in result
    ) == Counter(
        (doc_id, fingerprints[doc_id], components.get(doc_id)) for doc_id, _ in records
    )

    input_df = documents(spark, records)
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in {None, *components.values()}
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_variants"),
    [(0, 10**6), (1, 10**6), (3, 120_000), (4, 10**6)],
)
def test_finds_all_near_duplicates_regardless_of_differing_bit_positions(
    spark, monkeypatch, max_distance, shard_variants
):
    rng = random.Random(max_distance)

    def flip_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    values = []
    for bits in (range(64), range(52, 64), range(8)):
        for count in [0, 1, 2, 3, 4, 5] * 10:
            values += [base := rng.getrandbits(64), flip_bits(base, count, bits)]
    values += [flip_bits(values[0], 5) for _ in range(200)]
    rng.shuffle(values)
    fingerprints = dict(enumerate(values))
    signed_records = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    input_df = make_df(
        spark, signed_records, {"doc_id": pa.int64(), "fingerprint": pa.int64()}
    )
    monkeypatch.setattr(
        simhash, "fingerprints", lambda df, _words: df.select("doc_id", "fingerprint")
    )
    clusters_df = simhash.cluster_by_simhash(
        input_df, max_distance=max_distance, shard_variants=shard_variants
    )
    assert dict(rows(clusters_df, "doc_id", "component_id")) == reference_components(
        fingerprints, max_distance
    )


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_data):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_sample_rows(tiny_data, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert row_counts(near_duplicate_documents(spark, tiny_data)) == Counter(expected)


def test_tie_break_is_deterministic_for_duplicates_differing_in_other_columns(spark):
    schema = {"doc_id": pa.int64(), "text": pa.string(), "row": pa.string()}
    input_df = make_df(
        spark, [(1, "one text", source) for source in "bac"], schema, partitions=1
    )
    assert rows(simhash.drop_near_duplicates(input_df), *schema) == [
        (1, "one text", "a")
    ]
