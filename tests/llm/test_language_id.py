import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dwellmark.llm.language_id import fit_language_id_model, identify_languages
from dwellmark.llm.queries import document_languages
from dwellmark.llm.sampling import sample_per_class
from tests.llm.support import TextGenerator, documents, make_df, read_sample_rows
from tests.support import rows

# Synthetic languages. "aa" is written in two scripts (Latin and Cyrillic).
LANGUAGE_GENERATORS = [
    ("aa", TextGenerator(1, 200, "abcdefg")),
    ("aa", TextGenerator(2, 200, "абвгдеж")),
    ("bb", TextGenerator(3, 200, "defghij")),
]


def make_examples_df(spark, records, num_partitions=3):
    return make_df(
        spark, records, {"lang": pa.string(), "text": pa.string()}, num_partitions
    )


@pytest.fixture(scope="module")
def labelled():
    examples = [
        (lang, generator.text(80))
        for lang, generator in LANGUAGE_GENERATORS
        for _ in range(60)
    ]
    return [
        *examples,
        *examples[:1] * 100,
        (None, "no label"),
        ("cc", None),
        ("cc", "1234 !"),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_language_id_model(make_examples_df(spark, labelled), centroids=2)


def test_learns_centroid_per_script_and_classifies_held_out_texts(spark, model):
    assert model.languages == ["aa", "aa", "bb", "bb"]
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    assert model.centroids[:, 0] @ model.centroids[:, 1] < 0.2
    labels, texts = zip(
        *(
            (lang, generator.text(100).upper())
            for lang, generator in LANGUAGE_GENERATORS * 20
        )
    )
    result_df = identify_languages(documents(spark, enumerate(texts)), model)
    assert dict(rows(result_df, "doc_id", "lang")) == dict(enumerate(labels))


def test_edge_case_rows_and_unknown_languages(spark, model):
    digit_prefixed_text = "123 " * 100_000 + LANGUAGE_GENERATORS[2][1].text(100)
    records = [
        (1, None),
        (2, ""),
        (3, "12 ² _ 😀"),
        (4, TextGenerator(4, 200, "acegikm").text(100)),
        (None, digit_prefixed_text),
    ]
    result = identify_languages(documents(spark, records * 2), model).collect()
    assert len(result) == 10
    for row in result:
        if row.doc_id in (1, 2, 3):
            assert (row.nearest, row.score, row.rejected) == ("und", 0, True)
        else:
            assert 0 < row.score <= 1 and row.nearest != "und"
            assert row.lang == ("und" if row.doc_id == 4 else "bb")


def test_scores_match_unhashed_tf_idf_and_ties_resolve_to_first_language(spark):
    def count_ngrams(text):
        return Counter(
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        )

    def l2_normalize(weights):
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(examples)) / (1 + doc_freq[ngram]))
            for ngram in count_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    generators = {"aa": TextGenerator(5, 20, "abc"), "bb": TextGenerator(6, 20, "bcd")}
    examples = [
        (lang, generator.text(9))
        for lang, generator in generators.items()
        for _ in range(10)
    ]
    examples += [("zz", text) for lang, text in examples if lang == "bb"]
    doc_freq = Counter(ngram for _, text in examples for ngram in count_ngrams(text))
    centroids = {
        label: l2_normalize(
            sum(
                (vectorize(text) for lang, text in examples if lang == label), Counter()
            )
        )
        for label in generators
    }

    texts = [generator.text(4) for generator in generators.values() for _ in range(10)]
    model = fit_language_id_model(make_examples_df(spark, examples), centroids=1)
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        vector = vectorize(texts[row.doc_id])
        score, nearest = max(
            (sum(vector[ngram] * centroid[ngram] for ngram in vector), lang)
            for lang, centroid in centroids.items()
        )
        assert (row.nearest, row.score) == (nearest, pytest.approx(score, abs=1e-5))


def test_model_is_independent_of_partitioning(spark, labelled, model):
    assert np.array_equal(
        fit_language_id_model(
            make_examples_df(spark, labelled[::-1], 1), centroids=2
        ).centroids,
        model.centroids,
    )


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = fit_language_id_model(make_examples_df(spark, []))
    assert rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model),
        "lang",
        "score",
    ) == [("und", 0)]


def test_sample_is_capped_per_class_and_weights_sum_to_class_size(spark):
    input_df = spark.range(5000).selectExpr(
        "id", "if(id < 20, 'rare', 'common') AS label"
    )
    totals_df = (
        sample_per_class(input_df, "label", "id", 100)
        .groupBy("label")
        .agg({"*": "count", "weight": "sum"})
    )
    expected = [("common", 100, pytest.approx(4980)), ("rare", 20, 20)]
    assert sorted(rows(totals_df, "label", "count(1)", "sum(weight)")) == expected


def test_query_is_accurate_on_held_out_documents(spark, small_data):
    labels = dict(read_sample_rows(small_data, "documents", "doc_id", "lang"))
    result = document_languages(spark, small_data).collect()
    assert len(result) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.97
    )
