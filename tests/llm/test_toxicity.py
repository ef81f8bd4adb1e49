from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from dwellmark.llm.ordinal import SparseMatrix, fit_cumulative_link
from dwellmark.llm.queries import document_toxicity, read_table
from dwellmark.llm.toxicity import drop_toxic, fit_severity, grade_documents
from tests.llm.support import TextGenerator, documents, make_df, read_sample_rows
from tests.support import row_counts, executed_plan, rows

# Synthetic toxic word stems, keyed by severity grade from mild to severe.
TOXIC_STEMS = {1: "grumz", 2: "snarq", 4: "vilex"}
TEXT_GENERATOR = TextGenerator(1, vocabulary=300)


def make_labels_df(spark, records):
    return make_df(spark, records, {"doc_id": pa.int64(), "grade": pa.int32()})


def generate_graded_text(grade, length=100):
    toxic_words = (
        [TOXIC_STEMS[grade] + suffix for suffix in TEXT_GENERATOR.words(length // 25)]
        if grade
        else []
    )
    return " ".join(TEXT_GENERATOR.words(length) + toxic_words)


@pytest.fixture(scope="module")
def model(spark):
    grades = dict(enumerate([0, 0, 1, 2, 4] * 80))
    records = [
        (doc_id, generate_graded_text(grade)) for doc_id, grade in grades.items()
    ]
    edge_case_labels = [(None, 1), (0, None), (5, 0), (9999, 4), (1000, 0)]
    corpus_df = documents(spark, [*records, (1000, None), (None, "x")])
    return fit_severity(
        corpus_df, make_labels_df(spark, [*grades.items(), *edge_case_labels])
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2.5]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    matrix = SparseMatrix(*np.nonzero(features), features.ravel(), 3)
    fitted = fit_cumulative_link(matrix, ranks, np.ones(len(ranks)), penalty=0.1)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.08)


def test_predicts_grades_for_held_out_texts_with_unseen_word_forms(spark, model):
    assert model.grades.tolist() == [0, 1, 2, 4] and np.all(
        np.diff(model.thresholds) > 0
    )
    true_grades = [0, 1, 2, 4] * 25
    predictions = grade_documents(
        documents(
            spark,
            enumerate(generate_graded_text(grade).title() for grade in true_grades),
        ),
        model,
    ).collect()
    assert (
        np.mean([row.grade == true_grades[row.doc_id] for row in predictions]) >= 0.97
    )
    for row in predictions:
        assert min(row.probabilities) >= 0 and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.expected_severity == pytest.approx(model.grades @ row.probabilities)
        assert row.toxic == (true_grades[row.doc_id] > 0)


def test_fit_uses_all_informative_features_and_matches_dense_solver(spark):
    generator = TextGenerator(2, vocabulary=2500)
    grades = np.array([0, 1] * 100)
    texts = [
        generator.choices(generator.vocabulary[1000 * grade :][:1500], k=300)
        for grade in grades
    ]
    stem_counts = [
        Counter(
            (word[:n], n) for word in text for n in (*range(3, len(word) + 1), None)
        )
        for text in texts
    ]
    doc_freqs = [
        Counter(stem for counts in stem_counts[grade::2] for stem in counts)
        for grade in (0, 1)
    ]
    informative_stems = [
        stem
        for stem, n in (doc_freqs[0] + doc_freqs[1]).items()
        if (n - 2 * doc_freqs[0][stem]) ** 2 >= 9 * n
    ]
    matrix = np.array(
        [
            [counts[stem] * 100 / (300 + 100) for stem in informative_stems]
            for counts in stem_counts
        ]
    )

    # Run Newton's method on the feature kernel. The large constant approximates the unregularized threshold.
    kernel = matrix @ matrix.T / 30 + 1e6
    scores = np.zeros(len(texts))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-scores))
        jacobian = np.eye(len(texts)) + kernel * (probabilities * (1 - probabilities))
        scores -= np.linalg.solve(jacobian, scores - kernel @ (grades - probabilities))

    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    model = fit_severity(
        corpus_df, make_labels_df(spark, enumerate(grades)), penalty=30
    )
    assert len(model.features) == len(informative_stems) > 2000
    predictions = sorted(
        rows(grade_documents(corpus_df, model), "doc_id", "expected_severity")
    )
    assert [severity for _, severity in predictions] == pytest.approx(
        probabilities, abs=1e-3
    )


def test_handles_edge_case_rows(spark, model):
    clean_records = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_graded_text(0)),
        (None, generate_graded_text(0)),
    ]
    input_df = documents(
        spark,
        [
            *clean_records,
            *clean_records,
            (5, generate_graded_text(4, 50_000)),
            (None, generate_graded_text(2)),
        ],
    )
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert row_counts(filtered_df, "doc_id", "text") == {
        record: 2 for record in clean_records
    }
    assert set(
        rows(
            grade_documents(input_df.filter("doc_id < 4"), model),
            "expected_severity",
            "grade",
        )
    ) == {(0, 0)}
    assert grade_documents(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("known", "grade"),
    [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 3)], 3), ([(1, 0), (2, 1)], 0)],
)
def test_uninformative_labels_yield_constant_grade(spark, known, grade):
    input_df = documents(spark, [(1, "some text"), (2, "some text")])
    assert (
        rows(
            grade_documents(
                input_df, fit_severity(input_df, make_labels_df(spark, known))
            ),
            "grade",
        )
        == [(grade,)] * 2
    )


def test_model_fit_on_sample_labels_generalises_to_held_out_documents(
    spark, small_data
):
    corpus_df = read_table(spark, small_data, "documents")
    labels_df = read_table(spark, small_data, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    is_held_out = col("doc_id") % 4 == 0
    predictions_df = grade_documents(
        corpus_df, fit_severity(corpus_df, labels_df.filter(~is_held_out))
    ).select("doc_id", "toxic")
    confusion_matrix = row_counts(
        predictions_df.join(labels_df.filter(is_held_out), "doc_id"), "grade", "toxic"
    )
    assert confusion_matrix[1, True] >= 2 * confusion_matrix[1, False]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_query_grades_every_document_without_a_shuffle(spark, tiny_data):
    result = document_toxicity(spark, tiny_data)
    assert "Exchange" not in executed_plan(result)
    predictions = dict(rows(result, "doc_id", "toxic"))
    assert len(predictions) == len(read_sample_rows(tiny_data, "documents", "doc_id"))
    labels = read_sample_rows(tiny_data, "labels", "doc_id", "toxic")
    assert np.mean([predictions[doc_id] == toxic for doc_id, toxic in labels]) > 0.95
