"""Grade document toxicity with ordinal regression on sparse text features.

Features are words and word prefixes (an approximation of stemming), measured as occurrences per hundred words.
A single weight vector scores each document, and ascending thresholds convert the score to a probability per grade.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from dwellmark.llm.arrays import (
    HashGroups,
    HashIndex,
    combine_hashes,
    offsets_to_segment_ids,
)
from dwellmark.llm.batches import (
    Batches,
    elements_of,
    split_batches,
    select_texts,
    sanitize_text,
)
from dwellmark.llm.ordinal import (
    SparseMatrix,
    exceedance_probabilities,
    fit_cumulative_link,
)
from dwellmark.llm.sampling import sample_per_class
from dwellmark.llm.words import TokenizedTexts, build_case_fold_table, tokenize_batches
from dwellmark.runtime import ScratchDir

PREFIX_LENGTHS = range(3, 9)
# Smoothing term added to every document's length, so that one word cannot dominate a very short document's score.
PRIOR_WORDS = 100

# Minimum chi-squared statistic for selecting a feature, equivalent to three standard errors.
_MIN_CHI_SQUARED = 9
_CHUNKS_PER_COUNT_BATCH = 16


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: sorted ``features`` hashes, their ``weights``, and the ``thresholds`` between ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    penalty: float = 0.1,
) -> SeverityModel:
    """Train a severity model on ``documents`` (doc_id, text) and ``labels`` (doc_id, grade). Grade 0 is non-toxic.

    Any number of integer grades is supported. Labels with a null in either column or no matching document are
    ignored, and texts are deduplicated within each grade. With a single grade, the model always predicts that grade;
    with none, it predicts grade 0.

    Args:
        max_examples: the maximum number of labelled rows sampled per grade. Samples are reweighted to the original
            grade distribution. All of their features that are associated with the grade are used.
        penalty: the L2 regularisation strength.
    """
    labels = labels.select(
        col("doc_id").cast("long"), col("grade").cast("int")
    ).dropna()
    # Broadcast the sample (at most max_examples ids per grade) to avoid shuffling the corpus.
    sampled_labels = broadcast(
        sample_per_class(labels, "grade", "doc_id", max_examples)
    )
    with ScratchDir(documents.sparkSession) as scratch:
        examples = scratch.hold(
            select_texts(documents)
            .join(sampled_labels, "doc_id")
            .groupBy("text", "grade")
            .agg(F.max("weight").alias("weight"))
        )
        features = _select_features(examples)
        rows = _build_feature_rows(examples, features).toArrow().sort_by("ticket")
    if not rows.num_rows:
        return SeverityModel(features, np.empty(0), np.empty(0), np.zeros(1))
    grades, ranks = np.unique(rows["grade"].to_numpy(), return_inverse=True)
    (columns, offsets), (values, _) = elements_of(rows["features"]), elements_of(
        rows["rates"]
    )
    matrix = SparseMatrix(
        offsets_to_segment_ids(offsets), columns, values, len(features)
    )
    sample_weights = rows["weight"].to_numpy()
    return SeverityModel(
        features,
        *fit_cumulative_link(
            matrix, ranks, sample_weights / sample_weights.mean(), penalty
        ),
        grades,
    )


def grade_documents(
    documents: DataFrame, model: SeverityModel, max_severity: float = 0.5
) -> DataFrame:
    """Return doc_id, expected_severity, grade, probabilities and toxic for each row of ``documents`` (doc_id, text).

    probabilities has one entry per model grade. expected_severity is the mean of that distribution and grade is its
    median, with ties going to the lower grade. A document is toxic if expected_severity exceeds ``max_severity``.

    Texts are scored in full and no shuffle is needed. A text that is null or has no words gets the lowest grade with
    probability 1. Duplicate rows and null ids each produce a result, other columns are ignored, and an empty input
    produces an empty result.
    """
    graded = documents.select(
        "doc_id", _build_severity_column(model).alias("severity")
    ).select("doc_id", "severity.*")
    return graded.withColumn("toxic", col("expected_severity") > max_severity)


def drop_toxic(
    documents: DataFrame, model: SeverityModel, max_severity: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``grade_documents`` would flag as toxic, preserving all columns."""
    return documents.filter(
        _build_severity_column(model)["expected_severity"] <= max_severity
    )


def _build_severity_column(model: SeverityModel) -> Column:
    def score_chunk(words: TokenizedTexts, index: HashIndex) -> pa.StructArray:
        text_ids, feature_ids, rates = _find_feature_occurrences(words, index)
        scores = np.bincount(
            text_ids, rates * model.weights[feature_ids], len(words.offsets) - 1
        )
        exceedance = exceedance_probabilities(
            np.where(np.diff(words.offsets) > 0, scores, -np.inf), model.thresholds
        )
        probabilities = -np.diff(exceedance, prepend=1, append=0) + 0.0
        columns = {
            "expected_severity": probabilities @ model.grades,
            "grade": model.grades[(exceedance > 0.5).sum(axis=1)].astype(np.int32),
            "probabilities": pa.array(list(probabilities)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    @arrow_udf("expected_severity double, grade int, probabilities array<double>")
    def predict_severity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        case_fold_table = build_case_fold_table()
        index = HashIndex(model.features)
        for texts in text_batches:
            chunks = split_batches([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [
                    score_chunk(TokenizedTexts(chunk["text"], case_fold_table), index)
                    for chunk in chunks
                ]
            )

    return predict_severity(sanitize_text())


def _iter_feature_hashes(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes) for whole words, then for each prefix length."""
    yield np.arange(len(words.hashes)), words.hashes
    yield from map(words.prefixes, PREFIX_LENGTHS)


def _find_feature_occurrences(
    words: TokenizedTexts, index: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature index and rate contribution of every occurrence of a selected feature."""
    occurrences = []
    for word_indices, hashes in _iter_feature_hashes(words):
        matches, feature_ids = index.find(hashes)
        occurrences.append((words.texts[word_indices[matches]], feature_ids))
    text_ids, feature_ids = map(np.concatenate, zip(*occurrences))
    return text_ids, feature_ids, 100 / (np.diff(words.offsets)[text_ids] + PRIOR_WORDS)


def _select_features(examples: DataFrame) -> np.ndarray:
    """Return the hashes of features whose presence is associated with the grade, by Pearson's chi-squared test."""
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return np.empty(0, np.uint64)

    def extract_distinct_features(
        chunk: pa.RecordBatch, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature hash and grade of each distinct (text, feature) pair."""
        word_indices, hashes = map(np.concatenate, zip(*_iter_feature_hashes(words)))
        text_ids = words.texts[word_indices]
        pairs = HashGroups(combine_hashes(hashes, text_ids.view(np.uint64)))
        return pairs.first(hashes), chunk["grade"].to_numpy()[pairs.first(text_ids)]

    def count_document_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunk_features = starmap(extract_distinct_features, tokenize_batches(batches))
        while buffered := list(islice(chunk_features, _CHUNKS_PER_COUNT_BATCH)):
            hashes, grades = map(np.concatenate, zip(*buffered))
            groups = HashGroups(hashes)
            doc_counts = {
                name: groups.sum(grades == grade)
                for name, grade in grade_by_column.items()
            }
            yield pa.record_batch({"feature": groups.keys.view(np.int64), **doc_counts})

    grade_by_column = {
        f"texts_{rank}": grade for rank, grade in enumerate(sorted(grade_counts))
    }
    total = sum(map(F.sum, grade_by_column))
    priors = [
        grade_counts[grade] / sum(grade_counts.values())
        for grade in grade_by_column.values()
    ]
    chi_squared = sum(
        (F.sum(name) - total * prior) ** 2 / (total * prior)
        for name, prior in zip(grade_by_column, priors)
    )
    selected = (
        examples.mapInArrow(
            count_document_frequencies,
            ", ".join(f"{name} long" for name in ["feature", *grade_by_column]),
        )
        .groupBy("feature")
        .agg(total.alias("texts"), chi_squared.alias("evidence"))
        .filter((col("texts") > 1) & (col("evidence") >= _MIN_CHI_SQUARED))
    )
    return np.sort(
        selected.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _build_feature_rows(
    examples: DataFrame, selected_features: np.ndarray
) -> DataFrame:
    """Return each example's grade, weight, feature indices and rates, plus a deterministic sort key (``ticket``)."""

    def vectorize(batches: Batches) -> Iterator[pa.RecordBatch]:
        index = HashIndex(selected_features)
        n_features = max(len(selected_features), 1)
        for chunk, words in tokenize_batches(batches):
            text_ids, feature_ids, rates = _find_feature_occurrences(words, index)
            flat_indices, inverse = np.unique(
                text_ids * n_features + feature_ids, return_inverse=True
            )
            offsets = np.searchsorted(
                flat_indices // n_features, np.arange(chunk.num_rows + 1)
            )
            summed_rates = np.bincount(inverse, rates).astype(float)
            yield (
                chunk.drop_columns("text")
                .append_column(
                    "features",
                    pa.ListArray.from_arrays(
                        offsets, (flat_indices % n_features).astype(np.int32)
                    ),
                )
                .append_column("rates", pa.ListArray.from_arrays(offsets, summed_rates))
            )

    return examples.select(
        xxhash64("text", "grade").alias("ticket"), "grade", "weight", "text"
    ).mapInArrow(
        vectorize,
        "ticket long, grade int, weight double, features array<int>, rates array<double>",
    )
