"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language's vectors are
clustered with spherical k-means, so that its scripts, dialects and genres get separate centroids. A text is assigned
to the centroid with the highest cosine similarity, and is rejected if it falls outside that centroid's radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from dwellmark.llm.arrays import offsets_to_segment_ids, run_offsets
from dwellmark.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batches,
    elements_of,
    split_batches,
    batches_to_rows,
    select_texts,
    sanitize_text,
)
from dwellmark.llm.sampling import sample_per_class
from dwellmark.llm.words import fold_case, build_case_fold_table

UNDETERMINED = "und"
PREDICTION_SCHEMA = "doc_id long, nearest string, score double, rejected boolean"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16

_NUM_FEATURES = 2**FEATURE_BITS
# 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_VECTOR_SCHEMA = "lang string, ticket long, features array<int>, weights array<float>"
_CENTROID_SCHEMA = "lang string, cluster long, radius double, centroid array<float>"
_MAX_KMEANS_STEPS = 20
# A cluster needs about this many members for a reliable radius estimate.
_MEMBERS_PER_CENTROID = 25


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted model. Column i of ``centroids`` is a unit vector for ``languages[i]`` with radius ``radii[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def fit_language_id_model(
    examples: DataFrame,
    centroids: int = 4,
    max_examples: int = 2000,
    coverage: float = 0.99,
    margin: float = 1.1,
) -> LanguageIdModel:
    """Fit a model on ``examples`` (text, lang). Rows with a null lang or no letters are ignored.

    Document frequencies are computed over all examples, including duplicates.

    Args:
        centroids: maximum number of centroids per language.
        max_examples: maximum number of distinct texts to cluster per language. Texts are not truncated.
        coverage, margin: a centroid's radius is ``margin`` times the ``coverage`` quantile of its members'
            cosine distances.
    """
    examples = examples.select(col("lang").cast("string"), sanitize_text()).filter(
        "lang IS NOT NULL"
    )
    idf = _inverse_document_frequencies(examples)
    schema = arrow_schema(_VECTOR_SCHEMA)

    def vectorize(batches: Batches) -> Iterator[tuple]:
        for lang, text_hash, features, counts in _with_ngram_counts(batches):
            if len(features):
                yield lang, text_hash, features.astype(np.int32), _normalized_tf_idf(
                    features, counts, idf
                )

    def fit_centroids(vectors: pa.Table) -> pa.Table:
        means, similarities = _spherical_kmeans(vectors.sort_by("ticket"), centroids)
        nearest = similarities.argmax(axis=0)
        distances = 1 - similarities.max(axis=0).astype(float)
        cluster_ids = np.unique(nearest)
        radii = [
            margin * max(np.quantile(distances[nearest == cluster_id], coverage), 1e-6)
            for cluster_id in cluster_ids
        ]
        lang = pa.repeat(vectors["lang"][0], len(cluster_ids))
        return pa.table(
            {
                "lang": lang,
                "cluster": cluster_ids,
                "radius": radii,
                "centroid": list(means[cluster_ids]),
            }
        )

    fitted = (
        sample_per_class(examples, "lang", "text", max_examples)
        .select("lang", xxhash64("text").alias("ticket"), "text")
        .mapInArrow(
            lambda batches: rows_to_batches(vectorize(batches), schema), _VECTOR_SCHEMA
        )
        .groupBy("lang")
        .applyInArrow(fit_centroids, _CENTROID_SCHEMA)
        .toArrow()
        .sort_by([("lang", "ascending"), ("cluster", "ascending")])
    )
    centroid_matrix = np.ascontiguousarray(
        elements_of(fitted["centroid"])[0].reshape(-1, _NUM_FEATURES).T
    )
    return LanguageIdModel(
        idf, centroid_matrix, fitted["lang"].to_pylist(), fitted["radius"].to_numpy()
    )


def identify_languages(documents: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return doc_id, nearest, score, rejected and lang for each row of ``documents`` (doc_id, text), without a shuffle.

    nearest is the language of the nearest centroid, with ties broken alphabetically, and score is its cosine
    similarity, from 0 to 1. lang equals nearest, or ``und`` if the text is ``rejected`` as too distant.

    Predictions use the full text and no other input. Text that is null or has no letters is rejected with nearest
    ``und`` and score 0, as is all text if the model has no languages. Duplicate rows and null ids each get a result,
    and empty input yields empty output.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(vars(model))
    schema = arrow_schema(PREDICTION_SCHEMA)

    def predict(batches: Batches) -> Iterator[tuple]:
        local_model = LanguageIdModel(**model_bc.value)
        for doc_id, features, counts in _with_ngram_counts(batches):
            if not len(features) or not local_model.languages:
                yield doc_id, UNDETERMINED, 0.0, True
                continue
            similarities = _normalized_tf_idf(
                features, counts, local_model.idf
            ) @ local_model.centroids.take(features, axis=0)
            best = similarities.argmax()
            similarity = min(float(similarities[best]), 1.0)
            yield doc_id, local_model.languages[best], similarity, bool(
                1 - similarity > local_model.radii[best]
            )

    predictions = select_texts(documents).mapInArrow(
        lambda batches: rows_to_batches(predict(batches), schema), PREDICTION_SCHEMA
    )
    return predictions.withColumn(
        "lang", when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
    )


def _with_ngram_counts(batches: Batches) -> Iterator[tuple]:
    """Yield each row with its last column, ``text``, replaced by the n-gram feature indices and their counts."""
    case_fold_table = build_case_fold_table(with_digits=False)
    for *other_columns, text in batches_to_rows(split_batches(batches)):
        letters = fold_case(f"  {text} ", case_fold_table)
        # Collapse each run of non-letters into a single word boundary.
        letters = letters[1:][(letters[1:] | letters[:-1]) > 0]
        letters = np.concatenate([letters[-1:], letters]) + np.uint32(1)
        hashes = [letters * _HASH_MULTIPLIER]
        for shift in range(1, MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + letters[shift:]) * _HASH_MULTIPLIER)
        features = np.sort(
            (np.concatenate(hashes) >> (32 - FEATURE_BITS)).astype(np.uint16)
        )
        offsets = run_offsets(features)
        yield *other_columns, features[offsets[:-1]].astype(np.int64), np.diff(offsets)


def _normalized_tf_idf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    def count_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        # The last element holds the number of documents with at least one feature.
        totals = np.zeros(_NUM_FEATURES + 1, np.int64)
        for features, _ in _with_ngram_counts(batches):
            totals[features] += 1
            totals[-1] += len(features) > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_documents, "feature long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES + 1)
    frequencies[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _spherical_kmeans(vectors: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids and their cosine similarity to each sparse vector. ``vectors`` must be in random order."""
    (features, offsets), (weights, _) = elements_of(vectors["features"]), elements_of(
        vectors["weights"]
    )
    k = max(min(k, vectors.num_rows // _MEMBERS_PER_CENTROID), 1)
    row_ids = offsets_to_segment_ids(offsets)
    labels = np.arange(vectors.num_rows) % k
    for _ in range(_MAX_KMEANS_STEPS):
        sums = np.bincount(
            labels[row_ids] * _NUM_FEATURES + features, weights, k * _NUM_FEATURES
        ).reshape(k, -1)
        means = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-30)
        ).astype(np.float32)
        similarities = np.array(
            [
                np.add.reduceat(mean.take(features) * weights, offsets[:-1])
                for mean in means
            ]
        )
        labels, prev_labels = similarities.argmax(axis=0), labels
        if np.array_equal(labels, prev_labels):
            break
    return means, similarities
