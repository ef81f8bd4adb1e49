"""Document scoring with a word n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimate of each order. The
weights are bucketed by the length and frequency of the longest context seen in training, and are fitted by
expectation-maximization on held-out counts. Each training document is left out in turn and predicted from the rest,
so the full training set is used for both counting and fitting the weights.

N-grams are identified by 64-bit hashes and are never pruned. The counts stay distributed; see ``blocks``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from dwellmark.llm.arrays import (
    HashGroups,
    combine_hashes,
    sizes_to_offsets,
    run_offsets,
    hash_words,
)
from dwellmark.llm.batches import column_to_bytes, sanitize_text
from dwellmark.llm.blocks import (
    BLOCK_BYTES,
    collect_responses,
    query_shards,
    map_blocks_with_messages,
    estimate_shard_count,
    store_blocks,
)
from dwellmark.operators.merging import union_all
from dwellmark.runtime import ScratchDir, materialize, short_lived_shuffles

SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double, deleted_score double
"""
# Each order's quantized probability takes one byte of a 64-bit cell key.
MAX_ORDER = 8

# Sentinel token hashes for the start and end of a document.
_START, _END = np.uint64(1), np.uint64(2)
# Frequency classes per context length: one for each power of two.
_NUM_CLASSES = 64
# Held-out tokens whose estimates round to the same powers of two are grouped for EM. This code means probability 0.
_IMPOSSIBLE = 255
# Used to size the shards. Shorter words make them at most three times as large.
_BYTES_PER_TOKEN = 6
# Small enough for a chunk's estimates to fit in the CPU cache.
_CHUNK_TOKENS = 2**14


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    alpha: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the ``documents`` (doc_id, text) where ``is_training`` is true, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Returns for each row:

    - doc_id, held_out (true if not used for training) and n_tokens;
    - n_known, the number of its tokens seen in training, and train_tokens, the training token count N;
    - base_score, the log10 probability under the unigram model (c + alpha) / (N + alpha (V + 1));
    - score, the log10 probability under the interpolated model;
    - deleted_score, the leave-one-out score, which excludes the document's own counts. Use it to compare or filter
      training documents. For held-out documents it equals score.

    Null or empty text consists of just the end token, and text is never truncated. Duplicate rows are each counted
    and scored. A null doc_id stays null, and a null ``is_training`` is treated as false. With no training data every
    score is 0. Other columns are ignored, and empty input yields empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("long"),
        sanitize_text(),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    with ScratchDir(spark) as scratch, short_lived_shuffles(spark):
        blocks = store_blocks(texts, scratch, block_bytes)
        text_bytes = blocks.agg(F.sum("text_bytes")).first()[0] or 0
        num_shards = estimate_shard_count(
            blocks, text_bytes / _BYTES_PER_TOKEN, block_bytes
        )
        # Count one order at a time, so that only that order's hashes use disk space.
        by_order = [
            scratch.hold(_count_ngrams(blocks, num_shards, n), compression="zstd")
            for n in range(1, order + 1)
        ]
        corpus = _CorpusStats(
            *by_order[0]
            .agg(*(expr(f"coalesce(sum(tallies[{i}]), 0)") for i in range(3)))
            .first()
        )
        counts = union_all(by_order).drop("tallies")

        def compute_events(
            _block: int, rows: pa.Table, responses: pa.Table
        ) -> pa.Table:
            return _held_out_events(_predict(rows, responses, order, corpus), order)

        cell_schema = ", ".join(
            [
                "bucket long, cell long",
                *(f"{name} double" for name in _sum_column_names(order)),
            ]
        )
        weights = _fit_interpolation_weights(
            map_blocks_with_messages(blocks, counts, compute_events, cell_schema),
            order,
            corpus,
        )

        def score_block(_block: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
            chunks = [
                _compute_document_scores(chunk, weights, alpha)
                for chunk in _predict(rows, responses, order, corpus)
            ]
            scores = {
                name: np.concatenate([chunk[name] for chunk in chunks])
                for name in chunks[0]
            }
            return pa.table(
                {
                    "doc_id": rows["doc_id"],
                    "held_out": pc.invert(rows["is_training"]),
                    **scores,
                }
            )

        return materialize(
            map_blocks_with_messages(blocks, counts, score_block, SCORE_SCHEMA)
        )


def fit_mixture_weights(
    probabilities: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-6,
    max_steps: int = 500,
) -> np.ndarray:
    """Fit the weights of the components (columns) by EM, given events (rows) observed ``counts`` times.

    One pseudo-count is split evenly across the components, so that sparse data cannot drive a weight to zero.
    """
    num_components = probabilities.shape[1]
    weights = np.full(num_components, 1 / num_components)
    for _ in range(max_steps):
        expected_counts = weights * (
            (counts / (probabilities @ weights)) @ probabilities
        )
        weights, prev_weights = (expected_counts + 1 / num_components) / (
            counts.sum() + 1
        ), weights
        if np.abs(weights - prev_weights).max() < tolerance:
            break
    return weights


@dataclass(frozen=True)
class _CorpusStats:
    """Token, vocabulary and document counts of the training corpus."""

    tokens: int
    vocabulary: int
    documents: int

    @property
    def uniform(self) -> float:
        """The uniform probability over the vocabulary plus one out-of-vocabulary token."""
        return 1 / (self.vocabulary + 1)


class _BlockTokens:
    """The token hashes of a block's documents, concatenated into a flat array."""

    def __init__(self, rows: pa.Table):
        hashes, sizes = map(
            np.concatenate, zip(*map(_hash_tokens, rows["text"].chunks))
        )
        self.hashes = hashes
        self.offsets = sizes_to_offsets(sizes)
        self.is_training = np.repeat(rows["is_training"].to_numpy(), sizes)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        hashes = self.hashes.copy()
        for span, offsets in self.pieces():
            for _ in range(1, n):
                hashes[span] = combine_hashes(
                    _lag_within_document(hashes[span], offsets, _START),
                    self.hashes[span],
                )
        return hashes

    def pieces(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield document-aligned slices of about ``_CHUNK_TOKENS`` tokens, each with its relative document offsets."""
        for start, end in pairwise(run_offsets(self.offsets[:-1] // _CHUNK_TOKENS)):
            offsets = self.offsets[start : end + 1]
            yield slice(offsets[0], offsets[-1]), offsets - offsets[0]


def _lag_within_document(
    values: np.ndarray, offsets: np.ndarray, fill_value: np.ndarray | np.number
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` for the first token of a document."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return all token hashes and the token count of each text."""
    data, offsets = column_to_bytes(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    word_offsets = np.searchsorted(starts, offsets)
    return (
        np.insert(hash_words(data, starts, ends), word_offsets[1:], _END),
        np.diff(word_offsets) + 1,
    )


def _count_ngrams(blocks: DataFrame, num_shards: int, n: int) -> DataFrame:
    """Count how often each block's distinct n-grams occur in the whole training corpus."""

    def build_requests(rows: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        tokens = _BlockTokens(rows)
        groups = HashGroups(tokens.ngrams(n))
        return groups.keys, {
            "ngrams": groups.keys,
            "counts": groups.sum(tokens.is_training),
        }

    def sum_counts(
        ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        groups = HashGroups(ngrams)
        totals = groups.sum(counts)
        return groups.spread(totals), [
            totals.sum(),
            np.count_nonzero(totals),
            totals[groups.keys == _END].sum(),
        ]

    return query_shards(
        blocks,
        num_shards,
        {"ngrams": np.uint64, "counts": np.int32},
        build_requests,
        sum_counts,
    ).withColumn("n", lit(n))


@dataclass(frozen=True)
class _Predictions:
    """Corpus-wide and within-document n-gram counts for each token in a chunk of documents."""

    corpus: _CorpusStats
    offsets: np.ndarray
    is_training: np.ndarray
    counts: list[np.ndarray]
    own_counts: list[np.ndarray]

    def estimates(self, deleted: bool) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and per-order estimates, excluding its own document's counts if ``deleted``."""
        sizes = np.diff(self.offsets)
        is_excluded = self.is_training & deleted
        context_counts = self.corpus.tokens - is_excluded * np.repeat(sizes, sizes)
        buckets = np.zeros(len(context_counts), np.int64)
        estimates = []
        for n, (counts, in_doc_counts) in enumerate(
            zip(self.counts, self.own_counts), 1
        ):
            counts = counts - is_excluded * in_doc_counts
            denominators = np.maximum(context_counts, 1.0)
            estimates.append(counts / denominators)
            buckets = np.where(
                context_counts > 0,
                n * _NUM_CLASSES + np.frexp(denominators)[1] - 1,
                buckets,
            )
            # Every word is followed by a token, so an n-gram's count is also its count as a context.
            context_counts = _lag_within_document(
                counts,
                self.offsets,
                self.corpus.documents - is_excluded[self.offsets[:-1]],
            )
        return buckets, estimates


def _predict(
    rows: pa.Table, responses: pa.Table, order: int, corpus: _CorpusStats
) -> Iterator[_Predictions]:
    """Yield the predictions for a block, one chunk of documents at a time."""
    tokens = _BlockTokens(rows)
    doc_indices = np.repeat(
        np.arange(rows.num_rows, dtype=np.int32), np.diff(tokens.offsets)
    )

    def look_up_counts(n: int) -> tuple[np.ndarray, np.ndarray]:
        groups = HashGroups(tokens.ngrams(n))
        grouped_docs = doc_indices[groups.order]
        is_boundary = np.ones(len(grouped_docs) + 1, bool)
        is_boundary[1:-1] = grouped_docs[1:] != grouped_docs[:-1]
        is_boundary[groups.offsets] = True
        run_lengths = np.diff(np.flatnonzero(is_boundary))
        in_doc_counts = np.empty(len(grouped_docs), np.int32)
        in_doc_counts[groups.order] = np.repeat(
            run_lengths.astype(np.int32), run_lengths
        )
        return (
            groups.spread(
                collect_responses(
                    responses.filter(pc.equal(responses["n"], n)), np.int64
                )
            ),
            in_doc_counts,
        )

    counts, own_counts = zip(*map(look_up_counts, range(1, order + 1)))
    for span, offsets in tokens.pieces():
        yield _Predictions(
            corpus,
            offsets,
            tokens.is_training[span],
            [c[span] for c in counts],
            [c[span] for c in own_counts],
        )


def _held_out_events(chunks: Iterable[_Predictions], order: int) -> pa.Table:
    """Group training tokens by bucket and cell (quantized leave-one-out estimates) and sum each order's estimates."""
    sum_columns = _sum_column_names(order)

    def aggregate_cells(events: pa.Table) -> pa.Table:
        cells = events.group_by(["bucket", "cell"], use_threads=False).aggregate(
            [(name, "sum") for name in sum_columns]
        )
        return cells.rename_columns({f"{name}_sum": name for name in sum_columns})

    return aggregate_cells(
        pa.concat_tables(aggregate_cells(_training_events(chunk)) for chunk in chunks)
    )


def _training_events(predictions: _Predictions) -> pa.Table:
    """Return the bucket, cell and leave-one-out estimates of each training token."""
    buckets, estimates = predictions.estimates(deleted=True)
    quantized = np.zeros((len(buckets), MAX_ORDER), np.uint8)
    with np.errstate(divide="ignore"):
        for index, estimate in enumerate(estimates):
            quantized[:, index] = np.minimum(np.rint(-np.log2(estimate)), _IMPOSSIBLE)
    sums = dict(
        zip(_sum_column_names(len(estimates)), [np.ones(len(buckets)), *estimates])
    )
    events = pa.table(
        {"bucket": buckets, "cell": quantized.view(np.int64).ravel(), **sums}
    )
    return events.filter(predictions.is_training)


def _sum_column_names(order: int) -> list[str]:
    return ["tokens", *(f"order_{n}" for n in range(1, order + 1))]


def _fit_interpolation_weights(
    events: DataFrame, order: int, corpus: _CorpusStats
) -> np.ndarray:
    """Fit each bucket's weights for the uniform distribution and every n-gram order.

    Orders with an unseen context get zero weight. A bucket with no held-out tokens falls back to the nearest fitted
    bucket with the same context length, or to equal weights if there is none.
    """

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        bucket = cells["bucket"][0].as_py()
        token_counts, *sums = (
            cells[name].to_numpy() for name in _sum_column_names(bucket // _NUM_CLASSES)
        )
        estimates = (
            np.column_stack([token_counts * corpus.uniform, *sums])
            / token_counts[:, None]
        )
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [fit_mixture_weights(estimates, token_counts)],
            }
        )

    # Quantization bounds the number of cells per bucket, regardless of corpus size.
    cells = events.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in _sum_column_names(order))
    )
    fitted = dict(
        cells.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    )
    weights = np.zeros(((order + 1) * _NUM_CLASSES, order + 1))
    for bucket in range(len(weights)):
        bucket_order = bucket // _NUM_CLASSES
        candidates = [
            (abs(other - bucket), other)
            for other in fitted
            if other // _NUM_CLASSES == bucket_order
        ]
        weights[bucket, : bucket_order + 1] = (
            fitted[min(candidates)[1]] if candidates else 1 / (bucket_order + 1)
        )
    return weights


def _compute_document_scores(
    predictions: _Predictions, weights: np.ndarray, alpha: float
) -> dict[str, np.ndarray]:
    corpus = predictions.corpus
    offsets = predictions.offsets
    word_counts = predictions.counts[0]
    sum_per_document = partial(np.add.reduceat, indices=offsets[:-1])

    def score_interpolated(deleted: bool) -> np.ndarray:
        buckets, estimates = predictions.estimates(deleted)
        probs = sum(
            weight[buckets] * estimate
            for weight, estimate in zip(weights.T, [corpus.uniform, *estimates])
        )
        return sum_per_document(np.log10(probs))

    unigram_probs = (word_counts + alpha) / (
        corpus.tokens + alpha * (corpus.vocabulary + 1)
    )
    return {
        "n_tokens": np.diff(offsets),
        "n_known": sum_per_document(word_counts > 0, dtype=np.int64),
        "train_tokens": np.full(len(offsets) - 1, corpus.tokens),
        "base_score": sum_per_document(np.log10(unigram_probs)),
        "score": score_interpolated(deleted=False),
        "deleted_score": score_interpolated(deleted=True),
    }
