import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dwellmark.llm.language_model import fit_mixture_weights, score_documents
from dwellmark.llm.queries import document_likelihoods
from tests.llm.support import documents, read_sample_rows

WORDS = [f"w{i}" for i in range(12)]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def extract_ngrams(text):
    """Return each token's (context, token) pairs for n-gram orders 1 to 3."""
    padded = ["start", "start", *tokenize(text)]
    return [
        [(tuple(padded[i - n : i]), padded[i]) for n in range(3)]
        for i in range(2, len(padded))
    ]


def count_ngrams(texts):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(context for context, _ in ngrams)


def build_reference_scorer(train_texts):
    """Return a text scorer whose mixture weights are fitted on unrounded leave-one-document-out estimates."""
    ngram_counts, context_counts = count_ngrams(train_texts)
    uniform_prob = 1 / (
        len({token for text in train_texts for token in tokenize(text)}) + 1
    )

    def estimate_probs(text, leave_out):
        doc_ngram_counts, doc_context_counts = count_ngrams([text] * leave_out)
        for token_ngrams in extract_ngrams(text):
            counts = [
                (
                    ngram_counts[ngram] - doc_ngram_counts[ngram],
                    context_counts[ngram[0]] - doc_context_counts[ngram[0]],
                )
                for ngram in token_ngrams
            ]
            observed = [(count, total) for count, total in counts if total]
            yield (len(observed), observed[-1][1].bit_length()), [
                uniform_prob,
                *(count / total for count, total in observed),
            ]

    probs_by_bucket = defaultdict(list)
    for text in train_texts:
        for bucket, probs in estimate_probs(text, leave_out=True):
            probs_by_bucket[bucket].append(probs)
    weights = {
        bucket: fit_mixture_weights(np.array(probs), np.ones(len(probs)))
        for bucket, probs in probs_by_bucket.items()
    }

    def find_nearest_bucket(bucket):
        return min(
            (abs(other[1] - bucket[1]), other)
            for other in weights
            if other[0] == bucket[0]
        )[1]

    return lambda text, leave_out: sum(
        math.log10(weights[find_nearest_bucket(b)] @ p)
        for b, p in estimate_probs(text, leave_out)
    )


def generate_markov_text(rng, length):
    """Generate synthetic text from a noisy second-order Markov chain."""
    word_ids = [rng.randrange(12), rng.randrange(12)]
    while len(word_ids) < length:
        word_ids.append(
            (word_ids[-1] + 5 * word_ids[-2]) % 12
            if rng.random() < 0.7
            else rng.randrange(12)
        )
    return " ".join(WORDS[word_id] for word_id in word_ids)


def assert_base_columns(result, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    for row in result:
        tokens = tokenize(texts[row.doc_id])
        base_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (row.train_tokens, row.base_score) == (
            counts.total(),
            pytest.approx(base_score),
        )


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(1)
    edge_cases = [
        None,
        "",
        " \t\x0b",
        "W1\x0cW2",
        "É é a\xa0b",
        "x" * 5000,
        "x" * 4999 + "y",
    ]
    texts = dict(
        enumerate([*edge_cases, *(generate_markov_text(rng, 40) for _ in range(200))])
    )
    train_texts = [*texts.values(), texts[9]]
    texts |= {
        -1: None,
        -2: "never seen",
        -3: generate_markov_text(rng, 50_000),
        -4: texts[9],
        None: "w1 w2",
    }
    input_df = documents(spark, [*texts.items(), (9, texts[9])])
    result = score_documents(input_df, col("doc_id") >= 0, block_bytes=5000).collect()

    assert len(result) == len(texts) + 1
    assert_base_columns(result, texts, train_texts)
    reference_score = build_reference_scorer(train_texts)
    for row in result:
        assert row.held_out == (row.doc_id is None or row.doc_id < 0)
        assert row.score == pytest.approx(
            reference_score(texts[row.doc_id], False), rel=0.02, abs=0.5
        )
        assert row.deleted_score == pytest.approx(
            reference_score(texts[row.doc_id], not row.held_out), rel=0.02, abs=0.5
        )
    (long_doc,) = (row for row in result if row.doc_id == -3)
    assert long_doc.score > 0.6 * long_doc.base_score


def test_held_out_texts_do_not_affect_model_and_probabilities_sum_to_at_most_one(spark):
    rng = random.Random(2)
    train_records = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(3))))
        for doc_id in range(300)
    ]
    all_texts = [""]
    for text in all_texts:
        all_texts += [
            f"{text} {word}" for word in ("a", "b", "unknown") if len(text.split()) < 5
        ]
    held_out = list(enumerate(all_texts, 1000))

    def score_held_out(records):
        scored_df = score_documents(
            documents(spark, train_records + records), col("doc_id") < 1000
        )
        return {row.doc_id: row.score for row in scored_df.filter("held_out").collect()}

    all_scores = score_held_out(held_out)
    assert 0.99 < sum(10**score for score in all_scores.values()) <= 1
    assert score_held_out(held_out[:5]) == pytest.approx(
        {doc_id: all_scores[doc_id] for doc_id, _ in held_out[:5]}
    )


def test_em_recovers_known_mixture_weights():
    components = np.random.default_rng(1).dirichlet(np.full(50, 0.3), size=3).T
    counts = 1e6 * components @ [0.2, 0.5, 0.3]
    assert fit_mixture_weights(components, counts) == pytest.approx(
        [0.2, 0.5, 0.3], abs=1e-3
    )


@pytest.mark.parametrize("records", [[], [(1, "nothing to learn from")]])
def test_scores_are_zero_without_training_data(spark, records):
    result = score_documents(documents(spark, records), lit(False)).collect()
    assert [(row.score, row.base_score, row.train_tokens) for row in result] == [
        (0, 0, 0)
    ] * len(records)


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    texts = dict(read_sample_rows(small_data, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    result = document_likelihoods(spark, small_data).collect()
    assert {row.doc_id for row in result if row.held_out} == held_out_ids
    assert_base_columns(
        result[::10],
        texts,
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
    )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
