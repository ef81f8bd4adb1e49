from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from dwellmark.llm import blocks
from dwellmark.llm.arrays import HashGroups, mix64, sizes_to_offsets, hash_words
from dwellmark.llm.language_model import score_documents
from dwellmark.llm.repeats import RepeatIndex
from dwellmark.runtime import ScratchDir
from tests.llm import test_repeats
from tests.llm.support import TextGenerator, documents
from tests.support import executed_plan, rows


def count_with_shards(spark, texts, num_shards):
    """Count occurrences of each numeric text using ``num_shards`` blocks and shards.

    Return the (text, count) pairs, the number of distinct keys and the number of response rows.
    """

    def parse_numbers(block):
        return np.array(block["text"].to_pylist(), np.uint64)

    def build_request(block):
        groups = HashGroups(mix64(parse_numbers(block)))
        return groups.keys, {"keys": groups.keys, "counts": groups.sizes}

    def handle_request(keys, counts):
        groups = HashGroups(keys)
        return groups.spread(groups.sum(counts)), [len(groups.keys)]

    def attach_counts(_block_id, block, responses):
        counts = HashGroups(mix64(parse_numbers(block))).spread(
            blocks.collect_responses(responses, np.int64)
        )
        return pa.table({"text": block["text"], "count": counts})

    with ScratchDir(spark) as scratch:
        blocks_df = blocks.store_blocks(
            documents(spark, enumerate(texts), num_shards).select("text"),
            scratch,
            2**20,
        )
        responses_df = scratch.hold(
            blocks.query_shards(
                blocks_df,
                num_shards,
                {"keys": np.uint64, "counts": np.int32},
                build_request,
                handle_request,
            )
        )
        counts = set(
            rows(
                blocks.map_blocks_with_messages(
                    blocks_df, responses_df, attach_counts, "text string, count long"
                )
            )
        )
        return counts, *responses_df.selectExpr("sum(tallies[0])", "count(*)").first()


@pytest.mark.parametrize("size", [4, 13, 30])
def test_multi_hop_shuffle_is_correct_with_linear_message_count(
    spark, monkeypatch, size
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 4)
    messages_sent = spark.sparkContext.accumulator(0)
    original_post = blocks._post

    def post_and_count_messages(*args):
        messages = original_post(*args)
        messages_sent.add(messages.num_rows)
        return messages

    monkeypatch.setattr(blocks, "_post", post_and_count_messages)
    texts = [
        str(number)
        for number in np.random.default_rng(size).zipf(1.2, 300 * size) % 10**6
    ]
    counts, num_distinct, num_responses = count_with_shards(spark, texts, size)
    assert (counts, num_distinct) == (set(Counter(texts).items()), len(set(texts)))
    hops = {4: 1, 13: 2, 30: 3}[size]
    assert num_responses <= 4 * size and 0 < messages_sent.value <= 2 * hops * 4 * size


def test_multi_hop_shuffle_has_no_per_entry_routing_overhead(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 2)
    bytes_sent = spark.sparkContext.accumulator(0)
    original_post = blocks._post

    def post_and_count_bytes(*args):
        messages = original_post(*args)
        bytes_sent.add(messages.nbytes if "keys" in messages.schema.names else 0)
        return messages

    monkeypatch.setattr(blocks, "_post", post_and_count_bytes)
    texts = [str(number) for number in range(8000)]
    assert count_with_shards(spark, texts, 4)[0] == {(text, 1) for text in texts}
    hops, entry_bytes = 2, 12
    assert bytes_sent.value == pytest.approx(hops * entry_bytes * len(texts), rel=0.05)


def test_ten_gigabyte_corpus_reaches_shards_in_one_shuffle(spark):
    blocks_df = spark.createDataFrame([], "block long, payload binary")
    num_shards = blocks.estimate_shard_count(blocks_df, 10e9 / 6, blocks.BLOCK_BYTES)
    responses_df = blocks.query_shards(
        blocks_df, num_shards, {"keys": np.uint64}, ask=None, answer=None
    )
    assert executed_plan(responses_df).count("Exchange") == 1


def test_word_hash_uses_every_byte_and_ignores_adjacent_bytes():
    words = [
        b"a" * prefix_len + byte + b"a" * suffix_len
        for prefix_len in range(80)
        for suffix_len in (0, 9)
        for byte in (b"a", b"\0")
    ] * 2
    offsets = sizes_to_offsets([len(word) for word in words])
    hashes = hash_words(
        np.frombuffer(b"".join(words), np.uint8), offsets[:-1], offsets[1:]
    ).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_multi_hop_shuffle_preserves_scores_and_repeat_removal(spark, monkeypatch):
    generator = TextGenerator(1, vocabulary=200)
    article = generator.text(100)
    records = list(
        enumerate(
            f"{generator.text(50)} {generator.edited(article, 3)}" for _ in range(60)
        )
    )
    corpus_df = documents(spark, records, 5)
    single_hop_scores = sorted(rows(score_documents(corpus_df, col("doc_id") > 5)))
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 2)
    assert np.allclose(
        sorted(rows(score_documents(corpus_df, col("doc_id") > 5))), single_hop_scores
    )
    assert test_repeats.collect_cleaned_docs(RepeatIndex(corpus_df)) == Counter(
        test_repeats.reference_remove_repeats(records, 50)
    )
