"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmark.llm import centroids, prefix_trie
from dwellmark.llm.prefix_trie import PrefixTrie
from dwellmark.llm.queries import shared_prefixes
from tests import support
from tests.llm.support import make_df
from tests.support import row_counts, rows

TRIE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_chars",
)


def make_turns_df(spark, records):
    schema = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return make_df(spark, records, schema).selectExpr(
        "*", "'x' AS depth", "'x' AS parent", "'x' AS row"
    )


def group_ordered_turns(records):
    """Return each conversation's (role, text) pairs in turn order, keyed by conv_id."""
    normalized = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in records
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, *message in sorted(
        row for row in normalized if row[0] is not None
    ):
        conversations[conv_id].append(tuple(message))
    return dict(conversations)


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].append(node)
    result = Counter()
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        n_leaves = sum(not children[other] for other in subtree)
        saved_chars = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        node_key = ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None
        result[
            *node_key,
            len(ids),
            len(children[node]),
            n_leaves,
            saved_chars,
            sha256(terminal_ids.encode()).hexdigest(),
        ] += 1
    return result


def without_digests(trie):
    return Counter(node[:-1] for node in trie)


def random_turns(seed):
    rng = random.Random(seed)
    texts = ["hi", "hi", "hi", "é😀", "", None]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, 0]),
            rng.choice(["user"] * 6 + ["", None]),
            rng.choice(texts),
        )
        for conv_id in rng.sample(range(-20, 200), 90)
        for turn in range(rng.randint(1, 7))
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(1, 9), st.integers(-9, 9)), max_size=60
    )
)
def test_roll_up_matches_naive_subtree_sums(nodes):
    parents = np.array(
        [
            max(index - parent_offset, 0)
            for index, (parent_offset, _, _) in enumerate(nodes)
        ],
        np.int64,
    )
    values = np.array([node[1:] for node in nodes], np.int64).reshape(-1, 2)
    expected = values.copy()
    for index in reversed(range(len(nodes))):
        expected[parents[index]] += expected[index] * (parents[index] != index)
    assert (
        centroids.roll_up(parents, expected[:, 0], values).tolist() == expected.tolist()
    )


def test_query_matches_brute_force_on_edge_case_rows(spark):
    long_text = "word " * 100_000
    records = random_turns(1)
    records += [
        records[0],
        (None, 0, "user", "hi"),
        (300, 0, "a", "bc"),
        (301, 0, "ab", "c"),
    ]
    records += [
        (302, 0, "user", long_text),
        (303, 5, "user", long_text),
        (304, 0, "user", long_text + "!"),
    ]
    records += [
        (305, 0, "a", "x"),
        (305, 1, "a", "y"),
        (306, 0, "a", "y"),
        (306, 1, "a", "x"),
    ]
    conversations_df = spark.createDataFrame(
        [(-50,), (1000,), (1000,), (300,), (None,)], "conv_id long"
    )
    expected = reference_trie(group_ordered_turns(records) | {-50: [], 1000: []})
    assert (
        row_counts(shared_prefixes(make_turns_df(spark, records), conversations_df))
        == expected
    )


def test_distributed_component_splits_preserve_totals(spark):
    records = random_turns(2)
    trie = PrefixTrie(make_turns_df(spark, records), max_task_nodes=6)
    assert row_counts(trie.nodes, *TRIE_COLUMNS) == without_digests(
        reference_trie(group_ordered_turns(records))
    )


def test_long_conversations_span_partitions_and_chunks_with_few_centroid_splits(
    spark, monkeypatch
):
    split_calls = []
    original_split = centroids._split_at_centroids
    monkeypatch.setattr(
        centroids,
        "_split_at_centroids",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    monkeypatch.setattr(prefix_trie, "_CHUNK_TURNS", 32)
    lengths = {1: 500, 2: 333, 3: 64}
    records = [
        (conv_id, turn, "user", f"turn {turn % 7}")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    records += [(2, 333, "user", "another way"), (2, 334, "user", "and on")]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        trie = PrefixTrie(make_turns_df(spark, records), max_task_nodes=100)
    assert row_counts(trie.nodes, *TRIE_COLUMNS) == without_digests(
        reference_trie(group_ordered_turns(records))
    )
    assert dict(rows(trie.steps.filter("is_last"), "conv_id", "depth")) == lengths | {
        2: 335
    }
    assert 2 <= len(split_calls) <= 4


@pytest.mark.parametrize("named", [[], [7, 10]])
def test_empty_turns_table(spark, named):
    conversations_df = spark.createDataFrame(
        [(conv_id,) for conv_id in named], "conv_id long"
    )
    assert row_counts(
        shared_prefixes(make_turns_df(spark, []), conversations_df)
    ) == reference_trie(dict.fromkeys(named, ()))
