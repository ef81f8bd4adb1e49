"""Near-duplicate detection with SimHash (Charikar, 2002), using a meet-in-the-middle Hamming distance search.

Two fingerprints differ in at most d bits if and only if some variant is within floor(d/2) bits of one and ceil(d/2)
bits of the other. Each distinct fingerprint therefore emits all variants within half the radius, and fingerprints
are matched on equal variants.

At d = 3 there are 2,081 variants per fingerprint. They are partitioned by their leading bits, and all variants of a
fingerprint that share those bits are shuffled as a single row, which the receiving task expands.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from dwellmark.llm.arrays import HashGroups, HashIndex, mix64, concat_ranges
from dwellmark.llm.batches import Batches, split_batches, select_texts
from dwellmark.operators.graphs import connected_components
from dwellmark.operators.merging import union_all
from dwellmark.operators.ordering import first_per_group
from dwellmark.runtime import ScratchDir, materialize, short_lived_shuffles

FINGERPRINT_BITS = 64
SEED = 42
# Maximum number of variants a task enumerates per shard. Only a small fraction is in memory at any time.
MAX_VARIANTS_PER_SHARD = 2**24

_PROBE_BATCH_SIZE = 2**16
# Fixed overhead that each shuffled row adds to a shard's load, on top of its variants.
_ROW_COST = 8
_BITS_PER_SPLIT = 4


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_variants: int = MAX_VARIANTS_PER_SHARD,
) -> DataFrame:
    """Return doc_id, fingerprint (a long) and component_id for each row of ``documents`` (doc_id, text).

    Fingerprints are connected if they differ in at most ``max_distance`` bits, with no false negatives.
    component_id is the smallest doc_id in the row's connected component, including its own.

    A text that is null or has no words gets fingerprint 0, which is matched like any other. Rows with duplicate
    doc_ids each produce an output row. Rows with a null doc_id are not clustered and get a null component_id. Extra
    columns are ignored, texts are never truncated, and empty input produces an empty result.
    """
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch, short_lived_shuffles(spark):
        fingerprinted = scratch.hold(fingerprints(documents, shingle_words))
        # Deduplicate by fingerprint, using the smallest doc_id as the representative.
        nodes = scratch.hold(
            fingerprinted.groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"))
            .dropna()
        )
        edges = (
            _partition_variants(nodes, (max_distance + 1) // 2, shard_variants, scratch)
            .groupBy("free_bits", "shard")
            .applyInArrow(
                lambda shard: _link_collisions(shard, max_distance),
                "high long, low long",
            )
        )
        components = scratch.hold(
            nodes.join(
                connected_components(edges.filter("high > low")), "node", "left"
            ).select("fingerprint", coalesce("component", "node").alias("component_id"))
        )
        return materialize(
            fingerprinted.join(components, "fingerprint", "left").selectExpr(
                "doc_id",
                "fingerprint",
                "if(doc_id IS NULL, NULL, component_id) AS component_id",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the rows with the smallest doc_id in each ``cluster_by_simhash`` cluster, preserving all columns.

    Among rows with the same doc_id and text, the one whose JSON representation sorts first is kept. Rows with a
    null doc_id are always kept.
    """
    flagged_ids = materialize(
        cluster_by_simhash(documents, shingle_words, max_distance)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS is_first"),
            expr("count(*) > 1 AS is_repeated"),
        )
        .filter("is_repeated OR NOT is_first")
    )
    join_cond = documents["doc_id"] == flagged_ids["doc_id"]
    unique_df = documents.join(flagged_ids, join_cond, "left_anti")
    duplicate_ids = flagged_ids.filter("is_first")
    if duplicate_ids.isEmpty():
        return unique_df
    dup_df = documents.join(duplicate_ids, join_cond, "left_semi").select(
        "doc_id", "text", struct("*").alias("row")
    )
    return unique_df.union(
        first_per_group(dup_df, ["doc_id", "text"], [to_json("row")]).select("row.*")
    )


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's doc_id and the 64-bit SimHash of its full text.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces, or all words if there are fewer. Duplicate shingles are counted each time. A fingerprint bit is set if
    it is set in more than half of the shingles' XXH64 hashes.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            packed = b"".join(
                map(compute_simhash, batch["text"].cast(pa.binary()).to_pylist())
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(packed, np.int64),
                }
            )

    return select_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _hamming_ball(bits: range, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of the given bits set."""
    bit_masks = [1 << bit for bit in bits]
    return np.array(
        [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bit_masks, size)
        ],
        np.uint64,
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, size) for size in range(radius + 1))


def _partition_variants(
    nodes: DataFrame, radius: int, shard_variants: int, scratch: ScratchDir
) -> DataFrame:
    """Return (node, fingerprint, shard, free_bits) rows that together represent all variants within ``radius``.

    The shard key is a variant with its low ``free_bits`` cleared. Shards skewed by similar fingerprints are
    repeatedly split on additional bits until they are small enough.
    """
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        parallelism,
        2,
        2
        * nodes.count()
        * _hamming_ball_size(FINGERPRINT_BITS, radius)
        / shard_variants,
    )
    step, free_bits = math.ceil(math.log2(n_shards)), FINGERPRINT_BITS
    flips = bit_count(expr("variant ^ fingerprint"))
    pending = nodes.withColumn("variant", col("fingerprint"))
    assigned = []
    while True:
        split_bits = range(max(free_bits - step, 0), free_bits)
        step, free_bits = _BITS_PER_SPLIT, split_bits.start
        masks = from_json(
            lit(str(_hamming_ball(split_bits, radius).view(np.int64).tolist())),
            "array<bigint>",
        )
        variants = (
            pending.withColumn("mask", explode(masks))
            .selectExpr("node", "fingerprint", "variant ^ mask AS variant")
            .filter(flips <= radius)
            .withColumns(
                {
                    "shard": col("variant").bitwiseAND(-1 << free_bits),
                    "free_bits": lit(free_bits),
                }
            )
        )
        load = array(
            *(
                lit(_hamming_ball_size(free_bits, radius - used) + _ROW_COST)
                for used in range(radius + 1)
            )
        )
        skewed_shards = scratch.hold(
            variants.groupBy("shard")
            .agg(F.sum(get(load, flips)).alias("load"))
            .filter(col("load") > shard_variants)
        )
        if not free_bits or skewed_shards.isEmpty():
            return union_all([*assigned, variants]).drop("variant")
        assigned.append(variants.join(skewed_shards, "shard", "left_anti"))
        pending = scratch.hold(variants.join(skewed_shards, "shard", "left_semi"))


def _link_collisions(shard: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest, at most one edge per row, that connects the fingerprints matching within a shard."""
    nodes = shard["node"].to_numpy()
    hashes = shard["fingerprint"].to_numpy().view(np.uint64)
    free_bits = shard["free_bits"][0].as_py()
    centres = hashes & np.uint64((1 << free_bits) - 1) | shard["shard"].to_numpy().view(
        np.uint64
    )
    variants_within = partial(
        _enumerate_variants, centres, np.bitwise_count(centres ^ hashes), free_bits
    )

    roots = np.arange(len(nodes))
    if build_batches := list(variants_within(max_distance // 2)):
        build_rows, build_variants = map(np.concatenate, zip(*build_batches))
        groups = HashGroups(build_variants)
        index = HashIndex(groups.keys)
        for probe_rows, probe_variants in variants_within((max_distance + 1) // 2):
            matched, group_ids = index.find(probe_variants)
            left = np.repeat(probe_rows[matched], groups.sizes[group_ids])
            right = build_rows[
                groups.order[
                    concat_ranges(groups.offsets[group_ids], groups.sizes[group_ids])
                ]
            ]
            left, right = np.divmod(
                np.unique((left * len(nodes) + right)[left < right]), len(nodes)
            )
            verified = np.bitwise_count(hashes[left] ^ hashes[right]) <= max_distance
            roots = _union_components(roots, left[verified], right[verified])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    endpoints = nodes[non_roots], nodes[roots[non_roots]]
    return pa.table({"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)})


def _enumerate_variants(
    centres: np.ndarray, flips: np.ndarray, free_bits: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and bijectively hashed variants, using the flips remaining within ``radius``."""
    for used in range(radius + 1):
        masks = _hamming_ball(range(free_bits), radius - used)
        rows = np.flatnonzero(flips == used)
        batch_size = max(_PROBE_BATCH_SIZE // len(masks), 1)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            yield np.repeat(batch_rows, len(masks)), mix64(
                (centres[batch_rows, None] ^ masks).ravel()
            )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return the smallest row index in each row's component."""
    while np.any(unmerged := roots[left] != roots[right]):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
