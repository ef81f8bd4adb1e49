"""Partition vectors into buckets of bounded size using random projection trees (Dasgupta and Freund, 2008).

An oversized bucket is split at the median of a random projection of its members. Bucket sizes are therefore balanced
for any distribution of vectors, even if they all share a direction. Large buckets are split with an aggregation and a
join, smaller ones locally within a task, and only the projections are shuffled.

A split is more likely to separate similar vectors in a dense region. Each member's margins from the splits therefore
give its collision probability (the ``chance`` column): the probability of sharing its bucket with a vector at a given
cosine similarity. This determines how many trees are needed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    percentile_approx,
    var_pop,
    xxhash64,
)

from dwellmark.llm.arrays import (
    combine_hashes,
    mix64,
    offsets_to_segment_ids,
    run_offsets,
)
from dwellmark.llm.batches import Batches, elements_of, rebatch_by_key
from dwellmark.llm.vectors import iter_matrices_by_dimension
from dwellmark.runtime import ScratchDir

# Maximum size of a bucket that is split locally within one task.
MAX_TASK_MEMBERS = 2**17

# With this slope, the logistic function is within 0.01 of the standard normal CDF.
_LOGISTIC_SLOPE = 1.702
# Projections are only approximately normal, which can inflate a collision probability by a seventh.
_DISCOUNT_FACTOR = 0.85
# Multiplied by a 64-bit hash of the node and added to projections as a tie-breaker, so even parallel vectors split.
_JITTER = 2.0**-100
_PER_LEVEL_COLUMNS = ("projections", "margins", "variances")


def build_leaf_buckets(
    nodes: DataFrame, tree_ids: range, size: int, cosine: float, scratch: ScratchDir
) -> DataFrame:
    """Assign each of the ``nodes`` (node, vector) to one leaf bucket per tree, with at most ``size`` members each.

    Returns pool (the bucket id), node and chance (the collision probability). The result is held in ``scratch``.
    """
    n_nodes = max(nodes.count(), 1)
    # Use one more level than exact splits would need, because the medians of large buckets are approximate.
    n_levels = max(math.ceil(math.log2(n_nodes / size)), 0) + 1
    members = _project_nodes(nodes, tree_ids, n_levels)
    intermediates = []
    for level in range(
        n_distributed_levels := max(
            math.ceil(math.log2(n_nodes / max(MAX_TASK_MEMBERS, size))), 0
        )
    ):
        members = scratch.hold(members)
        projection = col("projections")[level]
        scratch.release(*intermediates)
        statistics = percentile_approx(projection, 0.5).alias("median"), var_pop(
            projection
        ).alias("variance")
        intermediates = [
            members,
            scratch.hold(members.groupBy("pool").agg(*statistics)),
        ]
        split_columns = {
            "pool": xxhash64("pool", projection > col("median")),
            "margins": array_append("margins", projection - col("median")),
            "variances": array_append("variances", col("variance")),
        }
        members = (
            members.join(intermediates[1], "pool")
            .withColumns(split_columns)
            .drop("median", "variance")
        )

    def split_locally(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "pool"):
            projections, *split_stats = (
                elements_of(batch[name])[0].reshape(batch.num_rows, -1)
                for name in _PER_LEVEL_COLUMNS
            )
            bucket_ids, collision_probs = bisect_buckets(
                batch["pool"].to_numpy(),
                projections[:, n_distributed_levels:],
                size,
                cosine,
            )
            collision_probs *= _DISCOUNT_FACTOR * _same_side_probability(
                *split_stats, cosine
            ).prod(axis=1)
            yield pa.record_batch(
                {"pool": bucket_ids, "node": batch["node"], "chance": collision_probs}
            )

    partitioned = members.repartition("pool").sortWithinPartitions("pool")
    buckets = scratch.hold(
        partitioned.mapInArrow(split_locally, "pool long, node long, chance double")
    )
    scratch.release(*intermediates)
    return buckets


def bisect_buckets(
    bucket_ids: np.ndarray, projections: np.ndarray, size: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split buckets larger than ``size`` at the median of each column of ``projections`` in turn.

    Returns each member's final bucket id and collision probability.
    """
    bucket_ids, collision_probs = bucket_ids.astype(np.uint64), np.ones(len(bucket_ids))
    for projection in projections.T:
        order = np.lexsort((projection, bucket_ids))
        offsets, sorted_values = run_offsets(bucket_ids[order]), projection[order]
        segment_ids = offsets_to_segment_ids(offsets)
        positions = np.flatnonzero(np.diff(offsets)[segment_ids] > size)
        midpoints = ((offsets[:-1] + offsets[1:]) // 2)[segment_ids[positions]]
        is_upper = positions >= midpoints
        medians = (sorted_values[midpoints - 1] + sorted_values[midpoints]) / 2
        means, mean_squares = (
            np.bincount(segment_ids, sorted_values**power) / np.diff(offsets)
            for power in (1, 2)
        )
        collision_probs[order[positions]] *= _same_side_probability(
            sorted_values[positions] - medians,
            (mean_squares - means**2)[segment_ids[positions]],
            cosine,
        )
        bucket_ids[order[positions]] = combine_hashes(
            bucket_ids[order[positions]], is_upper.astype(np.uint64)
        )
    return bucket_ids.view(np.int64), collision_probs


def _same_side_probability(
    margins: np.ndarray, variances: np.ndarray, cosine: float
) -> np.ndarray:
    """Return the probability that a member at a given margin from a split stays with a neighbour at ``cosine``.

    Assumes their projections are normal with the bucket's variance, and that the difference has variance 2 - 2 cosine.
    """
    distance = max(1 - cosine, _JITTER)
    correlations = 1 - distance / np.maximum(variances, distance)
    z_scores = correlations * np.abs(margins) / np.sqrt(distance * (1 + correlations))
    return (1 + np.tanh(_LOGISTIC_SLOPE * z_scores / 2)) / 2


def _project_nodes(nodes: DataFrame, tree_ids: range, n_levels: int) -> DataFrame:
    """Assign each node to every tree's root bucket and project its unit vector onto one random axis per level."""

    def project(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, matrix in iter_matrices_by_dimension(batch["vector"]):
                node_ids = batch["node"].take(row_indices)
                unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                jitter = mix64(node_ids.to_numpy().view(np.uint64))[:, None] * _JITTER
                for tree_id in tree_ids:
                    rng = np.random.default_rng([tree_id, matrix.shape[1]])
                    projected = (
                        unit_vectors @ rng.standard_normal((matrix.shape[1], n_levels))
                        + jitter
                    )
                    projection_lists = pa.ListArray.from_arrays(
                        np.arange(len(row_indices) + 1) * n_levels, projected.ravel()
                    )
                    bucket_ids = np.full(len(row_indices), rng.integers(2**63))
                    yield pa.record_batch(
                        {
                            "pool": bucket_ids,
                            "node": node_ids,
                            "projections": projection_lists,
                        }
                    )

    members = nodes.select("node", "vector").mapInArrow(
        project, "pool long, node long, projections array<double>"
    )
    return members.withColumns(
        dict.fromkeys(_PER_LEVEL_COLUMNS[1:], array().cast("array<double>"))
    )
