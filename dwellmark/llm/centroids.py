"""Compute subtree totals over a forest by centroid decomposition (Jordan, 1869).

The *centroid* of a component is the deepest node whose subtree has more than half of the component's weight. The nodes
above that threshold are exactly those on the path from the centroid to the component's root. The centroid's subtree
total is added to every node on this path, and removing the centroid leaves components of at most half the weight. After
a logarithmic number of levels, every node has counted each of its descendants exactly once, regardless of tree depth.

Components too large for one task are split with joins, one whole level at a time. The rest are aggregated in memory
within tasks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from dwellmark.llm.batches import Batches, rebatch_by_key
from dwellmark.operators.merging import union_all
from dwellmark.runtime import ScratchDir

MAX_TASK_NODES = 2**16


def compute_subtree_totals(
    nodes: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    scratch: ScratchDir,
    max_task_nodes: int = MAX_TASK_NODES,
) -> DataFrame:
    """Sum the integer columns named in ``values`` over each node's subtree, including the node itself.

    Args:
        nodes: node, parent (null for a root), root, depth, the ``values`` columns, one ``path`` that visits the node,
            and ``weight``, the number of visits to its subtree.
        paths: path, node and parent for every visit. A path descends from a root.
        scratch: stores intermediate tables that the result depends on.
    """
    initial_totals = {_total_column_name(name): lit(0).cast("long") for name in values}
    active = nodes.selectExpr(
        "root AS component", "node", "parent", "depth", "path", "weight", *values
    )
    active = active.withColumns(initial_totals)
    small_dfs = []
    while True:
        large = scratch.hold(
            active.groupBy("component")
            .agg(F.max("weight").alias("whole"), count("*").alias("size"))
            .filter(col("size") > max_task_nodes)
            .drop("size")
        )
        small_dfs.append(active.join(large, "component", "left_anti"))
        if large.isEmpty():
            return _roll_up_small_components(union_all(small_dfs), values)
        active = _split_at_centroids(active, large, paths, values, scratch)


def roll_up(parents: np.ndarray, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """In-memory version of ``compute_subtree_totals``. A root is its own parent, and ``values`` has one row per node.

    The ``weights`` of a node's children must sum to less than the node's own weight.
    """
    totals = np.zeros_like(values)
    remaining = np.arange(len(parents))
    while len(remaining):
        indices = np.arange(len(remaining))
        roots = _find_roots(parents)
        on_path = 2 * weights > weights[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False
        centroid_by_root = np.empty_like(indices)
        centroid_by_root[roots[is_centroid]] = indices[is_centroid]
        centroids = centroid_by_root[roots]

        partial_totals = np.zeros_like(values)
        np.add.at(
            partial_totals, _find_roots(np.where(is_centroid, indices, parents)), values
        )
        totals[remaining[on_path]] += partial_totals[centroids[on_path]]

        keep = ~is_centroid
        parents = (np.cumsum(keep) - 1)[
            np.where(is_centroid[parents], indices, parents)[keep]
        ]
        weights = (weights - on_path * weights[centroids])[keep]
        values = values[keep]
        remaining = remaining[keep]
    return totals


def _total_column_name(value_col: str) -> str:
    return f"_total_{value_col}"


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node's component by pointer jumping."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _split_at_centroids(
    active: DataFrame,
    large: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Split each ``large`` component into its centroid, one subtree per child of the centroid, and the remainder."""
    on_path = 2 * col("weight") > col("whole")
    centroids = scratch.hold(
        active.join(large, "component")
        .filter(on_path)
        .groupBy("component", "whole")
        .agg(F.max(struct("depth", "node", "weight")).alias("centroid"))
    )
    # A deeper node descends from the centroid if its path goes through it. The path's next node identifies the subtree.
    branches = paths.join(centroids, expr("parent = centroid.node")).selectExpr(
        "component", "path", "node AS child"
    )
    subcomponent = expr(
        "CASE WHEN node = centroid.node THEN node WHEN depth > centroid.depth THEN child END"
    )
    labeled_nodes = scratch.hold(
        active.join(centroids, "component")
        .join(branches, ["component", "path"], "left")
        .withColumn("part", subcomponent)
        .drop("child")
    )
    centroid_totals = scratch.hold(
        labeled_nodes.filter("part IS NOT NULL")
        .groupBy("component")
        .agg(struct([F.sum(name).alias(name) for name in values]).alias("cut_off"))
    )
    new_totals = {
        _total_column_name(name): col(_total_column_name(name))
        + when(on_path, col("cut_off")[name]).otherwise(0)
        for name in values
    }
    # The centroid becomes a single-node component. Zero its values so they are not counted twice.
    new_values = {name: expr(f"if(node = centroid.node, 0, {name})") for name in values}
    new_weight = col("weight") - when(
        on_path & isnull("part"), col("centroid.weight")
    ).otherwise(0)
    next_active = scratch.hold(
        labeled_nodes.join(centroid_totals, "component")
        .withColumns(
            {
                **new_totals,
                **new_values,
                "weight": new_weight,
                "component": coalesce("part", "component"),
            }
        )
        .select(active.columns)
    )
    scratch.release(centroids, labeled_nodes, centroid_totals)
    return next_active


def _roll_up_small_components(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    def roll_up_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            indices = np.arange(batch.num_rows)
            parents = pc.coalesce(
                pc.index_in(batch["parent"], batch["node"]), indices
            ).to_numpy()
            same_component = pc.equal(
                batch["component"].take(parents), batch["component"]
            ).to_numpy(zero_copy_only=False)
            node_values = np.column_stack([batch[name] for name in values])
            totals = roll_up(
                np.where(same_component, parents, indices),
                batch["weight"].to_numpy(),
                node_values,
            )
            sums = {
                name: batch[_total_column_name(name)].to_numpy() + total
                for name, total in zip(values, totals.T)
            }
            yield pa.record_batch({"node": batch["node"], **sums})

    return (
        nodes.drop("depth", "path")
        .withColumn("group", xxhash64("component"))
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(roll_up_partition, nodes.select("node", *values).schema)
    )
