"""Count similarity edges in large clusters of near-duplicate vectors without materialising them.

A cluster of m near duplicates has m * m edges, too many for neighbour lists. The search therefore sees each cluster as
one node, its centroid, and members are binned into *rings* by their angle to it. For two rings in the same or
neighbouring clusters, the triangle inequality on their radii often proves that all pairs are edges, or that none is.
The remaining ring pairs are compared exactly, in blocks distributed over many tasks that return one count per vector.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pi,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from dwellmark.llm.arrays import run_offsets
from dwellmark.llm.batches import Batches, rebatch_by_key
from dwellmark.llm.vectors import (
    angle_between,
    pairwise_cosine_similarity,
    l2_normalize,
    assign_lsh_buckets,
    find_oversized_buckets,
    iter_matrices_by_dimension,
)
from dwellmark.operators.merging import prepare_for_skew_join, union_all
from dwellmark.runtime import ScratchDir

_NUM_RINGS = 8
_NUM_HASH_TABLES = 4
_TILES_PER_BLOCK = 8
# Well above the rounding error of a sum of angles. Bounds within this margin of the threshold are inconclusive.
_TOLERANCE = 1e-5


class VectorClusters:
    """Clusters of at least ``min_size`` nodes in ``nodes_df`` (node, vector, copies).

    The cluster ID (``family``) is its lowest node ID. All members of a cluster are connected by edges, and each is
    within the threshold angle of the centroid.

    Attributes:
        members: node, vector, copies, family and angle (to the centroid) for each clustered node.
        contracted: node, vector and reach for each centroid and each unclustered node. A vector whose cosine
            similarity to a centroid is at least ``reach`` may have edges to that cluster's members.
    """

    def __init__(
        self,
        nodes_df: DataFrame,
        threshold: float,
        min_size: int,
        tile: int,
        scratch: ScratchDir,
    ):
        self._nodes = nodes_df
        self._threshold = threshold
        self._tile = tile
        self._scratch = scratch
        self._link_angle = math.acos(threshold)
        self.members = nodes_df.limit(0).withColumns(
            {"family": col("node"), "angle": lit(0.0)}
        )
        self.contracted = nodes_df.select(
            "node", "vector", lit(float(threshold)).alias("reach")
        )
        self._centres = None

        descendants_df = self._roots_of(self._spanning_links())
        large_roots_df = scratch.hold(
            descendants_df.groupBy("root").count().filter(col("count") + 1 >= min_size)
        )
        if not large_roots_df.isEmpty():
            trees_df = descendants_df.join(
                large_roots_df, "root", "left_semi"
            ).unionByName(large_roots_df.selectExpr("root", "root AS node"))
            self._contract(nodes_df.join(trees_df, "node"), min_size)

    def settle(self, neighbours_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Resolve candidate pairs (high, low, cosine) of ``contracted`` nodes into edges and neighbour counts.

        Returns the confirmed edges, with a null cosine if either endpoint is a cluster, and the counts (node, linked).
        ``linked`` is the total copies of an original node's neighbours; nodes without neighbours are omitted.
        """
        edges_df = neighbours_df.filter(col("cosine") >= self._threshold)
        count_dfs = []
        if self._centres is not None:
            for endpoint in ("high", "low"):
                edges_df = edges_df.join(
                    self._centres.select(col("node").alias(endpoint)),
                    endpoint,
                    "left_anti",
                )
        count_dfs.append(
            _symmetrize_edges(edges_df).join(
                self._nodes.selectExpr("node AS other", "copies AS linked"), "other"
            )
        )
        if self._centres is not None:
            cluster_edges_df, cluster_counts_df = self._settle_families(neighbours_df)
            edges_df = edges_df.unionByName(cluster_edges_df, allowMissingColumns=True)
            count_dfs.append(cluster_counts_df)
        counts_df = union_all(df.select("node", "linked") for df in count_dfs)
        return edges_df.select("high", "low", "cosine"), counts_df.groupBy("node").agg(
            F.sum("linked").alias("linked")
        )

    def _spanning_links(self) -> DataFrame:
        """Build a forest by attaching each node to a parent (``leader``) in its LSH buckets, then repeating on the roots."""
        scratch = self._scratch
        threshold = self._threshold
        roots_df = self._nodes
        edge_dfs = []
        for seed in count(step=_NUM_HASH_TABLES):
            buckets_df = scratch.hold(
                assign_lsh_buckets(
                    roots_df, range(seed, seed + _NUM_HASH_TABLES), self._tile
                )
            )
            oversized_df = scratch.hold(find_oversized_buckets(buckets_df, self._tile))
            children_df = scratch.hold(
                buckets_df.join(oversized_df, "pool", "left")
                .select(
                    xxhash64("pool", pmod(xxhash64("pool", "node"), "tiles")).alias(
                        "tile"
                    ),
                    "node",
                )
                .join(roots_df.select("node", "vector"), "node")
                .repartition("tile")
                .sortWithinPartitions("tile", xxhash64("node"))
                .mapInArrow(
                    lambda batches: _find_first_neighbours(batches, threshold),
                    "node long, leader long",
                )
                .groupBy("node")
                .agg(min_by("leader", xxhash64("leader")).alias("leader"))
            )
            scratch.release(buckets_df, oversized_df)
            edge_dfs.append(children_df)
            # Only roots that gained a child continue, so their number at least halves in each iteration.
            next_roots_df = children_df.selectExpr("leader AS node").join(
                children_df, "node", "left_anti"
            )
            roots_df = scratch.hold(roots_df.join(next_roots_df, "node", "left_semi"))
            if roots_df.count() < 2:
                return union_all(edge_dfs)

    def _roots_of(self, forest_df: DataFrame) -> DataFrame:
        """Find each node's root in ``forest_df`` (node, leader) by pointer jumping, halving the depth per iteration."""
        forest_df = self._scratch.hold(forest_df)
        while True:
            compressed_df = forest_df.join(
                forest_df.selectExpr("node AS leader", "leader AS above"),
                "leader",
                "left",
            ).selectExpr(
                "node",
                "coalesce(above, leader) AS leader",
                "above IS NOT NULL AS moved",
            )
            forest_df = self._scratch.replace(forest_df, compressed_df)
            if forest_df.filter("moved").isEmpty():
                return forest_df.selectExpr("node", "leader AS root")

    def _contract(self, trees_df: DataFrame, min_size: int) -> None:
        """Contract each tree into a cluster, excluding nodes that are too far from its centroid."""
        scratch = self._scratch
        trees_df = scratch.hold(
            trees_df.withColumn("direction", l2_normalize("vector"))
        )
        centroids_df = scratch.hold(
            trees_df.select("root", posexplode("direction"))
            .groupBy("root", "pos")
            .agg(avg("col").cast("float").alias("mean"))
            .groupBy("root")
            .agg(
                sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre")
            )
            .filter("exists(centre, x -> x != 0)")
            .withColumn("axis", l2_normalize("centre"))
        )
        inliers_df = scratch.replace(
            trees_df,
            trees_df.join(centroids_df, "root")
            .select(
                *self._nodes.columns,
                "root",
                angle_between("direction", "axis").alias("angle"),
            )
            .filter(col("angle") <= self._link_angle + _TOLERANCE),
        )
        min_cosine = cos(least(F.max("angle") + self._link_angle + _TOLERANCE, pi()))
        clusters_df = scratch.hold(
            inliers_df.groupBy("root")
            .agg(
                F.min("node").alias("family"),
                min_cosine.alias("reach"),
                F.count("*").alias("size"),
            )
            .filter(col("size") >= min_size)
            .join(centroids_df, "root")
        )
        self.members = scratch.replace(
            inliers_df,
            inliers_df.join(clusters_df, "root").select(self.members.columns),
        )
        self._centres = clusters_df.selectExpr(
            "family AS node", "centre AS vector", "reach"
        )
        self.contracted = scratch.hold(
            self.contracted.join(self.members, "node", "left_anti").union(self._centres)
        )

    def _settle_families(self, neighbours_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges incident to a cluster, and each node's partial counts from those and intra-cluster edges."""
        scratch = self._scratch
        cluster_ids_df = self._centres.select("node")
        outgoing_df = _symmetrize_edges(neighbours_df).join(
            cluster_ids_df, "node", "left_semi"
        )
        incoming_df = outgoing_df.selectExpr("other AS node", "node AS other").join(
            cluster_ids_df, "node", "left_anti"
        )
        candidates_df = scratch.hold(
            union_all(
                [
                    outgoing_df,
                    incoming_df,
                    cluster_ids_df.selectExpr("node", "node AS other"),
                ]
            )
        )
        # Treat each unclustered neighbour of a cluster as a singleton cluster.
        singletons_df = self._nodes.join(candidates_df, "node", "left_semi").join(
            cluster_ids_df, "node", "left_anti"
        )
        ring_key = struct(
            "family",
            floor(col("angle") * _NUM_RINGS / (self._link_angle + _TOLERANCE)).alias(
                "number"
            ),
        )
        members_df = scratch.hold(
            self.members.unionByName(
                singletons_df.selectExpr("*", "node AS family", "0D AS angle")
            )
        )
        members_df = members_df.withColumn("ring", ring_key)
        candidate_nodes_df = self.contracted.join(candidates_df, "node", "left_semi")
        unit_vectors_df = scratch.hold(
            candidate_nodes_df.select("node", l2_normalize("vector").alias("axis"))
        )
        ring_pairs_df = scratch.hold(
            self._ring_pairs(candidates_df, unit_vectors_df, members_df)
        )

        fully_connected_df = ring_pairs_df.filter("all_linked")
        ring_counts_df = fully_connected_df.selectExpr(
            "ring", "guest_copies AS linked"
        ).union(
            fully_connected_df.filter("ring != guest_ring").select(
                "guest_ring", "copies"
            )
        )
        ring_counts_df = scratch.hold(
            ring_counts_df.groupBy("ring").agg(F.sum("linked").alias("linked"))
        )
        node_counts_df = scratch.hold(
            self._compare_rings(ring_pairs_df.filter("NOT all_linked"), members_df)
        )
        edges_df = (
            fully_connected_df.select(
                *order_edge_endpoints("ring.family", "guest_ring.family")
            )
            .union(node_counts_df.select(*order_edge_endpoints("family", "host")))
            .filter("high > low")
            .distinct()
        )
        # Subtract self-matches: the count for a member's own ring includes the member itself.
        self_matches_df = self.members.withColumn("linked", -col("copies"))
        return edges_df, union_all(
            df.select("node", "linked")
            for df in (
                members_df.join(ring_counts_df, "ring"),
                node_counts_df,
                self_matches_df,
            )
        )

    def _ring_pairs(
        self,
        candidates_df: DataFrame,
        unit_vectors_df: DataFrame,
        members_df: DataFrame,
    ) -> DataFrame:
        """Return the ring pairs of candidate clusters that may share edges, with the smaller ring as ``guest_ring``.

        ``all_linked`` is true if the bounds prove that every pair of their members is an edge.
        """
        rings_df = members_df.groupBy("family", "ring").agg(
            F.max("angle").alias("radius"),
            F.count("*").alias("size"),
            F.sum("copies").alias("copies"),
        )
        rings_df = prepare_for_skew_join(rings_df, "family")
        radius_sum = col("radius") + col("guest_radius") + _TOLERANCE
        return (
            candidates_df.join(unit_vectors_df, "node")
            .join(unit_vectors_df.toDF("other", "other_axis"), "other")
            .select("node", "other", angle_between("axis", "other_axis"))
            .toDF("family", "guest_family", "distance")
            .join(rings_df, "family")
            .join(
                rings_df.toDF(*(f"guest_{name}" for name in rings_df.columns)),
                "guest_family",
            )
            .filter("size > guest_size OR size = guest_size AND ring >= guest_ring")
            .filter(col("distance") - radius_sum <= self._link_angle)
            .withColumn("all_linked", col("distance") + radius_sum <= self._link_angle)
        )

    def _compare_rings(
        self, ring_pairs_df: DataFrame, members_df: DataFrame
    ) -> DataFrame:
        """Count edges exactly with a block nested-loop join of each ring (host) against its paired rings (guests)."""
        threshold = self._threshold
        block_size = self._tile * _TILES_PER_BLOCK
        block_counts_df = self._scratch.hold(
            ring_pairs_df.groupBy("ring").agg(
                ceil(F.max("size") / block_size).alias("blocks"),
                ceil(F.sum("guest_size") / block_size).alias("guest_blocks"),
            )
        )

        def assign_blocks(
            df: DataFrame, hashed_col: str, replicated_col: str
        ) -> DataFrame:
            return (
                df.join(block_counts_df, "ring")
                .withColumn(hashed_col, pmod(xxhash64("node"), col(f"{hashed_col}s")))
                .withColumn(
                    replicated_col,
                    explode(sequence(lit(0), col(f"{replicated_col}s") - 1)),
                )
                .select(
                    "ring",
                    hashed_col,
                    replicated_col,
                    "is_guest",
                    "node",
                    "vector",
                    "copies",
                    "family",
                    "is_counted",
                )
            )

        hosts_df = members_df.selectExpr("*", "false AS is_guest", "true AS is_counted")
        guests_df = (
            ring_pairs_df.select("ring", "guest_ring")
            .join(members_df.withColumnRenamed("ring", "guest_ring"), "guest_ring")
            .selectExpr("*", "true AS is_guest", "ring != guest_ring AS is_counted")
        )
        return (
            assign_blocks(hosts_df, "block", "guest_block")
            .unionByName(assign_blocks(guests_df, "guest_block", "block"))
            .withColumn("host", col("ring.family"))
            .groupBy("ring", "block", "guest_block")
            .applyInArrow(
                lambda table: _count_neighbours(table, threshold),
                "node long, family long, host long, linked long",
            )
        )


def order_edge_endpoints(src_col: str, dst_col: str) -> tuple[Column, Column]:
    """Return the greater and lesser of two node ID columns as ``high`` and ``low``."""
    return greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _find_first_neighbours(
    batches: Batches, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Pair each node with the first preceding node in its tile that meets the similarity threshold, if any."""
    for batch in rebatch_by_key(batches, "tile"):
        for row_indexes, matrix in iter_matrices_by_dimension(batch["vector"]):
            tiles, nodes = (
                batch[name].to_numpy()[row_indexes] for name in ("tile", "node")
            )
            parents = np.empty_like(nodes)
            for start, end in pairwise(run_offsets(tiles).tolist()):
                adjacency = (
                    pairwise_cosine_similarity(matrix[start:end], matrix[start:end])
                    >= threshold
                )
                np.fill_diagonal(adjacency, True)
                parents[start:end] = nodes[start + adjacency.argmax(axis=1)]
            yield pa.record_batch({"node": nodes, "leader": parents}).filter(
                parents != nodes
            )


def _count_neighbours(table: pa.Table, threshold: float) -> pa.Table:
    """For each host and guest row in a block pair, sum the copies of its neighbours on the other side."""
    [(_, matrix)] = iter_matrices_by_dimension(table["vector"])
    is_guest, nodes, copies = (
        table[name].to_numpy() for name in ("is_guest", "node", "copies")
    )
    host_rows = np.flatnonzero(~is_guest)
    guest_rows = np.flatnonzero(is_guest)
    adjacency = (
        pairwise_cosine_similarity(matrix[host_rows], matrix[guest_rows]) >= threshold
    ) | (nodes[host_rows, None] == nodes[guest_rows])
    counts = np.empty_like(copies)
    counts[host_rows], counts[guest_rows] = (
        adjacency @ copies[guest_rows],
        copies[host_rows] @ adjacency,
    )
    result = table.select(["node", "family", "host"]).append_column(
        "linked", pa.array(counts)
    )
    return result.filter(table["is_counted"].to_numpy() & (counts > 0))
