"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector is a node in a k-NN graph, with a list of the most similar nodes found so far. An *edge* is a pair
of nodes whose cosine similarity meets the threshold.

1. Neighbour lists are initialized from small *buckets* (the ``pool`` column), the leaves of random projection trees.
2. A neighbour of a neighbour is likely a neighbour, so each node's forward and reverse neighbours form a bucket. Its
   members are compared pairwise, and better candidates enter their lists. This repeats until the edges converge.
3. A neighbour list that fills up with edges doubles in length, so no edge is ever evicted.
4. Recall is estimated by brute force on a sample. If it is too low, the search uses more trees and longer lists.

Connected nodes have nearly the same neighbours and share one bucket. Large buckets are tiled across many tasks.
A large cluster of near-duplicates is contracted to a single node, as exact duplicates are: see ``vector_families``.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_remove,
    avg,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    product,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dwellmark.llm.arrays import run_offsets
from dwellmark.llm.batches import Batches, rebatch_by_key
from dwellmark.llm.projection_trees import build_leaf_buckets
from dwellmark.llm.vector_families import VectorClusters, order_edge_endpoints
from dwellmark.llm.vectors import (
    pairwise_cosine_similarity,
    find_oversized_buckets,
    iter_matrices_by_dimension,
)
from dwellmark.operators.graphs import connected_components
from dwellmark.runtime import ScratchDir, materialize, short_lived_shuffles

log = logging.getLogger(__name__)

# The descent has converged when at most this fraction of the nodes with edges gained a new one.
_CONVERGENCE_THRESHOLD = 0.001
# Maximum number of times the search effort is doubled after a failed recall check.
_MAX_DOUBLINGS = 6
# Each tree reshuffles the vectors, so smaller batches of trees use less disk.
_SEEDINGS_PER_BATCH = 12
# Caps the target collision probability, since no number of random trees can guarantee a collision.
_TARGET_PROBABILITY = 0.999
# For the recall check: the approximate number of vectors per broadcast, and the rows compared with them at a time.
_AUDIT_BLOCK, _AUDITED_AT_A_TIME = 2**13, 256
_CANDIDATE_SCHEMA = "node long, cosine double, neighbour long"
_CANDIDATE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the NN-descent search.

    Attributes:
        neighbours: the initial length of each neighbour list.
        seedings: the number of random projection trees. By default, trees are added until a pair exactly at the
            threshold shares a bucket with a mean probability of ``min_recall``. This takes more trees in dense
            regions, and also works when edges are too rare to appear in the recall sample.
        tile: half the maximum leaf bucket size, and the size of the tiles that larger buckets are split into.
        audit_every: vectors whose vec_id is a multiple of this are compared with all others to estimate recall.
        min_recall: the minimum mean fraction of true edges found per sampled node.
        family_size: the near-duplicate cluster size from which edges are counted instead of enumerated.
    """

    neighbours: int = 8
    seedings: int | None = None
    tile: int = 256
    audit_every: int = 100
    min_recall: float = 0.95
    family_size: int = 64


@dataclass(frozen=True)
class VectorGroups:
    """The result of ``find_near_duplicate_vectors``.

    Attributes:
        rows: one row per input row, with vec_id, n_links (the number of directly connected vectors), component_id
            (the smallest vec_id in its connected component) and kept (whether vec_id equals component_id).
        links: high, low and cosine for every edge between distinct vectors or large clusters, each identified by its
            smallest vec_id. The cosine is null for an edge involving a cluster.
        families: vec_id and family (the cluster id) for each distinct vector in a large cluster.
        recall: the final recall estimate, or None if no sampled vector has an edge to a different vector.
        seeded_share: the fraction of the search's edges found during initialization, or None if there are no edges.
    """

    rows: DataFrame
    links: DataFrame
    families: DataFrame
    recall: float | None
    seeded_share: float | None


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, search: SearchConfig = SearchConfig()
) -> VectorGroups:
    """Group ``embeddings`` (vec_id, embedding) whose double-precision cosine similarity is at least ``threshold``.

    Exact duplicates are always connected, without enumerating their pairs. A vector that is null, empty or zero, or
    contains a null or non-finite value, has no edges, and vectors of different dimensions never match. Rows are
    deduplicated by vec_id, using the smallest vector. Rows with a null vec_id are excluded from the search and get a
    null component_id. Other columns are ignored, and empty input returns empty results.

    Raises ``RuntimeError`` if ``search.min_recall`` is not reached even after repeatedly doubling the search effort.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    spark = embeddings.sparkSession
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    with ScratchDir(spark) as scratch, short_lived_shuffles(spark):
        vectors = scratch.hold(
            embeddings.select(col("vec_id").cast("long"), "embedding")
            .filter(f"vec_id IS NOT NULL AND {is_valid}")
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("vector"))
        )
        is_audited = bool_or(col("vec_id") % search.audit_every == 0).alias(
            "is_audited"
        )
        nodes = scratch.hold(
            vectors.groupBy("vector").agg(
                F.min("vec_id").alias("node"), count("*").alias("copies"), is_audited
            )
        )
        clusters = VectorClusters(
            nodes.drop("is_audited"),
            threshold,
            search.family_size,
            search.tile,
            scratch,
        )
        descent = _NNDescent(clusters.contracted, threshold, search, scratch)
        for graph in descent.graphs():
            grouped_pairs = graph.select("node", inline("list")).groupBy(
                *order_edge_endpoints("node", "neighbour")
            )
            edges, degrees = clusters.settle(
                scratch.hold(grouped_pairs.agg(F.max("cosine").alias("cosine")))
            )
            node_degrees = scratch.hold(
                nodes.join(degrees, "node", "left").fillna(0, "linked")
            )
            recall = _estimate_recall(node_degrees, threshold)
            log.info(
                "NN-descent: audited recall %s, share of links from seeding %s",
                recall,
                descent.seeded_share,
            )
            if recall is None or recall >= search.min_recall:
                break
        else:
            raise RuntimeError(
                f"NN-descent reached a recall of {recall:.3f}, not {search.min_recall}"
            )

        edges = materialize(edges)
        membership = materialize(
            clusters.members.selectExpr("node AS vec_id", "family")
        )
        summary = scratch.hold(
            _summarize_nodes(
                node_degrees, membership, scratch.hold(connected_components(edges))
            )
        )
        rows = (
            embeddings.select(col("vec_id").cast("long"))
            .join(vectors.join(summary, "vector"), "vec_id", "left")
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component, vec_id) AS component_id",
            )
        )
        rows = materialize(rows.withColumn("kept", expr("vec_id <=> component_id")))
        return VectorGroups(rows, edges, membership, recall, descent.seeded_share)


def _summarize_nodes(
    node_degrees: DataFrame, membership: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each node's vector, component and n_links, which includes exact duplicates."""
    return (
        node_degrees.join(membership, expr("node = vec_id"), "left")
        .withColumn("node", coalesce("family", "node"))
        .join(components, "node", "left")
        .selectExpr(
            "vector",
            "copies - 1 + linked AS n_links",
            "coalesce(component, node) AS component",
        )
    )


class _NNDescent:
    """Iterative k-NN graph builder.

    The graph has one row per node: node, vector, reach, list (its neighbours), links (its edge count) and gained
    (whether the last iteration added an edge).
    """

    def __init__(
        self,
        nodes: DataFrame,
        threshold: float,
        search: SearchConfig,
        scratch: ScratchDir,
    ):
        self._nodes = nodes
        self._threshold = threshold
        self._search = search
        self._scratch = scratch
        self._length = search.neighbours
        self.seeded_share: float | None = None

    def graphs(self) -> Iterator[DataFrame]:
        """Yield the graph once it converges, and again after each doubling of the search effort."""
        search, scratch = self._search, self._scratch
        graph = self._nodes.withColumn(
            "list", array().cast("array<struct<cosine: double, neighbour: long>>")
        )
        n_trees = 0
        trees_per_batch = search.seedings or _SEEDINGS_PER_BATCH
        target_trees = trees_per_batch
        collision_probs = None
        n_initial_edges = None
        for attempt in range(_MAX_DOUBLINGS + 1):
            self._length = search.neighbours * (attempt + 1)
            while n_trees < target_trees:
                tree_ids = range(n_trees, n_trees + trees_per_batch)
                buckets = build_leaf_buckets(
                    self._nodes, tree_ids, 2 * search.tile, self._threshold, scratch
                )
                if not (search.seedings or attempt):
                    collision_probs = self._combine_chances(collision_probs, buckets)
                    if (collision_probs.agg(avg("chance")).first()[0] or 1) < min(
                        search.min_recall, _TARGET_PROBABILITY
                    ):
                        target_trees += trees_per_batch
                graph = self._improve(graph, buckets, release=n_trees > 0)
                n_trees += trees_per_batch
            if not attempt:
                n_initial_edges = graph.agg(F.sum("links")).first()[0]
            while True:
                graph = self._improve(
                    graph, scratch.hold(self._neighbour_pools(graph)), release=True
                )
                n_updated, n_connected, n_edges = graph.selectExpr(
                    "count_if(gained)", "count_if(links > 0)", "sum(links)"
                ).first()
                if n_updated <= _CONVERGENCE_THRESHOLD * n_connected:
                    break
            self.seeded_share = n_initial_edges / n_edges if n_edges else None
            yield graph
            target_trees = 2 * n_trees

    def _combine_chances(
        self, earlier: DataFrame | None, buckets: DataFrame
    ) -> DataFrame:
        """Return each node's probability of sharing a bucket with a vector exactly at the threshold.

        Combines the probabilities in ``buckets`` with those accumulated in ``earlier``.
        """
        collision_probs = buckets.select("node", "chance")
        combined_prob = (1 - product(1 - col("chance"))).alias("chance")
        if earlier is None:
            return self._scratch.hold(
                collision_probs.groupBy("node").agg(combined_prob)
            )
        return self._scratch.replace(
            earlier, collision_probs.union(earlier).groupBy("node").agg(combined_prob)
        )

    def _neighbour_pools(self, graph: DataFrame) -> DataFrame:
        """Build candidate buckets from forward and reverse neighbours.

        A node and its neighbours go into the bucket keyed by the smallest id among the node and those it has an edge
        to. The node also goes into the bucket keyed by each of its neighbours below the threshold.
        """
        matched_ids = F.filter(
            "list", lambda entry: entry["cosine"] >= self._threshold
        )["neighbour"]
        unmatched_ids = F.filter(
            "list", lambda entry: entry["cosine"] < self._threshold
        )["neighbour"]
        forward = graph.select(
            least("node", array_min(matched_ids)).alias("pool"),
            array_append("list.neighbour", col("node")).alias("members"),
        ).select("pool", explode("members").alias("node"))
        return forward.union(graph.select(explode(unmatched_ids), "node")).distinct()

    def _improve(
        self, graph: DataFrame, buckets: DataFrame, release: bool
    ) -> DataFrame:
        """Return the graph updated by comparing all pairs within each of the ``buckets`` (pool, node).

        ``buckets`` must be held in scratch storage and is released afterwards, as is ``graph`` if ``release`` is set.
        """
        threshold = self._threshold
        k = self._length
        tile_size = self._search.tile
        scratch = self._scratch
        oversized = scratch.hold(find_oversized_buckets(buckets, tile_size))

        # Split oversized buckets into tiles. Comparing every pair of tiles still covers all pairs of members.
        tile_id = pmod(xxhash64("pool", "node"), "tiles")
        other_tile_ids = array_remove(sequence(lit(0), col("tiles") - 1), tile_id)
        comparison_key = xxhash64(
            "pool", least(tile_id, "partner"), greatest(tile_id, "partner")
        )
        worst_cosine = when(
            size("list") >= k, element_at("list", -1)["cosine"]
        ).otherwise(-2.0)
        candidates = (
            buckets.join(oversized, "pool", "left")
            .withColumn("partner", explode_outer(other_tile_ids))
            .select(comparison_key.alias("comparison"), "node")
            .join(
                graph.select("node", "vector", "reach", worst_cosine.alias("worst")),
                "node",
            )
            .repartition("comparison")
            .sortWithinPartitions("comparison", "node")
            .mapInArrow(
                lambda batches: _compare_candidates(batches, threshold, k),
                _CANDIDATE_SCHEMA,
            )
        )
        updated_graph = scratch.hold(self._merge(graph, candidates))
        scratch.release(buckets, oversized, *[graph] * release)
        return updated_graph

    def _merge(self, graph: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge ``candidates`` into each node's top-k neighbour list, doubling k until it exceeds the edge count."""
        is_edge = col("cosine") >= self._threshold
        node_window = Window.partitionBy("node")
        rank = row_number().over(node_window.orderBy(desc("cosine"), desc("neighbour")))
        doublings = ceil(log2((count_if(is_edge).over(node_window) + 1) / self._length))
        neighbour_lists = (
            graph.select("node", inline("list"), lit(False).alias("is_new"))
            .union(candidates.withColumn("is_new", lit(True)))
            .repartition("node")
            .groupBy("node", "neighbour")
            .agg(F.max("cosine").alias("cosine"), bool_and("is_new").alias("is_new"))
            .withColumn(
                "fits", rank <= self._length * F.pow(2, greatest(doublings, lit(0)))
            )
            .filter("fits")
            .groupBy("node")
            .agg(
                sort_array(
                    collect_list(struct("cosine", "neighbour")), asc=False
                ).alias("list"),
                count_if(is_edge).alias("links"),
                bool_or(is_edge & col("is_new")).alias("gained"),
            )
        )
        return self._nodes.join(neighbour_lists, "node", "left").selectExpr(
            "node",
            "vector",
            "reach",
            "coalesce(list, array()) AS list",
            "coalesce(links, 0) AS links",
            "gained",
        )


def _compare_candidates(
    batches: Batches, threshold: float, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield all edges in each comparison group, plus each node's top ``k`` candidates that beat its worst neighbour."""
    for batch in rebatch_by_key(batches, "comparison"):
        for row_indices, matrix in iter_matrices_by_dimension(batch["vector"]):
            columns = ("comparison", "node", "reach", "worst")
            comparison_keys, node_ids, reach, worst_cosines = (
                batch[name].to_numpy()[row_indices] for name in columns
            )
            candidates, n_buffered = [], 0
            for start, end in pairwise(run_offsets(comparison_keys).tolist()):
                cosines = pairwise_cosine_similarity(
                    matrix[start:end], matrix[start:end]
                )
                if reach[start:end].min() < threshold:
                    # Pairs that meet a cluster's looser threshold (reach) must be retained like edges until resolved.
                    within_reach = cosines >= np.minimum.outer(
                        reach[start:end], reach[start:end]
                    )
                    np.maximum(cosines, threshold, out=cosines, where=within_reach)
                np.fill_diagonal(cosines, -np.inf)
                cutoffs = worst_cosines[start:end]
                if end - start > 2 * k:
                    cutoffs = np.maximum(
                        cutoffs, np.partition(cosines, -k - 1)[:, -k - 1]
                    )
                src, dst = np.nonzero(
                    (cosines > cutoffs[:, None]) | (cosines >= threshold)
                )
                candidates.append(
                    (node_ids[start + src], cosines[src, dst], node_ids[start + dst])
                )
                n_buffered += len(src)
                if n_buffered >= _CANDIDATE_BATCH_SIZE or end == len(node_ids):
                    yield pa.record_batch(
                        list(map(np.concatenate, zip(*candidates))),
                        ["node", "cosine", "neighbour"],
                    )
                    candidates, n_buffered = [], 0


def _estimate_recall(nodes: DataFrame, threshold: float) -> float | None:
    """Return the mean recall of the sampled nodes, or None if none of them has a true edge."""
    sample = nodes.filter("is_audited").select("node", "vector", "linked")
    n_blocks = -(-sample.count() // _AUDIT_BLOCK)
    recall_sum = 0.0
    n_measured = 0
    for block in range(n_blocks):
        recalls = _compute_node_recalls(
            nodes,
            sample.filter(pmod(xxhash64("node"), n_blocks) == block).toArrow(),
            threshold,
        )
        recall_sum = recall_sum + sum(recalls)
        n_measured = n_measured + len(recalls)
    return recall_sum / n_measured if n_measured else None


def _compute_node_recalls(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> list[float]:
    """Return the recall of each node in ``sample`` that has true edges, using brute force as the ground truth."""
    queries = {
        matrix.shape[1]: (indices, matrix)
        for indices, matrix in iter_matrices_by_dimension(sample["vector"])
    }
    broadcast_queries = nodes.sparkSession.sparkContext.broadcast(queries)
    n_queries = sample.num_rows
    query_ids = sample["node"].to_numpy()

    def count_true_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_queries, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _AUDITED_AT_A_TIME):
                block = batch.slice(start, _AUDITED_AT_A_TIME)
                for row_indices, matrix in iter_matrices_by_dimension(block["vector"]):
                    if matrix.shape[1] in broadcast_queries.value:
                        query_indices, query_vectors = broadcast_queries.value[
                            matrix.shape[1]
                        ]
                        is_not_self = (
                            query_ids[query_indices, None]
                            != block["node"].to_numpy()[row_indices]
                        )
                        # Pairs within rounding error of the threshold do not count as misses.
                        is_edge = is_not_self & (
                            pairwise_cosine_similarity(query_vectors, matrix)
                            >= threshold + 1e-12
                        )
                        totals[query_indices] += (
                            is_edge @ block["copies"].to_numpy()[row_indices]
                        )
        yield pa.record_batch(
            {"number": np.flatnonzero(totals), "links": totals[totals > 0]}
        )

    true_counts = nodes.select("node", "vector", "copies").mapInArrow(
        count_true_edges, "number long, links long"
    )
    found_counts = sample["linked"].to_pylist()
    return [
        min(found_counts[i] / n_true, 1)
        for i, n_true in true_counts.groupBy("number").sum("links").collect()
    ]
