"""Iterative graph algorithms.

Intermediate state is written to the checkpoint directory, which truncates lineage and limits recomputation after an
executor failure to the current job. Each checkpoint is deleted once the next one is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dwellmark.functions.measures import sum_columns
from dwellmark.operators.merging import prepare_for_skew_join
from dwellmark.runtime import ScratchDir, materialize

# Number of PageRank iterations run as one Spark job between convergence checks.
STEPS_PER_JOB = 3


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank for ``nodes`` (node) over ``edges`` (source, target, weight), scaled to a mean of 1.

    The rank of dangling nodes (no outgoing edges) is distributed evenly across all nodes. Iteration stops when no
    rank's relative change over a job exceeds ``tolerance``. Returns node, in_weight and rank.
    """
    with ScratchDir(nodes.sparkSession) as scratch:
        edges = scratch.hold(edges)
        ranks = scratch.hold(
            nodes.selectExpr("node", "0L AS in_weight", "0L AS out_weight")
            .union(edges.selectExpr("target", "weight", "0L"))
            .union(edges.selectExpr("source", "0L", "weight"))
            .groupBy("node")
            .agg(*sum_columns("in_weight", "out_weight"))
            .withColumns({"rank": lit(1.0), "growth": lit(None).cast("double")})
        )
        transitions = scratch.replace(
            edges,
            edges.join(_force_shuffle_join(ranks), expr("source = node")).select(
                "source",
                "target",
                (expr("weight / out_weight") * damping).alias("share"),
            ),
        )
        while True:
            mean_rank, dangling_rank, delta = ranks.selectExpr(
                "avg(rank)",
                "avg(if(out_weight = 0, rank, 0))",
                "max(growth) / min(growth) - 1",
            ).first()
            if mean_rank is None or (delta is not None and delta <= tolerance):
                return materialize(
                    ranks.select(
                        "node",
                        "in_weight",
                        (col("rank") / (mean_rank or 1.0)).alias("rank"),
                    )
                )
            ranks = scratch.replace(
                ranks,
                _propagate_ranks(
                    ranks,
                    transitions,
                    (1 - damping) * mean_rank + damping * dangling_rank,
                ),
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (high, low, with high > low) with the minimum node ID of its ``component``.

    Alternates large-star and small-star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    until every component is a star rooted at its minimum node. Unlike label propagation, this shortens a chain by a
    constant factor in each iteration.
    """
    scratch = ScratchDir(edges.sparkSession)
    edges = scratch.hold(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.replace(edges, _small_star(_large_star(edges)))
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return roots.union(edges.select("high", "low"))


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, base_rank: float
) -> DataFrame:
    """Run ``STEPS_PER_JOB`` iterations, setting each rank to ``base_rank`` plus contributions from incoming edges."""
    base_ranks = ranks.select("node", lit(base_rank).alias("flow"))
    current_ranks = ranks.selectExpr("node", "rank AS flow")
    for _ in range(STEPS_PER_JOB):
        source_ranks = _force_shuffle_join(prepare_for_skew_join(current_ranks, "node"))
        contributions = transitions.join(
            source_ranks, expr("source = node")
        ).selectExpr("target", "flow * share")
        current_ranks = (
            base_ranks.union(contributions).groupBy("node").agg(*sum_columns("flow"))
        )
    return ranks.join(_force_shuffle_join(current_ranks), "node").selectExpr(
        "node", "in_weight", "out_weight", "flow AS rank", "flow / rank AS growth"
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join. A broadcast would send ranks or edges through the driver on every iteration."""
    return df.hint("shuffle_hash")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest")),
        "node",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    return edges.join(
        _get_min_neighbours(edges), expr("low = node"), "left"
    ).selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        edges.join(_get_min_neighbours(edges), expr("high = node"))
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("high AS node", "true AS is_leaf").union(
        edges.selectExpr("low", "false")
    )
    return (
        not endpoints.groupBy("node")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
    )
