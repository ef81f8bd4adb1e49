"""Top-N content recommendations per user.

The model is a sparse Markov chain. After viewing an item, a user either transitions to one of its neighbours or
picks an item by recent popularity. An item's score is the probability of reaching it in one step from the user's
history. The top-N unseen items under this model are computed exactly.

A very popular item has transitions to most of the catalogue, so expanding all of them for each of its viewers would
be quadratic. Only the top transitions are expanded, and an upper bound covers the rest. Users whose top N cannot be
confirmed by that bound are retried at a greater depth (Fagin, Lotem and Naor, "Optimal aggregation algorithms for
middleware", 2003).

A user has hundreds of candidates, of which about a dozen can reach the top N. The top transitions are therefore
shuffled as arrays, one row per view, and summed in the task that processes the user. Only the candidates that
remain after pruning are exploded into rows.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import groupby, islice
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellmark.functions.measures import is_event_type, sum_columns
from dwellmark.operators.merging import prepare_for_skew_join, union_all
from dwellmark.operators.ordering import add_global_row_number, top_per_group
from dwellmark.runtime import ScratchDir, materialize
from dwellmark.vocabulary import VIEWER_EVENT_TYPES

# Half-life of the exponential decay applied to view weights.
HALF_LIFE_DAYS = 14
# Smoothing prior: an item's transition probabilities are shrunk by half when their total weight equals this.
PRIOR_WEIGHT = 10.0
# Probability of picking an item by popularity.
EXPLORATION = 0.1
# Initial number of transitions expanded per item, and its growth factor per retry. Both affect only performance.
FIRST_DEPTH, WIDENING = 256, 8
# Maximum transitions summed for one user in a single task. Longer histories are distributed across all tasks.
MAX_PACKED = 2**20
_PACKED_PER_TASK = 2**23
# Exceeds the floating-point error of a sum of probabilities.
_TOLERANCE = 1e-12
_CANDIDATE_SCHEMA = "user_id long, seen long, neighbours array<long>, gains array<double>, cut array<long>"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def recommend(
    events: DataFrame, split_date: date, n: int = 10, context_size: int = 5
) -> DataFrame:
    """Recommend ``n`` items to each user with a view before ``split_date``, from items only other users have viewed.

    Two items are neighbours if a user's first views of them are at most ``context_size`` positions apart.
    Returns user_id, place, content_id and score.
    """
    first_views = (
        events.where(
            is_event_type(*VIEWER_EVENT_TYPES)
            & isnotnull("content_id")
            & (col("event_date") < split_date)
        )
        .groupBy("user_id", "content_id")
        .agg(
            F.min("event_ts").alias("viewed_at"),
            F.pow(
                0.5, datediff(lit(split_date), F.max("event_date")) / HALF_LIFE_DAYS
            ).alias("weight"),
        )
    )
    views, _ = add_global_row_number(
        first_views, ["user_id", "viewed_at", "content_id"]
    )
    history_stats = materialize(
        views.groupBy("user_id").agg(
            F.min("position").alias("start"), count("*").alias("seen")
        )
    )
    popularity, num_contents = _compute_popularity(views)
    curve = _PopularityCurve.of(popularity, num_contents)
    # From here on, neighbours are keyed by popularity rank, which is compact and bounds the score's popularity term.
    popularity_ranks = popularity.selectExpr("content_id AS neighbour", "position")

    with ScratchDir(events.sparkSession) as scratch:
        transitions = scratch.hold(
            _compute_transition_probabilities(views, context_size)
            .join(popularity_ranks, "neighbour")
            .selectExpr("content_id", "position AS neighbour", "chance", "rank")
        )
        pending_views = scratch.hold(
            views.join(history_stats, "user_id").selectExpr(
                "user_id", "content_id", "position - start AS index", "seen"
            )
        )
        scored_dfs, depth = [], max(FIRST_DEPTH, n)
        while not scored_dfs or not pending_views.isEmpty():
            fits_in_task = col("seen") <= MAX_PACKED // depth
            if not pending_views.where(~fits_in_task).isEmpty():
                scored_dfs.append(
                    _score_exhaustively(
                        pending_views.where(~fits_in_task), transitions, popularity, n
                    )
                )
            packable_views = pending_views.where(fits_in_task)
            top_transitions = scratch.hold(
                _get_top_transitions(packable_views, transitions, popularity, depth)
            )
            candidates = scratch.hold(
                _generate_candidates(packable_views, top_transitions, curve, depth, n)
            )
            scratch.release(top_transitions)
            scored_dfs.append(
                _complete_candidate_scores(
                    candidates, transitions.where(col("rank") >= depth), popularity
                )
            )
            pending_views = scratch.hold(
                packable_views.join(
                    candidates.where("neighbours IS NULL"), "user_id", "left_semi"
                )
            )
            depth *= WIDENING
        recommendations = top_per_group(
            union_all(scored_dfs), ["user_id"], [desc("score"), "content_id"], n
        )
        return materialize(
            recommendations.select("user_id", "place", "content_id", "score")
        )


@dataclass(frozen=True)
class _PopularityCurve:
    """Popularity sampled at ranks about 1% apart, used to bound the popularity of the items in between."""

    contents: int
    positions: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, popularity: DataFrame, contents: int) -> Self:
        """Build the curve on the driver. Collects fewer than 2,000 rows for a billion items."""
        samples = popularity.where(
            "floor(100 * log1p(position)) < floor(100 * log1p(position + 1))"
        )
        points = sorted(samples.select("position", "popularity").collect())
        return cls(
            contents, *map(np.array, zip(*points, (contents, 0.0), (np.inf, 0.0)))
        )

    def bounds(self, positions: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the score's popularity term at the given popularity ranks."""
        idx = self.positions.searchsorted(positions, side="right")
        return EXPLORATION * self.shares[idx], EXPLORATION * self.shares[idx - 1]


def _get_top_transitions(
    views: DataFrame, transitions: DataFrame, popularity: DataFrame, depth: int
) -> DataFrame:
    """Return each viewed item's popularity rank and top ``depth`` transitions, with the next probability as ``tail``."""
    viewed_contents = views.select("content_id").distinct()
    packed_transitions = (
        transitions.where(col("rank") <= depth)
        .join(viewed_contents, "content_id", "left_semi")
        .groupBy("content_id")
        .agg(
            expr(
                f"sort_array(collect_list(struct(chance, neighbour)) FILTER (WHERE rank < {depth})) AS moves"
            ),
            expr(f"max(chance) FILTER (WHERE rank = {depth}) AS tail"),
        )
    )
    return (
        popularity.join(viewed_contents, "content_id", "left_semi")
        .join(packed_transitions, "content_id", "left")
        .selectExpr(
            "content_id",
            "position",
            "coalesce(moves.neighbour, array()) AS neighbours",
            "coalesce(moves.chance, array()) AS chances",
            "coalesce(tail, 0D) AS tail",
        )
    )


def _generate_candidates(
    views: DataFrame,
    top_transitions: DataFrame,
    curve: _PopularityCurve,
    depth: int,
    n: int,
) -> DataFrame:
    """Apply ``_find_user_candidates`` to each user's history and return one row per user."""
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATE_SCHEMA))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy(False) for column in batch.columns))
        )
        results = (
            _find_user_candidates(history, curve, depth, n)
            for _, history in groupby(rows, itemgetter(0))
        )
        while chunk := list(islice(results, 1024)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    num_partitions = max(
        views.sparkSession.sparkContext.defaultParallelism,
        views.count() * depth // _PACKED_PER_TASK,
    )
    # Force a sort-merge join: Spark decides to broadcast by file size, but these rows are many times larger in memory.
    return (
        views.join(top_transitions.hint("merge"), "content_id")
        .select("user_id", *top_transitions.columns)
        .repartition(num_partitions, "user_id")
        .sortWithinPartitions("user_id", "content_id")
        .mapInArrow(process_partition, _CANDIDATE_SCHEMA)
    )


def _find_user_candidates(
    history: Iterable[tuple], curve: _PopularityCurve, depth: int, n: int
) -> dict:
    """Find the items that can reach one user's top ``n``.

    The result holds the candidates (``neighbours``), their partial scores (``gains``) and the viewed items whose
    transitions were truncated (``cut``). If any were truncated, these fields are omitted unless the candidate set
    is provably complete and small.
    """
    (
        user_ids,
        content_ids,
        viewed_ranks,
        neighbours,
        probabilities,
        tail_probabilities,
    ) = zip(*history)
    num_seen = len(viewed_ranks)
    # Include the top `depth` unseen items by popularity, plus one extra per view in case some are already seen.
    num_popular = min(depth + num_seen, curve.contents)
    candidates, inverse_idx = np.unique(
        np.concatenate([viewed_ranks, np.arange(num_popular), *neighbours]),
        return_inverse=True,
    )
    neighbour_idx = inverse_idx[num_seen + num_popular :]
    gains = np.bincount(
        neighbour_idx,
        (1 - EXPLORATION) * np.concatenate(probabilities) / num_seen,
        len(candidates),
    )

    # A view adds at most its slack to any item outside its top transitions.
    # Non-candidates are no more popular than the popular items included above.
    view_slacks = (1 - EXPLORATION) * np.array(tail_probabilities) / num_seen
    total_slack = view_slacks.sum() + _TOLERANCE
    used_slack = np.bincount(
        neighbour_idx, view_slacks.repeat(list(map(len, neighbours))), len(candidates)
    )
    lower, upper = curve.bounds(candidates)
    lower = lower + gains
    upper = upper + gains + total_slack - used_slack
    lower[inverse_idx[:num_seen]] = upper[inverse_idx[:num_seen]] = -1
    threshold = (
        np.partition(lower, -n)[-n] if len(candidates) - num_seen >= n > 0 else 0
    )
    shortlist_idx = np.flatnonzero(upper >= threshold)

    result = {"user_id": user_ids[0], "seen": num_seen}
    truncated_ids = np.array(content_ids)[view_slacks > 0]
    if not len(truncated_ids) or (
        total_slack + curve.bounds(num_popular)[1] < threshold
        and len(shortlist_idx) <= 2 * depth
    ):
        result |= {
            "neighbours": candidates[shortlist_idx],
            "gains": gains[shortlist_idx].astype(float),
            "cut": truncated_ids,
        }
    return result


def _complete_candidate_scores(
    candidates: DataFrame, remaining_transitions: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Compute exact candidate scores by adding the gains from the transitions that were not expanded."""
    remaining_gains = (
        candidates.withColumn("content_id", explode("cut"))
        .withColumn("neighbour", explode("neighbours"))
        .join(remaining_transitions, ["content_id", "neighbour"])
        .select("user_id", "neighbour", _transition_gain())
    )
    partial_gains = candidates.select(
        "user_id", inline(arrays_zip("neighbours", "gains"))
    )
    return _aggregate_scores(partial_gains.union(remaining_gains), popularity)


def _score_exhaustively(
    views: DataFrame, transitions: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Score every unseen neighbour of each user's views, plus at least the ``n`` most popular unseen items."""
    transition_gains = views.join(transitions, "content_id").select(
        "user_id", "neighbour", _transition_gain()
    )
    popular_candidates = views.selectExpr(
        "user_id",
        f"explode(sequence(if(index = 0, 0, index + {n}), index + {n}))",
        "0D",
    )
    return _aggregate_scores(
        transition_gains.union(popular_candidates), popularity
    ).join(views, ["user_id", "content_id"], "left_anti")


def _aggregate_scores(gains: DataFrame, popularity: DataFrame) -> DataFrame:
    """Aggregate (user, popularity rank, gain) rows into one score per user and item."""
    totals = (
        gains.toDF("user_id", "position", "gain")
        .groupBy("user_id", "position")
        .agg(*sum_columns("gain"))
    )
    score = col("gain") + EXPLORATION * col("popularity")
    return totals.join(popularity, "position").select(
        "user_id", "content_id", score.alias("score")
    )


def _transition_gain() -> Column:
    """Return the contribution of one transition from a viewed item to its neighbour's score."""
    return (1 - EXPLORATION) * col("chance") / col("seen")


def _compute_popularity(views: DataFrame) -> tuple[DataFrame, int]:
    """Return each item's share of time-decayed views and its rank by that share, along with the item count."""
    total_weight = views.agg(F.sum("weight")).scalar()
    shares = (
        views.groupBy("content_id")
        .agg(*sum_columns("weight"))
        .select(
            "content_id",
            coalesce(try_divide("weight", total_weight), lit(0.0)).alias("popularity"),
        )
    )
    ranked, num_contents = add_global_row_number(
        materialize(shares), [desc("popularity"), "content_id"]
    )
    return (
        ranked.withColumn(
            "position", col("position").cast("int" if num_contents < 2**31 else "long")
        ),
        num_contents,
    )


def _compute_transition_probabilities(views: DataFrame, context_size: int) -> DataFrame:
    """Compute each item-to-neighbour transition probability (``chance``) and its 0-based ``rank`` within the item."""
    next_positions_expr = (
        f"explode(sequence(position + 1, position + {context_size})) AS position"
    )
    earlier_views = views.selectExpr(
        "user_id", next_positions_expr, "content_id AS a", "weight AS a_weight"
    )
    later_views = views.selectExpr(
        "user_id", "position", "content_id AS b", "weight AS b_weight"
    )
    transition_weights = materialize(
        earlier_views.join(later_views, ["user_id", "position"])
        .selectExpr(
            "stack(2, a, b, b_weight, b, a, a_weight) AS (content_id, neighbour, weight)"
        )
        .groupBy("content_id", "neighbour")
        .agg(*sum_columns("weight"))
    )
    ranked, _ = add_global_row_number(
        transition_weights, ["content_id", desc("weight"), "neighbour"]
    )
    totals = ranked.groupBy("content_id").agg(
        F.sum("weight").alias("total"), F.min("position").alias("first")
    )
    return ranked.join(
        prepare_for_skew_join(totals, "content_id"), "content_id"
    ).selectExpr(
        "content_id",
        "neighbour",
        f"weight / (total + {PRIOR_WEIGHT}) AS chance",
        "position - first AS rank",
    )
