"""Item-to-item relationships based on co-views within sessions.

Generating all content pairs in a session is quadratic in its length, so it is only done for sessions of bounded
length. Longer sessions, such as those from crawlers and kiosks, are still counted exactly: they generate candidate
pairs that could reach an item's top n, and their contribution to each candidate is then looked up. A few very long
sessions take linear time. When many overlap in different combinations, a small set of likely pairs first gives a
similarity threshold for each item, and candidates whose upper bound falls below it are pruned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    xxhash64,
)

from dwellmark.functions.measures import is_event_type, sum_columns
from dwellmark.operators.graphs import connected_components, page_rank
from dwellmark.operators.ordering import add_global_row_number, top_per_group
from dwellmark.operators.sessions import (
    SESSION_KEY,
    click_transitions,
    filter_known_sessions,
)
from dwellmark.runtime import materialize
from dwellmark.vocabulary import VIEWER_EVENT_TYPES

MIN_SHARED_SESSIONS = 2
# Sessions with more distinct items than this skip all-pairs generation. Affects performance only, not results.
LONG_SESSION_THRESHOLD = 100
# Target number of candidate pairs from one long session per block. Each block is evaluated in a single task.
NOMINATIONS_PER_BLOCK = 1_000_000

_BLOCKS_PER_TASK = 50
_PAIR_COLUMNS = ["low", "high"]
# Bits in a long, excluding the sign bit.
_WORD_BITS = 63


def related_contents(
    events: DataFrame, n: int = 5, long_session: int = LONG_SESSION_THRESHOLD
) -> DataFrame:
    """Return each content item's ``n`` nearest neighbors by Jaccard similarity of the sessions that view them.

    A pair must share at least two sessions. Ties are broken by more shared sessions, then by the lower related_id.
    """
    views = materialize(
        filter_known_sessions(events)
        .filter(is_event_type(*VIEWER_EVENT_TYPES) & isnotnull("content_id"))
        .select(*SESSION_KEY, "content_id")
        .distinct()
    )
    session_counts = materialize(
        views.groupBy("content_id").agg(count("*").alias("sessions"))
    )
    session_lengths = views.groupBy(SESSION_KEY).agg(count("*").alias("length"))
    long_sessions = materialize(session_lengths.filter(col("length") > long_session))

    if long_sessions.isEmpty():
        pairs = _count_cooccurrences(views)
    else:
        short_session_pairs = materialize(
            _count_cooccurrences(
                materialize(views.join(long_sessions, SESSION_KEY, "left_anti"))
            )
        )
        pairs = _add_long_session_counts(
            short_session_pairs, views, long_sessions, session_counts, n
        )
    return _get_top_related(pairs, session_counts, n)


def content_clusters(related: DataFrame) -> DataFrame:
    """Cluster content items into connected components of mutual nearest neighbors from ``related_contents``.

    The cluster_id is the lowest content_id in the cluster. Items without a mutual neighbor are excluded.
    """
    edge_columns = ("content_id", "related_id")
    mutual_edges = (
        related.groupBy(
            greatest(*edge_columns).alias("high"), least(*edge_columns).alias("low")
        )
        .count()
        .filter("count = 2")
    )
    cluster_members = connected_components(mutual_edges).toDF(
        "content_id", "cluster_id"
    )
    cluster_sizes = materialize(
        cluster_members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    return cluster_members.join(cluster_sizes, "cluster_id").select(
        "content_id", "cluster_id", "cluster_size"
    )


def flow_rank(events: DataFrame) -> DataFrame:
    """Compute PageRank over clicked content items, using consecutive clicks within a session as edges."""
    nodes = events.filter(is_event_type("click") & isnotnull("content_id")).selectExpr(
        "content_id AS node"
    )
    return page_rank(nodes, click_transitions(events)).toDF(
        "content_id", "in_weight", "flow_rank"
    )


def _get_top_related(pairs: DataFrame, session_counts: DataFrame, n: int) -> DataFrame:
    """Return each content item's ``n`` most similar items, given pairs with their shared_sessions counts."""
    scored_pairs = (
        pairs.filter(col("shared_sessions") >= MIN_SHARED_SESSIONS)
        .join(session_counts.toDF("low", "low_sessions"), "low")
        .join(session_counts.toDF("high", "high_sessions"), "high")
        .selectExpr(
            "stack(2, low, high, high, low) AS (content_id, related_id)",
            "shared_sessions",
            "shared_sessions / (low_sessions + high_sessions - shared_sessions) AS similarity",
        )
    )
    sort_order = [desc("similarity"), desc("shared_sessions"), "related_id"]
    return top_per_group(scored_pairs, ["content_id"], sort_order, n).select(
        "content_id", "place", "related_id", "shared_sessions", "similarity"
    )


def _count_cooccurrences(short_session_views: DataFrame) -> DataFrame:
    """Count the sessions shared by each pair of content items. Expects sessions of bounded length."""
    return (
        short_session_views.groupBy(SESSION_KEY)
        .agg(sort_array(collect_list("content_id")).alias("contents"))
        .selectExpr("contents", "posexplode(contents) AS (index, high)")
        .selectExpr("explode(slice(contents, 1, index)) AS low", "high")
        .groupBy(_PAIR_COLUMNS)
        .agg(count("*").alias("shared_sessions"))
    )


def _add_long_session_counts(
    short_session_pairs: DataFrame,
    views: DataFrame,
    long_sessions: DataFrame,
    session_counts: DataFrame,
    n: int,
) -> DataFrame:
    """Return total shared session counts for short-session pairs and for candidate pairs from long sessions.

    Long sessions are numbered by descending length. Each content item's set of long sessions is stored as a sparse
    bitmap with one row per non-zero word.
    """
    numbered_sessions, _ = add_global_row_number(
        long_sessions, [desc("length"), *SESSION_KEY]
    )
    long_session_views = materialize(
        views.join(numbered_sessions, SESSION_KEY).selectExpr(
            "content_id",
            "length",
            "position AS session",
            f"position DIV {_WORD_BITS} AS word",
            f"shiftleft(1L, int(position % {_WORD_BITS})) AS bit",
        )
    )
    bitmaps = materialize(
        long_session_views.groupBy("content_id", "word").agg(
            bit_or("bit").alias("bits")
        )
    )
    session_items = materialize(
        _add_signatures(long_session_views, bitmaps).join(session_counts, "content_id")
    )
    # Items in a session with the same signature share the same longer sessions with any other item. Among them,
    # those with the fewest total sessions have the highest similarity, so only the first n + 1 can be neighbors.
    # The extra one allows for the query item itself.
    partners = materialize(
        top_per_group(
            session_items, ["session", "signature"], ["sessions", "content_id"], n + 1
        )
    )

    seed_pairs = short_session_pairs.union(
        _count_shared_long_sessions(_generate_candidate_pairs(partners, n), bitmaps)
    )
    nth_neighbors = _get_top_related(
        seed_pairs.groupBy(_PAIR_COLUMNS).agg(*sum_columns("shared_sessions")),
        session_counts,
        n,
    ).filter(col("place") == n)
    query_items = materialize(
        session_items.join(
            nth_neighbors.selectExpr("content_id", "similarity AS bar"),
            "content_id",
            "left",
        )
        .fillna(0.0, ["bar"])
        .filter("rank / sessions >= bar")
    )
    candidates = (
        short_session_pairs.select(_PAIR_COLUMNS)
        .union(_nominate(query_items, partners))
        .distinct()
    )
    return (
        short_session_pairs.union(_count_shared_long_sessions(candidates, bitmaps))
        .groupBy(_PAIR_COLUMNS)
        .agg(*sum_columns("shared_sessions"))
    )


def _add_signatures(long_session_views: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add a ``signature`` to each view that identifies the set of longer sessions viewing the same content item.

    A candidate pair is generated in its shortest shared session and must share at least one other. Views with no
    longer session are therefore dropped, which eliminates a single very long session entirely. ``rank`` counts the
    item's long sessions up to and including this one, ``long_sessions`` is their total, and ``fold`` is their
    bitmap XOR-folded into one word.
    """
    preceding_words_window = (
        Window.partitionBy("content_id")
        .orderBy("word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Use two 64-bit hashes to make collisions between different sets negligible.
    digest = array(
        *(
            bit_xor(xxhash64(lit(seed), "word", "bits")).over(preceding_words_window)
            for seed in (0, 1)
        )
    )
    content_window = Window.partitionBy("content_id")
    summary_columns = {
        "digest": digest,
        "earlier": coalesce(
            F.sum(bit_count("bits")).over(preceding_words_window), lit(0)
        ),
        "long_sessions": F.sum(bit_count("bits")).over(content_window),
        "fold": bit_xor("bits").over(content_window),
    }
    return (
        long_session_views.join(
            bitmaps.withColumns(summary_columns), ["content_id", "word"]
        )
        .withColumn("earlier_bits", expr("bits & (bit - 1)"))
        .withColumn("rank", expr("earlier + bit_count(earlier_bits) + 1"))
        .filter(col("rank") >= MIN_SHARED_SESSIONS)
        .withColumn("signature", expr("array_append(digest, earlier_bits)"))
        .select("session", "content_id", "signature", "rank", "long_sessions", "fold")
    )


def _generate_candidate_pairs(partners: DataFrame, n: int) -> DataFrame:
    """Pair each item with the next ``n``, sorted by session and by folded bitmap rotated to that session's bit."""
    rotation = f"int({_WORD_BITS} - session % {_WORD_BITS})"
    rotated_df = partners.selectExpr(
        "session",
        "content_id",
        f"shiftleft(fold, {rotation}) | shiftrightunsigned(fold, 64 - {rotation}) AS turned",
    )
    numbered_df, _ = add_global_row_number(
        rotated_df, ["session", "turned", "content_id"]
    )
    next_positions = numbered_df.selectExpr(
        "content_id AS partner",
        f"explode(sequence(position + 1, position + {n})) AS next",
    )
    return _normalize_pairs(
        numbered_df.join(next_positions, expr("position = next"))
    ).distinct()


def _nominate(seekers: DataFrame, partners: DataFrame) -> DataFrame:
    """Return a superset of the pairs that reach a query item's top n through long sessions alone.

    ``seekers`` holds the query items and ``partners`` their candidate neighbors.
    """
    # Salt the join: hash each session's query items into blocks and replicate its candidate neighbors to every block.
    item_counts = [
        df.groupBy("session").agg(count("*").alias(name))
        for name, df in (("a", seekers), ("b", partners))
    ]
    block_counts = materialize(
        item_counts[0]
        .join(item_counts[1], "session")
        .selectExpr("session", f"ceil(a * b / {NOMINATIONS_PER_BLOCK}) AS blocks")
    )
    salted_df = seekers.join(block_counts, "session").withColumn(
        "block", expr("pmod(xxhash64(content_id), blocks)")
    )
    replicated_df = partners.join(block_counts, "session").selectExpr(
        "session",
        "explode(sequence(0, blocks - 1)) AS block",
        "content_id AS partner",
        *(
            f"{name} AS other_{name}"
            for name in ("sessions", "long_sessions", "rank", "fold")
        ),
    )
    # Each differing bit in the folded bitmaps implies at least one session that contains only one of the two items.
    max_shared = "least(rank, other_rank, (long_sessions + other_long_sessions - bit_count(fold ^ other_fold)) DIV 2)"
    # The join is CPU-heavy despite its small input, so prevent size-based partition coalescing and broadcasting.
    extra_blocks = block_counts.selectExpr("coalesce(sum(blocks - 1), 0)").first()[0]
    num_partitions = (
        seekers.sparkSession.sparkContext.defaultParallelism
        + extra_blocks // _BLOCKS_PER_TASK
    )
    return _normalize_pairs(
        salted_df.repartition(num_partitions, "session", "block")
        .join(replicated_df.hint("merge"), ["session", "block"])
        .filter(
            f"{max_shared} >= {MIN_SHARED_SESSIONS} AND {max_shared} / (sessions + other_sessions - {max_shared}) >= bar"
        )
    )


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    non_self_pairs = pairs.filter("content_id != partner")
    return non_self_pairs.selectExpr(
        "least(content_id, partner) AS low", "greatest(content_id, partner) AS high"
    )


def _count_shared_long_sessions(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Count each pair's shared long sessions per bitmap word, driving the join from the sparser bitmap."""
    word_counts = materialize(bitmaps.groupBy("content_id").count())
    return (
        pairs.join(word_counts.toDF("low", "low_words"), "low")
        .join(word_counts.toDF("high", "high_words"), "high")
        .selectExpr(
            *_PAIR_COLUMNS,
            "if(low_words <= high_words, low, high) AS rare",
            "if(low_words <= high_words, high, low) AS common",
        )
        .join(bitmaps.toDF("rare", "word", "rare_bits"), "rare")
        .join(bitmaps.toDF("common", "word", "common_bits"), ["common", "word"])
        .selectExpr(
            *_PAIR_COLUMNS, "bit_count(rare_bits & common_bits) AS shared_sessions"
        )
    )
