"""A trie of conversation prefixes, for finding shared prefixes and measuring how much text deduplicating them saves.

A prefix is identified by the XOR of the 128-bit hashes of its turns, each hashed with its depth. Building the trie
therefore takes one running XOR and one aggregation, and ``centroids`` computes the subtree totals. Text is shuffled
once, to sort the turns. Neither a whole conversation nor all members of a node are ever collected in one task.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    expr,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    spark_partition_id,
    unhex,
    xxhash64,
)

from dwellmark.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batches,
    batches_to_rows,
    sanitize_text,
)
from dwellmark.llm.centroids import MAX_TASK_NODES, compute_subtree_totals
from dwellmark.runtime import ScratchDir, materialize, short_lived_shuffles

# Maximum number of a conversation's turns in one window partition.
_CHUNK_TURNS = 2**14
_HASH_HALVES = ("high", "low")
_ROOT_HASH = bytes(16)
# Length of the text prefix used to spread tied turn numbers across range partitions. Sorting uses the full text.
_RANGE_CHARS = 32


class PrefixTrie:
    """A trie over ``turns`` (conv_id, turn, role, text). Each node is a distinct prefix of (role, text) pairs.

    Turns are ordered as in ``number_turns``, and texts are never truncated. The root has depth 0 and no text.
    A node's members are the conversations that start with its prefix; ``conversations`` (conv_id) may list additional
    ones that have no turns. With no conversations the trie has no nodes, not even a root. Other columns are ignored.

    Attributes:
        nodes: one row per ``node``, with parent, depth, conv_id (the smallest member), parent_conv_id, n_convs (member
            count), n_ends (members that end here), n_children and n_chars (code points in its last text), plus the
            subtree totals n_leaves and saved_chars (code points saved by storing each turn once for all its members).
        steps: conv_id, depth, node and is_last, for every prefix of every conversation.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        max_task_nodes: int = MAX_TASK_NODES,
    ):
        spark = turns.sparkSession
        with ScratchDir(spark) as scratch, short_lived_shuffles(spark):
            prefixes = materialize(_steps(turns, conversations, scratch))
            self.steps = prefixes.selectExpr(
                "conv_id", "depth", "node", "remaining = 0 AS is_last"
            )
            self.nodes = materialize(_nodes(prefixes, scratch, max_task_nodes))

    def ending_digests(self) -> DataFrame:
        """Return each node where conversations end, with ``ends_sha256`` of their sorted, comma-separated conv_ids.

        SHA-256 has no partial aggregation, so each node's ids are sorted, spilling to disk if needed, and streamed
        through the hash.
        """
        schema_ddl = "node binary, ends_sha256 string"
        schema = arrow_schema(schema_ddl)

        def compute_digests(batches: Batches) -> Iterator[tuple]:
            for node, members in groupby(batches_to_rows(batches), itemgetter(0)):
                hasher = sha256(b"%d" % next(members)[1])
                for _, conv_id in members:
                    hasher.update(b",%d" % conv_id)
                yield node, hasher.hexdigest()

        return (
            self.steps.filter("is_last")
            .select("node", "conv_id")
            .repartition("node")
            .sortWithinPartitions("node", "conv_id")
            .mapInArrow(
                lambda batches: rows_to_batches(compute_digests(batches), schema),
                schema_ddl,
            )
        )


def number_turns(
    turns: DataFrame, scratch: ScratchDir, *kept: Column | str
) -> DataFrame:
    """Return each turn's conv_id, 1-based ``depth``, conversation length n_turns and the ``kept`` columns.

    ``kept`` selects or derives columns from role and text, in which nulls become empty strings. Turns are ordered by
    turn (nulls first), role and text; a duplicate row counts as another turn. Rows with a null conv_id are dropped.

    Turns are range-partitioned evenly, so one long conversation is numbered across many tasks.
    """
    sanitized = turns.select(
        col("conv_id").cast("long"),
        "turn",
        sanitize_text("role"),
        sanitize_text("text"),
    )
    sort_keys = ("conv_id", "turn", "role")
    sorted_turns = scratch.hold(
        sanitized.filter("conv_id IS NOT NULL")
        .repartitionByRange(*sort_keys, left("text", lit(_RANGE_CHARS)))
        .sortWithinPartitions(*sort_keys, "text")
        .select(
            "conv_id",
            *kept,
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("row"),
        ),
        compression="zstd",
    )
    conv_window = Window.partitionBy("conv_id")
    partition_offsets = scratch.hold(
        sorted_turns.groupBy("conv_id", "range")
        .agg(count("*").alias("size"), F.max("row").alias("last_row"))
        .select(
            "conv_id",
            "range",
            (F.sum("size").over(conv_window.orderBy("range")) - col("last_row")).alias(
                "shift"
            ),
            F.sum("size").over(conv_window).alias("n_turns"),
        )
    )
    numbered = sorted_turns.join(partition_offsets, ["conv_id", "range"]).withColumn(
        "depth", expr("row + shift")
    )
    return numbered.drop("range", "row", "shift")


def _steps(
    turns: DataFrame, conversations: DataFrame | None, scratch: ScratchDir
) -> DataFrame:
    """Return one row per conversation prefix: conv_id, depth, node, parent, n_chars and the ``remaining`` turns."""
    turn_hashes = [
        xxhash64(lit(half), "role", "text").alias(half) for half in _HASH_HALVES
    ]
    numbered = number_turns(
        turns, scratch, length("text").cast("long").alias("n_chars"), *turn_hashes
    )
    hashed = numbered.withColumns(
        {half: xxhash64(half, "depth") for half in _HASH_HALVES}
    )
    prefixes = _with_running_xor(hashed, scratch).select(
        "conv_id",
        "depth",
        _longs_to_binary(*(col(f"{half}_so_far") for half in _HASH_HALVES)).alias(
            "node"
        ),
        _longs_to_binary(
            *(expr(f"{half}_so_far ^ {half}") for half in _HASH_HALVES)
        ).alias("parent"),
        "n_chars",
        expr("n_turns - depth AS remaining"),
    )
    turn_counts = numbered.filter("depth = 1").select("conv_id", "n_turns")
    if conversations is not None:
        default_counts = conversations.selectExpr("bigint(conv_id)", "0L").dropna()
        turn_counts = (
            turn_counts.union(default_counts)
            .groupBy("conv_id")
            .agg(F.max("n_turns").alias("n_turns"))
        )
    return prefixes.union(
        turn_counts.select(
            "conv_id", lit(0), lit(_ROOT_HASH), lit(None), lit(0), "n_turns"
        )
    )


def _with_running_xor(hashed: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add the running XOR of each hash half, using a window within a chunk and a join to carry in earlier chunks."""
    chunked = hashed.withColumn("chunk", expr(f"(depth - 1) DIV {_CHUNK_TURNS}"))
    carry_window = Window.partitionBy("conv_id").orderBy("chunk")
    carries = scratch.hold(
        chunked.filter(col("n_turns") > _CHUNK_TURNS)
        .groupBy("conv_id", expr("chunk + 1 AS chunk"))
        .agg(*(bit_xor(half).alias(half) for half in _HASH_HALVES))
        .select(
            "conv_id",
            "chunk",
            *(
                bit_xor(half).over(carry_window).alias(f"{half}_carry")
                for half in _HASH_HALVES
            ),
        )
    )
    chunk_window = (
        Window.partitionBy("conv_id", "chunk")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_xors = {
        f"{half}_so_far": bit_xor(half)
        .over(chunk_window)
        .bitwiseXOR(coalesce(f"{half}_carry", lit(0)))
        for half in _HASH_HALVES
    }
    return chunked.join(carries, ["conv_id", "chunk"], "left").withColumns(running_xors)


def _longs_to_binary(*columns: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(column), 16, "0") for column in columns)))


def _nodes(prefixes: DataFrame, scratch: ScratchDir, max_task_nodes: int) -> DataFrame:
    nodes = scratch.hold(
        prefixes.groupBy("node", "parent", "depth", "n_chars").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            expr("count_if(remaining = 0) AS n_ends"),
            expr("sum(remaining + 1) AS weight"),
            lit(_ROOT_HASH).alias("root"),
        )
    )
    node_metrics = {
        "n_leaves": expr("bigint(n_ends = n_convs)"),
        "saved_chars": expr("(n_convs - 1) * n_chars"),
    }
    forest = nodes.withColumns({**node_metrics, "path": col("conv_id")})
    paths = prefixes.selectExpr("conv_id AS path", "node", "parent")
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    return (
        nodes.drop("weight", "root")
        .join(
            nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
            "parent",
            "left",
        )
        .join(child_counts, "node", "left")
        .fillna(0, "n_children")
        .join(
            compute_subtree_totals(
                forest, paths, list(node_metrics), scratch, max_task_nodes
            ),
            "node",
        )
    )
