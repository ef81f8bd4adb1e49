"""Union, join and upsert helpers for merging incoming rows with existing data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# At most 2**21 64-bit words, which gives a 1% false positive rate at ten million incoming keys.
_BLOOM_FILTER_WORD_BITS = 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def prepare_for_skew_join(agg_df: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregate with an integer ``key`` for a join with data that may be skewed on that key.

    Spark only splits skewed partitions when it shuffles both sides of a join, and it skips the shuffle for an
    aggregate already partitioned by the join key. A no-op expression on the key forces that shuffle, at the cost of
    shuffling one row per key.
    """
    return agg_df.withColumn(key, col(key).bitwiseOR(0))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``left_semi`` or ``left_anti`` join using null-safe key equality."""
    right_keys = right_df.select(
        [col(name).alias(f"_other_{name}") for name in key_cols]
    )
    return left_df.join(
        right_keys, [expr(f"{name} <=> _other_{name}") for name in key_cols], how
    )


def upsert_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df``, inserting rows with new keys and updating matching rows.

    Both DataFrames must have the same columns and at most one row per key; key comparison is null-safe. Updated
    rows retain their existing values for the columns in ``keep``.
    """
    old_df = existing_df.withColumn("_present", lit(True)).alias("old")
    new_df = incoming_df.withColumn("_present", lit(True)).alias("new")

    def build_merge_expr(column: str) -> str:
        preferred, fallback = ("old", "new") if column in keep else ("new", "old")
        return f"if({preferred}._present, {preferred}.{column}, {fallback}.{column}) AS {column}"

    join_condition = [expr(f"old.{column} <=> new.{column}") for column in key_cols]
    return old_df.join(new_df, join_condition, "full").selectExpr(
        *map(build_merge_expr, existing_df.columns)
    )


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``.

    A plain anti join would shuffle all existing keys for every small batch. Prefiltering them with a Bloom filter of
    the incoming keys makes the shuffle scale with the batch size. The anti join keeps the result exact despite
    false positives.
    """
    key_cols = list(key_cols)
    key_hash = xxhash64(*key_cols)
    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_FILTER_WORD_BITS)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({', '.join(key_cols)}) >> {6 * i} & 63))"
            for i in range(3)
        )
    )
    # Safe to broadcast: the number of words in the filter is bounded regardless of batch size.
    bloom_filter = broadcast(
        incoming_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) == bit_mask
    )
    existing_keys = existing_df.select(
        [col(name).cast(incoming_df.schema[name].dataType) for name in key_cols]
    )
    return incoming_df.join(
        existing_keys.join(bloom_filter, might_contain, "left_semi"),
        key_cols,
        "left_anti",
    )
