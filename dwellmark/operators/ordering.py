"""Ranking and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from dwellmark.runtime import materialize

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups do not cause skew.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate to the first row of each group. ``dropDuplicates`` would keep an arbitrary row."""
    return top_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def add_global_row_number(df: DataFrame, order_by: SortOrder) -> tuple[DataFrame, int]:
    """Return ``df`` with a 0-based global ``position``, and its row count. ``order_by`` must have no ties.

    The rows are range-partitioned evenly, sorted and materialized so that partition boundaries stay stable. Only
    per-partition statistics are collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets, total_rows = [], 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets += [0] * (partition_id - len(offsets)) + [total_rows - first_row_id]
        total_rows += row_count
    # Parsing the array from JSON keeps it a single literal in the plan, regardless of the number of partitions.
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return (
        sorted_df.withColumn("position", col("_row") + offset).drop("_range", "_row"),
        total_rows,
    )


def with_ntile(
    df: DataFrame, order_by: SortOrder, num_buckets: int, output_col: str
) -> DataFrame:
    """Add a global SQL ``ntile`` column. Bucket sizes differ by at most one, with the larger buckets first."""
    numbered_df, total_rows = add_global_row_number(df, order_by)
    bucket_size, remainder = divmod(total_rows, num_buckets)
    ntile_sql = f"""
        CASE WHEN position < {remainder * (bucket_size + 1)} THEN position DIV {bucket_size + 1}
             ELSE (position - {remainder}) DIV {max(bucket_size, 1)} END + 1
    """
    return numbered_df.withColumn(output_col, expr(ntile_sql)).drop("position")
