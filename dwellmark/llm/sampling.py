"""Bounded stratified sampling for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    isnotnull,
    lit,
    map_from_arrays,
    xxhash64,
)

from dwellmark.operators.ordering import top_per_group

# Extra rows the prefilter keeps on average, so that sampling variance does not leave a small sample undersized.
_OVERSAMPLE_ROWS = 32


def sample_per_class(
    df: DataFrame, label_col: str, id_col: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct (label_col, id_col) rows per non-null label and add a ``weight`` column.

    Rows are selected by the hash of ``id_col``, so the sample is independent of row order and partitioning. The
    weights of a class sum to its row count. Only two counts per class are collected to the driver, and classes with
    many distinct rows are downsampled before the shuffle. A class made up of a few heavily duplicated rows keeps
    each distinct row once.
    """
    df = df.select(label_col, id_col).filter(isnotnull(label_col))
    class_stats = (
        df.groupBy(label_col).agg(count("*"), approx_count_distinct(id_col)).collect()
    )
    if not class_stats:
        return df.withColumn("weight", lit(1.0))
    labels, *counts = (array(*map(lit, column)) for column in zip(*class_stats))
    n_rows, n_distinct = (
        map_from_arrays(labels, column)[col(label_col)] for column in counts
    )
    sample_key = xxhash64(id_col) / 2.0**64 + 0.5
    target_rows = 1.25 * limit + _OVERSAMPLE_ROWS
    sampled = top_per_group(
        df.filter(sample_key * n_distinct <= target_rows).distinct(),
        [label_col],
        [sample_key],
        limit,
    )
    return sampled.select(
        label_col,
        id_col,
        (n_rows / count("*").over(Window.partitionBy(label_col))).alias("weight"),
    )
