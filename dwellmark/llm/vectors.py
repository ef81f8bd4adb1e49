"""Vector similarity functions and bucketing by locality-sensitive hashing (LSH)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    acos,
    aggregate,
    arrow_udf,
    ceil,
    count,
    greatest,
    least,
    lit,
    zip_with,
)

from dwellmark.llm.arrays import concat_ranges
from dwellmark.llm.batches import Batches, elements_of


def iter_matrices_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indexes and a float64 matrix of its rescaled vectors."""
    values, offsets = elements_of(vectors)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        row_indexes = np.flatnonzero(dims == dim)
        group_values = (
            values
            if len(row_indexes) == len(dims)
            else values[concat_ranges(offsets[row_indexes], dims[row_indexes])]
        )
        matrix = group_values.reshape(len(row_indexes), dim).astype(np.float64)
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        yield row_indexes, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between each row of ``left`` and each row of ``right``."""
    return (left @ right.T) / np.outer(
        np.sqrt(np.vecdot(left, left)), np.sqrt(np.vecdot(right, right))
    )


def l2_normalize(vector_col: str) -> Column:
    """Scale a vector column to unit length in double precision."""

    @arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        values, offsets = elements_of(vectors)
        normalized = np.empty(len(values))
        for row_indexes, matrix in iter_matrices_by_dimension(vectors):
            flat_indexes = offsets[row_indexes, None] + np.arange(matrix.shape[1])
            normalized[flat_indexes] = matrix / np.linalg.norm(
                matrix, axis=1, keepdims=True
            )
        return pa.ListArray.from_arrays(offsets, normalized)

    return normalize(vector_col)


def angle_between(left: Column | str, right: Column | str) -> Column:
    """Return the angle between two unit vectors, in radians."""
    cosine = aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
    return acos(greatest(least(cosine, lit(1.0)), lit(-1.0)))


def assign_lsh_buckets(
    nodes_df: DataFrame, seeds: range, bucket_size: int
) -> DataFrame:
    """Assign each row of ``nodes_df`` (node, vector) to one random-hyperplane LSH bucket (``pool``) per seed.

    Uses enough hyperplanes for uniformly distributed vectors to form buckets of at most ``bucket_size``.
    """
    num_hyperplanes = _get_num_hyperplanes(nodes_df.count(), bucket_size)

    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indexes, matrix in iter_matrices_by_dimension(batch["vector"]):
                for seed in seeds:
                    rng = np.random.default_rng([seed, matrix.shape[1]])
                    sign_bits = (
                        matrix @ rng.standard_normal((matrix.shape[1], num_hyperplanes))
                        > 0
                    )
                    bucket_ids = (
                        sign_bits @ (1 << np.arange(num_hyperplanes))
                    ) ^ rng.integers(2**63)
                    yield pa.record_batch(
                        {"pool": bucket_ids, "node": batch["node"].take(row_indexes)}
                    )

    return nodes_df.select("node", "vector").mapInArrow(
        hash_batches, "pool long, node long"
    )


def find_oversized_buckets(buckets_df: DataFrame, tile_size: int) -> DataFrame:
    """Return the buckets with more than twice ``tile_size`` members, and the number of tiles to split each into."""
    return (
        buckets_df.groupBy("pool")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter("tiles > 2")
    )


def _get_num_hyperplanes(num_nodes: int, bucket_size: int) -> int:
    return max(math.ceil(math.log2(max(num_nodes, 1) / bucket_size)), 0)
