"""Compress vectors to a few bytes each with product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
codebook. The codebooks are fitted on all vectors with Lloyd's algorithm (k-means). All arithmetic uses integers, so
the result does not depend on partitioning or summation order.

Vectors are never shuffled. In each iteration a task emits one partial sum per codebook component, and only the
codebooks are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, size
from pyspark.sql.types import StructType

from dwellmark.llm.batches import Batches, binary_column, elements_of
from dwellmark.llm.slicing import SlicedCodebook

# Each centroid index must fit in one byte.
MAX_CODEBOOK_SIZE = 256

_VECTOR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids (``entries``) indexed by subvector, centroid and component, in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale


def fit_codebooks(
    embeddings_df: DataFrame,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_SIZE,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit a codebook for each of ``parts`` equal, contiguous subvectors of ``embeddings_df`` (vec_id, embedding).

    Each component x is quantised to floor(``scale`` * x). Centroids are initialised from the vectors with the smallest
    vec_ids, with null ids last and equal ids ordered by embedding. Each iteration updates a centroid to the floored
    mean of its assigned subvectors. Ties go to the lower index, and a centroid with no assignments is unchanged.

    Vectors that are null or have a null or non-finite component are skipped. All vectors are zero-padded to the
    maximum length, rounded up to a multiple of ``parts``. Rows are not deduplicated, and other columns are ignored.
    Each codebook has ``entries`` centroids, capped at the number of vectors, so empty input gives empty codebooks.
    """
    if not (1 <= entries <= MAX_CODEBOOK_SIZE and parts >= 1):
        raise ValueError(
            f"entries must be from 1 to {MAX_CODEBOOK_SIZE}, and parts at least 1"
        )
    vectors_df = _filter_finite_vectors(embeddings_df.select("vec_id", "embedding"))
    max_dim = vectors_df.agg(F.max(size("embedding"))).first()[0] or 1
    seeds = (
        vectors_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    codebooks = Codebooks(
        _split_into_subvectors(seeds["embedding"], parts, -(-max_dim // parts), scale),
        scale,
    )
    for _ in range(rounds if seeds.num_rows else 0):
        codebooks = _update_centroids(vectors_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(embeddings_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace each embedding with its ``code`` (one byte per subvector) and squared reconstruction ``error``.

    The error is in units of 1 / scale². Rows whose vector is null or has a null or non-finite component are dropped,
    and empty input gives empty output. Other columns are preserved, but existing code or error columns are replaced.

    The job fails with a ``ValueError`` if a vector exceeds the codebooks' dimension or has components so large that
    its error could overflow 64 bits.
    """
    vectors_df = _filter_finite_vectors(embeddings_df.drop("code", "error"))
    schema = (
        StructType([*vectors_df.drop("embedding").schema])
        .add("code", "binary")
        .add("error", "long")
    )

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, _, indexes, distances in _assign_nearest_centroids(
            batches, codebooks
        ):
            codes = binary_column(
                indexes.T.astype(np.uint8).ravel(),
                np.arange(batch.num_rows + 1) * len(indexes),
            )
            encoded = batch.drop_columns("embedding").append_column("code", codes)
            yield encoded.append_column("error", pa.array(distances.sum(axis=0)))

    return vectors_df.mapInArrow(encode_batches, schema)


def _filter_finite_vectors(embeddings_df: DataFrame) -> DataFrame:
    # arrays_overlap returns null for a null vector or component, so those rows are dropped too.
    return embeddings_df.filter(
        "NOT arrays_overlap(embedding, array(double('nan'), double('inf'), double('-inf')))"
    )


def _split_into_subvectors(
    vectors: pa.Array | pa.ChunkedArray, parts: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Scale, zero-pad and split the vectors into an array of shape (parts, rows, sub_dim)."""
    components, offsets = elements_of(vectors)
    components = np.floor(components.astype(np.float64) * scale)
    lengths = np.diff(offsets)
    limit = int((2**60 / (parts * sub_dim)) ** 0.5)
    if lengths.max(initial=0) > parts * sub_dim:
        raise ValueError(
            f"A vector has {lengths.max()} components, but the codebooks cover {parts * sub_dim}"
        )
    if np.any((components > limit) | (components < -limit)):
        raise ValueError(
            f"A scaled component lies beyond ±{limit}; choose a smaller scale"
        )
    padded = np.zeros((len(vectors), parts * sub_dim), np.int64)
    padded[np.arange(parts * sub_dim) < lengths[:, None]] = components
    return np.ascontiguousarray(
        padded.reshape(len(vectors), parts, sub_dim).swapaxes(0, 1)
    )


def _assign_nearest_centroids(
    batches: Batches, codebooks: Codebooks
) -> Iterator[tuple]:
    """Yield each chunk of rows with its subvectors, nearest centroid indexes and squared distances.

    The indexes and distances have shape (parts, rows).
    """
    parts, num_centroids, sub_dim = codebooks.entries.shape
    sliced_codebooks = [
        SlicedCodebook(centroids) for centroids in codebooks.entries if num_centroids
    ]
    for batch in batches:
        if batch.num_rows and not num_centroids:
            raise ValueError("The codebooks were fitted without any vector")
        for start in range(0, batch.num_rows, _VECTOR_BATCH_SIZE):
            chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
            subvectors = _split_into_subvectors(
                chunk["embedding"], parts, sub_dim, codebooks.scale
            )
            yield chunk, subvectors, *np.stack(
                list(map(SlicedCodebook.nearest, sliced_codebooks, subvectors)), axis=1
            )


def _update_centroids(vectors_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one iteration of Lloyd's algorithm."""
    centroids = codebooks.entries

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(centroids)
        counts = np.zeros(centroids.shape[:2], np.int64)
        for _, subvectors, indexes, _ in _assign_nearest_centroids(batches, codebooks):
            assignments = np.arange(len(centroids))[:, None], indexes
            np.add.at(totals, assignments, subvectors)
            np.add.at(counts, assignments, 1)
        counts = np.repeat(counts, centroids.shape[2])
        flat_indexes = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": flat_indexes,
                "total": totals.ravel()[flat_indexes],
                "members": counts[flat_indexes],
            }
        )

    sums = (
        vectors_df.mapInArrow(
            compute_partial_sums, "cell long, total long, members long"
        )
        .groupBy("cell")
        .agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        .toArrow()
    )
    new_centroids = centroids.copy()
    new_centroids.flat[sums["cell"].to_numpy()] = (
        sums["total"].to_numpy() // sums["members"].to_numpy()
    )
    return replace(codebooks, entries=new_centroids)
