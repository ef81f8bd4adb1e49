"""Convert between Spark's Arrow batches and NumPy arrays or Python rows, in bounded-size chunks."""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellmark.llm.arrays import run_offsets

Batches = Iterable[pa.RecordBatch]

# Small enough for a chunk of text and the arrays derived from it to fit in the CPU cache.
CHUNK_BYTES = 2**17


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only doc_id and the sanitized text, to avoid name collisions with an operator's internal columns."""
    return documents.select(col("doc_id").cast("long"), sanitize_text())


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Call this on the driver, as it needs the SparkSession."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def column_to_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    is_large = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )[column.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values``, with one row per pair of consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def elements_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a numeric list column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def split_batches(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``CHUNK_BYTES`` of text. A row is never split, regardless of its size."""
    for batch in batches:
        _, offsets = column_to_bytes(batch[column])
        for start, end in pairwise(run_offsets(offsets[:-1] // CHUNK_BYTES)):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric ``key`` so that no key spans two batches. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def batches_to_rows(batches: Batches, batch_size: int = 512) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            yield from zip(
                *map(_to_python_list, batch.slice(start, batch_size).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 512
) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to Arrow batches. The inverse of ``batches_to_rows``."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*chunk), schema.types)
            ],
            schema,
        )


def _to_python_list(column: pa.Array) -> list:
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
