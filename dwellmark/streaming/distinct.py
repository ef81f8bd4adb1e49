"""Map-side deduplication and pre-aggregation to reduce key skew before stateful streaming operators."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_locally(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle. Use before ``dropDuplicates``.

    Unlike in batch queries, streaming ``dropDuplicates`` shuffles every row without partial aggregation, so all
    events from one high-volume client would end up in a single task.
    """
    return aggregate_locally(stream, stream.columns)


def aggregate_locally(
    stream: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute the min, max or sum of the named columns by ``keys`` within each Arrow batch, without a shuffle."""
    projected_df = stream.select(*keys, *aggregates)
    column_names = projected_df.columns

    def aggregate_batches(batches):
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(list(aggregates.items()))
            )
            yield from aggregated.rename_columns(column_names).to_batches()

    return projected_df.mapInArrow(aggregate_batches, projected_df.schema.toNullable())
