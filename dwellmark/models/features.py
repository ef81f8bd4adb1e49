"""Feature engineering shared by the event-level models."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from dwellmark.runtime import map_concurrently, materialize
from dwellmark.vocabulary import UNKNOWN

NUM_FOLDS = 5
IS_TRAINING = "fold >= 0"
IS_SCORED = "fold < 0"


def build_examples(
    events: DataFrame,
    label_col: str,
    users: DataFrame,
    contents: DataFrame,
    split_date: date,
) -> DataFrame:
    """Build one example per event with ``label_col``, event context, user and content attributes, and content age.

    ``fold`` is -1 on or after ``split_date``. Earlier events are hashed by session into ``NUM_FOLDS`` folds.
    Null strings are filled with ``unknown``.
    """
    fold = when(
        col("event_date") < split_date,
        pmod(xxhash64("user_id", "session_id"), NUM_FOLDS),
    ).otherwise(-1)
    age_days = greatest(datediff("event_date", col("publish_at").cast("date")), lit(0))
    return (
        events.join(contents, "content_id", "left")
        .join(users, "user_id", "left")
        .select(
            "event_id",
            label_col,
            fold.alias("fold"),
            "user_id",
            "age_group",
            "content_id",
            "content_category",
            "content_type",
            log1p(age_days).alias("log_age"),
            "referrer",
            "device_type",
        )
        .fillna(UNKNOWN)
    )


def add_target_encodings(
    examples: DataFrame,
    target_col: str,
    groups: Mapping[str, Sequence[str]],
    smoothing: float,
) -> DataFrame:
    """Replace the columns of each entry in ``groups`` with the out-of-fold training mean of ``target_col``.

    IDs and free text have too high a cardinality for model coefficients, so their encodings stay in DataFrames.
    ``target_col`` should be centred: each mean is shrunk toward 0 as if the group had ``smoothing`` more examples,
    and groups unseen in training get 0. A training row's own fold is excluded to prevent target leakage.
    """
    # Hash each group's columns into a single key to keep rows narrow through the joins.
    hashed = examples.withColumns(
        {f"{name}_group": xxhash64(*key_cols) for name, key_cols in groups.items()}
    )
    hashed = hashed.drop(
        *(column for key_cols in groups.values() for column in key_cols)
    )

    def build_join_key(name: str) -> Column:
        return xxhash64(f"{name}_group", "fold")

    def compute_encodings(name: str) -> DataFrame:
        fold_stats = hashed.groupBy(f"{name}_group", "fold").agg(
            expr(f"sum(if({IS_TRAINING}, {target_col}, 0)) AS total"),
            expr(f"count_if({IS_TRAINING}) AS size"),
        )
        group_window = Window.partitionBy(f"{name}_group")
        oof_sum, oof_count = (
            F.sum(stat).over(group_window) - col(stat) for stat in ("total", "size")
        )
        return materialize(
            fold_stats.select(
                build_join_key(name).alias("cell"),
                (oof_sum / (oof_count + smoothing)).alias(name),
            )
        )

    encoded = hashed
    for name, encodings in zip(
        groups, map_concurrently(examples.sparkSession, compute_encodings, groups)
    ):
        encoded = (
            encoded.withColumn("cell", build_join_key(name))
            .join(encodings, "cell")
            .drop("cell")
        )
    return materialize(encoded)
