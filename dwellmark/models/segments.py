"""Behavioural user segmentation."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    when,
)

from dwellmark.functions.measures import count_events, is_event_type
from dwellmark.models.fitting import assemble_features
from dwellmark.runtime import cached, map_concurrently, materialize
from dwellmark.vocabulary import ENGAGEMENT_EVENT_TYPES, FUNNEL

LONG_TAILED_FEATURES = ("events", "active_days", "mean_dwell")
SHARE_FEATURES = ("click_share", "engagement_share")


def user_behaviour(events: DataFrame) -> DataFrame:
    """Compute each user's event count, active days, click and engagement shares, and mean positive view dwell time."""
    event_count = count("*")
    positive_dwell = when(
        is_event_type(FUNNEL.dwell) & (col("dwell_seconds") > 0), col("dwell_seconds")
    )
    return events.groupBy("user_id").agg(
        event_count.alias("events"),
        count_distinct("event_date").alias("active_days"),
        (count_events("click") / event_count).alias("click_share"),
        (count_events(*ENGAGEMENT_EVENT_TYPES) / event_count).alias("engagement_share"),
        coalesce(avg(positive_dwell), lit(0.0)).alias("mean_dwell"),
    )


def segment_users(
    events: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Add a ``segment`` to ``user_behaviour`` using k-means on standardised features. Segment 1 is the most active.

    k-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    """
    behaviour = materialize(user_behaviour(events))
    if (
        behaviour.select(*LONG_TAILED_FEATURES, *SHARE_FEATURES)
        .distinct()
        .limit(2)
        .count()
        < 2
    ):
        return behaviour.withColumn("segment", lit(1))

    log_features = {f"log_{name}": log1p(name) for name in LONG_TAILED_FEATURES}
    unscaled = assemble_features(
        behaviour.withColumns(log_features), [*log_features, *SHARE_FEATURES]
    )
    scaled = (
        StandardScaler(inputCol="features", outputCol="point", withMean=True)
        .fit(unscaled)
        .transform(unscaled)
    )
    points = scaled.select("point")

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            featuresCol="point", k=num_segments, seed=seed, maxIter=100, tol=5e-3
        ).fit(points)

    with cached(points):
        model = min(
            map_concurrently(events.sparkSession, fit_kmeans, range(num_restarts)),
            key=lambda m: m.summary.trainingCost,
        )

    cluster_activity = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(
        range(len(cluster_activity)), key=cluster_activity.__getitem__, reverse=True
    )
    segment = array_position(lit(clusters_by_activity), col("prediction")).cast("int")
    return model.transform(scaled).select(*behaviour.columns, segment.alias("segment"))
