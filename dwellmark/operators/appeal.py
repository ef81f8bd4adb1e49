"""Click-through rate per content item, adjusted for traffic source mix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from dwellmark.functions.measures import is_event_type, sum_columns
from dwellmark.operators.traffic import click_counts
from dwellmark.runtime import ScratchDir, materialize


def referrer_adjusted_ctr(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate the CTR that each content item would have under the service's overall referrer mix.

    Clicks are modelled as impressions * content effect * referrer effect, and the two effects are fitted alternately
    (iterative proportional fitting). Clicks from a referrer with no impressions of the item are ignored.
    Referrers can be arbitrary URLs, so their effects also stay in a DataFrame.
    """
    counts = materialize(
        events.filter(is_event_type("impression", "click") & isnotnull("content_id"))
        .groupBy("content_id", "referrer")
        .agg(*click_counts())
        .filter("impressions > 0")
    )
    weighted_counts = counts.withColumn("effect", lit(1.0))
    scratch = ScratchDir(events.sparkSession)
    checkpoints = []
    for _ in range(iterations):
        content_effects = _fit_effects(weighted_counts, "content_id")
        referrer_effects = scratch.hold(
            _fit_effects(
                _join_effects(counts, content_effects, "content_id"), "referrer"
            )
        )
        weighted_counts = _join_effects(counts, referrer_effects, "referrer")
        # Keep the last two sets of referrer effects, because the result still depends on them.
        scratch.release(*checkpoints[:-1])
        checkpoints = [*checkpoints[-1:], referrer_effects]

    mean_referrer_effect = referrer_effects.selectExpr(
        "sum(impressions * effect) / sum(impressions)"
    ).scalar()
    return content_effects.select(
        "content_id",
        "impressions",
        "clicks",
        (col("effect") * mean_referrer_effect).alias("adjusted_ctr"),
    )


def _fit_effects(weighted_counts: DataFrame, key: str) -> DataFrame:
    """Fit the ``effect`` of each ``key`` value to its observed clicks, holding the other dimension's effects fixed."""
    effect = expr(
        "coalesce(try_divide(sum(clicks), sum(impressions * effect)), 0) AS effect"
    )
    return weighted_counts.groupBy(key).agg(
        *sum_columns("impressions", "clicks"), effect
    )


def _join_effects(counts: DataFrame, effects: DataFrame, key: str) -> DataFrame:
    return counts.join(
        effects.selectExpr(f"{key} AS fitted", "effect"), expr(f"{key} <=> fitted")
    ).drop("fitted")
