"""Next-week click forecasts per content item."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expm1,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from dwellmark.functions.times import DAYS_PER_WEEK
from dwellmark.models.fitting import fit_ridge_regression
from dwellmark.operators.traffic import click_counts
from dwellmark.runtime import materialize

LOOK_BACK_DAYS = (2, 7, 14, 28)


def forecast_clicks(
    events: DataFrame, contents: DataFrame, start_date: date
) -> DataFrame:
    """Forecast clicks in the week beginning ``start_date`` for every content item seen before that date.

    Training examples use a rolling forecast origin at the start of each earlier week, where the actuals are known.
    A regression on log counts predicts the next week's clicks from recent traffic and content age.
    Returns content_id, last_week_clicks, actual_clicks (as far as the log covers them) and predicted_clicks.
    """
    lookback_aggs = {
        f"{measure}_{days}": f"sum(if(day BETWEEN -{days} AND -1, {measure}, 0))"
        for measure in ("clicks", "impressions")
        for days in LOOK_BACK_DAYS
    }
    # After the shuffle by content_id, daily counts are exploded to the few weeks whose lookback includes them.
    # An item's first day is exploded to all later weeks, so that weeks without traffic also become examples.
    event_weeks_back = ceil(
        datediff(lit(start_date), "event_date") / DAYS_PER_WEEK
    ).cast("int")
    is_first_day = col("event_date") == F.min("event_date").over(
        Window.partitionBy("content_id")
    )
    min_weeks_back = when(is_first_day, 0).otherwise(
        greatest(
            event_weeks_back - math.ceil(max(LOOK_BACK_DAYS) / DAYS_PER_WEEK), lit(0)
        )
    )
    weekly_stats = (
        events.filter(
            isnotnull("content_id")
            & (col("event_date") < date_add(lit(start_date), DAYS_PER_WEEK))
        )
        .groupBy("content_id", "event_date")
        .agg(*click_counts())
        .withColumn("last_week", min_weeks_back)
        .withColumn("weeks_back", explode(sequence("last_week", event_weeks_back)))
        .withColumn(
            "origin", date_sub(lit(start_date), col("weeks_back") * DAYS_PER_WEEK)
        )
        .withColumn("day", datediff("event_date", "origin"))
        .groupBy("content_id", "weeks_back", "origin")
        .agg(
            expr("-min(day) AS days_seen"),
            expr("sum(if(day >= 0, clicks, 0)) AS actual_clicks"),
            *(
                expr(f"{agg_expr} AS {name}")
                for name, agg_expr in lookback_aggs.items()
            ),
        )
        .filter("days_seen > 0")
    )
    age_days = greatest(
        coalesce(datediff("origin", col("publish_at").cast("date")), "days_seen"),
        lit(1),
    )
    features = {f"log_{name}": log1p(name) for name in lookback_aggs}
    features["log_age"] = log(age_days)
    # New content has only a partial week of traffic, which also decays at a different rate.
    features["novelty"] = 1 / age_days
    features["novel_traffic"] = log1p(f"impressions_{DAYS_PER_WEEK}") / age_days

    publish_times = contents.select("content_id", "publish_at")
    examples = materialize(
        weekly_stats.join(publish_times, "content_id", "left")
    ).withColumns(features)
    train_df = examples.filter("weeks_back > 0").withColumn(
        "label", log1p("actual_clicks")
    )
    return examples.filter("weeks_back = 0").select(
        "content_id",
        col(f"clicks_{DAYS_PER_WEEK}").alias("last_week_clicks"),
        "actual_clicks",
        greatest(expm1(fit_ridge_regression(train_df, list(features))), lit(0.0)).alias(
            "predicted_clicks"
        ),
    )
