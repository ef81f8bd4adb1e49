"""Restatements of daily KPIs caused by late-arriving facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from dwellmark.functions.measures import count_events, ratio, sum_columns
from dwellmark.vocabulary import FEED


def kpi_restatements(events: DataFrame) -> DataFrame:
    """Compute each event date's activity and feed click-through rate as of each of its load dates.

    Expects star-schema facts with event_type. ``added_events`` counts the facts loaded on ``known_on``, ``lag_days``
    after the event date. The other metrics are cumulative; ``completeness`` is the fraction of the day's facts
    loaded so far.
    """
    # Count each user only on their first load date for the day, which makes the distinct user count additive.
    is_first_load = col("known_on") == F.min("known_on").over(
        Window.partitionBy("event_date", "user_id")
    )
    count_cols = ("events", "dau", "views", "clicks")
    increments = (
        events.groupBy(
            "event_date", "user_id", col("created_at").cast("date").alias("known_on")
        )
        .agg(
            count("*").alias("events"),
            count_events(FEED.exposure).alias("views"),
            count_events("click").alias("clicks"),
        )
        .withColumn("dau", is_first_load.cast("long"))
        .groupBy("event_date", "known_on")
        .agg(*sum_columns(*count_cols))
    )
    day_window = Window.partitionBy("event_date")
    return (
        increments.select(
            "event_date",
            "known_on",
            datediff("known_on", "event_date").cast("long").alias("lag_days"),
            col("events").alias("added_events"),
            *(
                F.sum(name).over(day_window.orderBy("known_on")).alias(name)
                for name in count_cols
            ),
        )
        .withColumns(
            {
                "ctr": ratio("clicks", "views"),
                "completeness": ratio("events", F.max("events").over(day_window)),
            }
        )
        .orderBy("event_date", "known_on")
    )
