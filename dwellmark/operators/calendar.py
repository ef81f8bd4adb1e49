"""Helpers for DataFrames with one row per day.

Their size depends on the date range rather than on event volume, so unpartitioned windows are safe.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing event_date between the earliest and latest dates."""
    event_date = col("event_date")
    gap_end = coalesce(
        date_sub(lead(event_date).over(Window.orderBy(event_date)), 1), event_date
    )
    exploded_df = daily_df.withColumn("_until", gap_end).withColumn(
        "_day", explode(sequence(event_date, "_until"))
    )
    is_original_row = col("_day") == event_date
    value_columns = [
        when(is_original_row, col(name)).alias(name)
        for name in daily_df.columns
        if name != "event_date"
    ]
    return exploded_df.select(col("_day").alias("event_date"), *value_columns)


def explode_trailing_windows(df: DataFrame, days: int) -> DataFrame:
    """Replicate each row for every trailing window of ``days`` days that contains its event_date.

    ``as_of`` is the window's end date and ``age`` is the number of days from event_date to ``as_of``.
    """
    exploded_df = df.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    return exploded_df.withColumn("as_of", date_add("event_date", "age"))
