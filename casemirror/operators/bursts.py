"""Sessionize each key's events into bursts separated by inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from casemirror.functions.times import period_number


def build_burst_fragments(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate events into one fragment (`burst_start`, `burst_end`, `changes`) per key and time bucket.

    Buckets are `gap` long, so events in the same bucket always belong to the same burst. The number of
    fragments per key is therefore bounded by the time range, regardless of the event count.
    """
    return (
        events.groupBy(key, period_number(col(time_col), gap).alias("stretch"))
        .agg(
            F.min(time_col).alias("burst_start"),
            F.max(time_col).alias("burst_end"),
            count("*").alias("changes"),
        )
        .drop("stretch")
    )


def merge_bursts(fragments: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's fragments or bursts that overlap or are at most `gap` apart."""
    window = Window.partitionBy(key).orderBy("burst_start", "burst_end")
    max_previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("opens", col("burst_start") > max_previous_end + lit(gap))
        .withColumn("burst", count_if("opens").over(window))
        .groupBy(key, "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("changes").alias("changes"),
        )
        .drop("burst")
    )
