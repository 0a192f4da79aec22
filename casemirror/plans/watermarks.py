"""Per-table replication watermarks derived from the copy log.

Only non-empty loads advance a watermark. Deletions and empty loads do not indicate how fresh a target is.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from casemirror.defaults import LOOKBACK_HOURS
from casemirror.functions.times import (
    elapsed,
    format_stamp,
    hour_boundaries,
    lookback_cutoff,
    wall_clock,
)


def with_last_copy(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Add `last_copy`, the latest load time of each manifest table, or null if it has never been loaded."""
    return (
        manifest.withColumn("_table", lower("to_table"))
        .join(_get_latest_loads(log), "_table", "left")
        .drop("_table")
    )


def get_last_copy_times(
    log: DataFrame, tables: Collection[str]
) -> dict[str, datetime | None]:
    """Return the latest load time of each table, or None if it has never been loaded."""
    load_times = dict(
        _get_latest_loads(log)
        .filter(col("_table").isin([name.lower() for name in tables]))
        .collect()
    )
    return {name: load_times.get(name.lower()) for name in tables}


def get_change_cutoff(
    log: DataFrame, table: str, lookback_hours: int = LOOKBACK_HOURS
) -> datetime | None:
    """Return the cutoff for a table's next incremental refresh, or None if it has never been loaded."""
    table_loads = _loads(log).filter(lower("table_name") == table.lower())
    return table_loads.agg(
        lookback_cutoff(F.max("copy_datetime"), lookback_hours)
    ).first()[0]


def build_watermark_report(
    manifest: DataFrame,
    log: DataFrame,
    now: datetime,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Return the last load time, next incremental refresh cutoff and staleness of each manifest table."""
    last_copy = col("last_copy")
    return with_last_copy(manifest, log).select(
        "to_table",
        last_copy,
        lookback_cutoff(last_copy, lookback_hours).alias("cutoff"),
        elapsed(last_copy, wall_clock(now)).alias("hours_since"),
        hour_boundaries(last_copy, wall_clock(now)).alias("hour_boundaries"),
        format_stamp(last_copy).alias("last_copy_text"),
    )


def _get_latest_loads(log: DataFrame) -> DataFrame:
    return (
        _loads(log)
        .groupBy(lower("table_name").alias("_table"))
        .agg(F.max("copy_datetime").alias("last_copy"))
    )


def _loads(log: DataFrame) -> DataFrame:
    return log.filter(col("copy_rows") > 0)
