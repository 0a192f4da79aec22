"""Health checks and load history for replicated tables, based on the manifest and the copy log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lower, when, zeroifnull

from casemirror.functions.columns import is_true, sum_where


def find_out_of_sync_tables(manifest: DataFrame) -> DataFrame:
    """Return manifest rows with mismatched row counts, sorted by table name. A null count is not a mismatch."""
    return manifest.filter(col("from_rows") != col("to_rows")).orderBy("to_table")


def check_copy_health(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Check each manifest table for count mismatches, log discrepancies and a last run interrupted after a delete."""
    row_delta = col("copy_rows")
    copy_time = col("copy_datetime")
    log_summary = log.groupBy(lower("table_name").alias("name")).agg(
        F.sum(row_delta).alias("logged_rows"),
        F.max(when(row_delta < 0, copy_time)).alias("last_deletion"),
        F.max(when(row_delta >= 0, copy_time)).alias("last_load"),
    )
    count_diff = col("from_rows") - col("to_rows")
    logged_rows = zeroifnull("logged_rows")
    is_reloaded = is_true(col("last_load") >= col("last_deletion"))
    return manifest.join(log_summary, lower("to_table") == col("name"), "left").select(
        "to_table",
        count_diff.alias("row_gap"),
        is_true(count_diff != 0).alias("out_of_sync"),
        logged_rows.alias("logged_rows"),
        logged_rows.eqNullSafe(col("to_rows")).alias("log_agrees"),
        (col("last_deletion").isNotNull() & ~is_reloaded).alias("interrupted"),
    )


def build_daily_history(log: DataFrame) -> DataFrame:
    """Return each table's daily loads, deletions and running row count. Window partitions hold one row per day."""
    row_delta = col("copy_rows")
    cumulative_window = Window.partitionBy("table_name").orderBy("copy_date")
    return (
        log.groupBy(
            lower("table_name").alias("table_name"),
            col("copy_datetime").cast("date").alias("copy_date"),
        )
        .agg(
            count_if(row_delta >= 0).alias("loads"),
            count_if(row_delta == 0).alias("empty_loads"),
            sum_where(row_delta > 0, row_delta).alias("rows_loaded"),
            sum_where(row_delta < 0, -row_delta).alias("rows_deleted"),
        )
        .withColumn(
            "balance",
            F.sum(col("rows_loaded") - col("rows_deleted")).over(cumulative_window),
        )
    )
