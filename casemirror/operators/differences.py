"""Compare source and target DataFrames by key or by full row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from casemirror.functions.columns import named


def count_rows_by_key(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `source_rows` and `target_rows` counts per key. Null is treated as a regular key value.

    Both sides are unioned and counted in one aggregation, so duplicates are combined map-side before the only shuffle.
    """
    key_cols = [named(key) for key in keys]
    combined_df = source.select(*key_cols, lit(True).alias("_in_source")).unionByName(
        target.select(*key_cols, lit(False).alias("_in_source"))
    )
    return combined_df.groupBy(*key_cols).agg(
        count_if("_in_source").alias("source_rows"),
        count_if(~col("_in_source")).alias("target_rows"),
    )


def find_count_mismatches(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose row counts differ between source and target."""
    counts = count_rows_by_key(source, target, keys)
    return counts.filter(col("source_rows") != col("target_rows")).drop(
        "source_rows", "target_rows"
    )


def find_missing_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source keys that are missing from the target."""
    return (
        count_rows_by_key(source, target, keys)
        .filter(col("target_rows") == 0)
        .drop("source_rows", "target_rows")
    )


def symmetric_difference(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows found on only one side, with that side (`only_in`) and their count (`copies`)."""
    counts = count_rows_by_key(source, target, source.columns)
    return counts.filter(least("source_rows", "target_rows") == 0).select(
        when(col("target_rows") == 0, "source").otherwise("target").alias("only_in"),
        *[named(column) for column in source.columns],
        greatest("source_rows", "target_rows").alias("copies"),
    )
