"""Helpers for unioning DataFrames and replicating rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from casemirror.session import shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(
    df: DataFrame, count_column: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row the number of times given by `count_column`, which must be positive.

    The copies are first split into chunks and repartitioned, so that no single task explodes a very large count.
    """
    chunk_starts = sequence(
        lit(1).cast("bigint"), col(count_column), lit(chunk_size).cast("bigint")
    )
    chunks = df.withColumn("_first", explode(chunk_starts)).repartition(
        shuffle_partitions(df.sparkSession)
    )
    copy_indices = sequence(
        "_first", least(col("_first") + chunk_size - 1, col(count_column))
    )
    return chunks.withColumn("_copy", explode(copy_indices)).drop(
        count_column, "_first", "_copy"
    )
