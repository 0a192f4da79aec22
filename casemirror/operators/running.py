"""Running aggregates over sequences that are too long for one window partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from casemirror.operators.stacking import union_by_name
from casemirror.scratch import materialize

# The columns that `range_partition` adds to record each row's sort position.
POSITION_COLUMNS = ("_part", "_place")


def with_running_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[str], Column],
    value_column: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column`: the sum, min or max of `value_column` over the key's preceding rows, or null if none.

    `order` lists non-null columns from coarse to fine, such as day and time, that together are unique within a key.
    Rows that share all but the last form a block processed by one task, so choose columns that bound the block size.
    Recursing over the block totals gives each block's starting value, which is prepended to it as an extra row.
    """
    *block_columns, sort_column = order
    block_keys = [*keys, *block_columns]
    if block_columns:
        block_totals = df.groupBy(*block_keys).agg(
            agg_func(value_column).alias(value_column)
        )
        carryover_df = with_running_aggregate(
            block_totals, output_column, agg_func, value_column, block_columns, keys
        )
        df = union_by_name(
            [
                df,
                carryover_df.select(
                    *block_keys, col(output_column).alias(value_column)
                ),
            ]
        )
    window = (
        Window.partitionBy(*block_keys)
        .orderBy(sort_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(output_column, agg_func(value_column).over(window)).filter(
        col(sort_column).isNotNull()
    )


def range_partition(
    df: DataFrame, order: Sequence[Column | str], scratch_dir: str | None = None
) -> DataFrame:
    """Sort the rows and add `POSITION_COLUMNS`, an ordering for `with_running_aggregate` with similarly sized blocks.

    Spark's range partitioning chooses the boundaries, which can fall within a hot key. The result is materialized in
    `scratch_dir` so that positions are stable across task retries. Ties are ordered arbitrarily.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_exprs = spark_partition_id(), monotonically_increasing_id()
    return materialize(
        sorted_df.withColumns(dict(zip(POSITION_COLUMNS, position_exprs, strict=True))),
        scratch_dir,
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    scratch_dir: str | None,
    keys: Sequence[str] = (),
    **totals: str
) -> DataFrame:
    """For each `name="column"`, add the column's running total per `keys` in `order`, excluding the current row."""
    sorted_df = range_partition(df, [*keys, *order], scratch_dir)
    for name, column in totals.items():
        sorted_df = with_running_aggregate(
            sorted_df, name, F.sum, column, POSITION_COLUMNS, keys
        ).fillna(0, [name])
    return sorted_df.drop(*POSITION_COLUMNS)
