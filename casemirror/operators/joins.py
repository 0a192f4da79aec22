"""Skew-resistant join helpers.

Nothing here forces a broadcast: Spark broadcasts a side whose size is under the session's threshold. Above it,
`skew_join` and `lookup` explicitly salt hot keys, including null, regardless of the session's settings.

The other helpers rely on adaptive query execution (AQE), which splits a skewed partition only if

* the skew is on the left of a left, semi or anti join, or on either side of an inner join, and
* both sides come directly from a shuffle. A side that was just grouped by the join key does not.

These helpers are written to satisfy both conditions.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from casemirror.functions.columns import named
from casemirror.operators.hot_keys import HotKeys, Key
from casemirror.session import fits_broadcast


def lookup(
    frame: DataFrame,
    dimension_df: DataFrame,
    key: str,
    /,
    *columns: str,
    hot: HotKeys | None = None,
    **renamed: str,
) -> DataFrame:
    """Left join columns from `dimension_df`, matching its `id` to `key` in `frame`. Unmatched rows get nulls.

    Keyword arguments alias columns as `new_name="dimension column"`, which supports role-playing dimensions. Rows
    with a hot key are salted by their own `id` if they have one. See `skew_join` for `hot`.
    """
    salt_by = "id" if "id" in frame.columns and key != "id" else None
    return skew_join(
        frame,
        _alias_dimension(dimension_df, key, *columns, **renamed),
        [key],
        "left",
        by=salt_by,
        hot=hot,
    )


def filter_referenced_rows(
    table: DataFrame, referencing_df: DataFrame, key: str, table_key: str = "id"
) -> DataFrame:
    """Return the rows of `table` referenced by a small `referencing_df`.

    Spark cannot broadcast the left side of a left join, so looking up a few rows would shuffle the whole
    table. This semi join prefilters the table, using a broadcast if the keys are known to be small enough.
    """
    return table.join(
        referencing_df.select(named(key).alias(table_key)).distinct(),
        table_key,
        "left_semi",
    )


def decode(
    frame: DataFrame, code_items: DataFrame, /, **code_columns: str
) -> DataFrame:
    """Add the pick-list description for each `new_name="id column"`. Deleted items are still decoded."""
    for output_column, key in code_columns.items():
        frame = join_on_keys(
            frame,
            _alias_dimension(code_items, key, **{output_column: "description"}),
            [key],
            "left",
            nullable=(),
        )
    return frame


def _alias_dimension(
    dimension_df: DataFrame, key: str, /, *columns: str, **renamed: str
) -> DataFrame:
    aliased_columns = [named(column).alias(alias) for alias, column in renamed.items()]
    return dimension_df.select(
        col("id").alias(key), *map(named, columns), *aliased_columns
    )


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Collection[str] | None = None,
) -> DataFrame:
    """Join on columns with the same name, keeping only the left side's copy of the join keys.

    The `nullable` keys (all keys by default) use null-safe equality. That comparison also gives each side its own
    shuffle, so use this function to join a skewed side to one that is grouped by the join keys.
    """
    nullable = keys if nullable is None else nullable
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = [
        (
            named(key).eqNullSafe(col(alias))
            if key in nullable
            else named(key) == col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_join(
    frame: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    by: Column | str | None = None,
    nullable: Collection[str] = (),
    hot: HotKeys | None = None,
    hot_key: Key | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Join like `join_on_keys`, salting hot keys so that no task receives a large share of `frame`.

    `right` must have few rows per key. Salting is unnecessary if either input is within the broadcast limit. Otherwise
    rows with hot keys are salted by a hash of `by` (by default the partition id, which also separates duplicate
    rows), and the matching rows of `right` are replicated for every salt value.

    Detecting hot keys requires a scan of `frame`. If `frame` is itself a join, pass its source table's hot keys as
    `hot`; if that table lacks some of `keys`, pass the ones it has as `hot_key`. Set `shuffle` to avoid broadcasting
    a right side whose size Spark underestimates. These three options affect only data distribution, never the result.
    """
    hot = hot or HotKeys(frame, keys)
    hot_key = hot_key or keys
    # An outer join between the source table and `frame` may have introduced any number of null keys.
    salt_nulls = frame is not hot.table
    right = right.hint("merge") if shuffle else right
    if (
        (not shuffle and fits_broadcast(right))
        or fits_broadcast(hot.table)
        or not (salt_nulls or hot.loads(hot_key))
    ):
        return join_on_keys(frame, right, keys, how, nullable)
    num_salts = hot.salts(hot_key, salt_nulls)
    salted_df = frame.withColumn(
        "_salt", pmod(xxhash64(spark_partition_id() if by is None else by), num_salts)
    )
    replicated_df = right.withColumn(
        "_salt", explode_outer(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    return join_on_keys(salted_df, replicated_df, [*keys, "_salt"], how, nullable).drop(
        "_salt"
    )


def keep_matching(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe semi join on all columns of `keys`. Duplicate rows are preserved."""
    return join_on_keys(frame, keys.distinct(), keys.columns, "left_semi")


def drop_matching(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe anti join on all columns of `keys`. Duplicate rows are preserved."""
    return join_on_keys(frame, keys.distinct(), keys.columns, "left_anti")


def flag_matches(frame: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean `flag_column` indicating whether each row has a match in `keys`. The row count is unchanged."""
    flagged_df = join_on_keys(
        frame, keys.distinct().withColumn(flag_column, lit(True)), keys.columns, "left"
    )
    return flagged_df.withColumn(flag_column, col(flag_column).isNotNull())


def join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children, returning one row per pair and one null-padded row per childless parent.

    If `children` is too large to broadcast, this runs as an inner join unioned with the childless parents, because
    Spark cannot split the right side of a left join and the children can be heavily skewed towards one parent.
    """
    children = children.filter(named(key).isNotNull())
    if fits_broadcast(children):
        return join_on_keys(parents, children, [key], "left", nullable=())
    unmatched_parents = drop_matching(parents, children.select(named(key)))
    return join_on_keys(parents, children, [key]).unionByName(
        unmatched_parents, allowMissingColumns=True
    )
