"""An ordered long-to-wide pivot of each key's lines into a fixed number of slot columns.

Lines fill a row's slots from left to right and then wrap to a new row. A null line occupies no slot unless
it falls on the last slot of a row, but it can start a new row. A line's position therefore depends on all
preceding lines.

Lines are partitioned into sorted ranges of similar size, splitting a key if necessary, and are shuffled once. Only keys
that span a range boundary need extra work: each range carries over the completed row count and the cells of the
incomplete row to the next. Everything is a single lazy plan, so no data is read until the result is evaluated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from casemirror.functions.columns import is_true
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import skew_join
from casemirror.session import fits_broadcast, shuffle_partitions

# Every task receives all range boundaries, so the number of ranges is capped.
RANGES_PER_TASK, MOST_RANGES = 16, 2**18


def pivot_slots(
    lines: DataFrame,
    key: str,
    order: str,
    value: str,
    slots: Sequence[str],
    num_ranges: int | None = None,
) -> DataFrame:
    """Pivot lines into `key`, a 1-based `slot_row` and one column per slot. Lines with a null key are dropped.

    `order` must be unique within a key. By default `num_ranges` is derived from the session's shuffle partition
    count. It never affects the result.
    """
    keyed_df = _select_keyed_lines(lines, key, order, value)
    return (
        _pivot(keyed_df, _RangeBoundaries(keyed_df, num_ranges), slots)
        .drop("_range")
        .withColumnRenamed("key", key)
    )


def join_slots(
    parents: DataFrame,
    lines: DataFrame,
    key: str,
    order: str,
    value: str,
    slots: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join `parents`, which must have an `id`, to their slot rows. A parent without lines gets one row of nulls.

    Only lines with a parent's key are pivoted. If `hot_keys` is given, those keys are read from its table, the source
    of `parents`. Each range of a key is joined separately, so the slot rows of a large key stay distributed.
    """
    keyed_df = _select_keyed_lines(lines, key, order, value)
    boundaries = _RangeBoundaries(keyed_df)
    hot_keys = hot_keys or HotKeys(parents, key)
    parent_keys = hot_keys.table.select(col(key).alias("key")).dropna().distinct()
    pivoted_df = _pivot(keyed_df, boundaries, slots, parent_keys).withColumnRenamed(
        "key", key
    )
    if not boundaries.divide:
        return skew_join(
            parents, pivoted_df.drop("_range"), [key], "left", by="id", hot=hot_keys
        )
    joined_df = skew_join(
        boundaries.per_range(parents, key),
        pivoted_df,
        [key, "_range"],
        "left",
        by="id",
        hot=hot_keys,
        hot_key=key,
    )
    return joined_df.filter(col("slot_row").isNotNull() | ~col("_is_cut")).drop(
        "_range", "_is_cut"
    )


class _RangeBoundaries:
    """Sorted upper bounds of the ranges, sampled by hash so they are deterministic across tasks and retries."""

    def __init__(self, lines: DataFrame, num_ranges: int | None = None):
        if num_ranges is None:
            num_partitions = shuffle_partitions(lines.sparkSession)
            num_ranges = (
                1
                if fits_broadcast(lines)
                else min(RANGES_PER_TASK * num_partitions, MOST_RANGES)
            )
        self.divide = num_ranges > 1
        self._search_steps = (num_ranges + num_ranges // 2).bit_length()
        self._sorted = self._pick(lines, num_ranges) if self.divide else None

    def with_range(self, lines: DataFrame) -> DataFrame:
        """Add each line's range index as `_range`."""
        return self._with_count(
            lines, "_range", lambda boundary: boundary < struct("key", "order")
        )

    def per_range(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row for every `_range` that may contain its key. `_is_cut` flags keys that span ranges."""
        df = self._with_count(df, "_first", lambda boundary: boundary["key"] < col(key))
        df = self._with_count(df, "_last", lambda boundary: boundary["key"] <= col(key))
        df = df.withColumn("_range", explode_outer(sequence("_first", "_last")))
        return df.withColumn("_is_cut", col("_first") < col("_last")).drop(
            "_first", "_last"
        )

    def border_the_key(self) -> Column:
        """Return whether either boundary of a line's `_range` has the same key as the line."""
        on_lower, on_upper = (
            get(self._sorted, col("_range") - offset)["key"] == col("key")
            for offset in (1, 0)
        )
        return is_true(on_lower | on_upper)

    def _with_count(
        self,
        df: DataFrame,
        output_column: str,
        precedes_row: Callable[[Column], Column],
    ) -> DataFrame:
        """Add the number of boundaries that precede each row, using binary search."""
        df = df.withColumn(output_column, lit(0))
        for stride in reversed([2**step for step in range(self._search_steps)]):
            probe = get(self._sorted, col(output_column) + (stride - 1))
            count = col(output_column) + when(precedes_row(probe), stride).otherwise(0)
            # The explode stops the optimizer from inlining each step into the next, doubling the expression each time.
            df = df.withColumn(output_column, explode(array(count)))
        return df

    @staticmethod
    def _pick(lines: DataFrame, num_ranges: int) -> Column:
        sample_interval = lines.agg(floor(F.count("*") / num_ranges) + 1).scalar()
        sampled_df = lines.filter(xxhash64("key", "order") % sample_interval == 0)
        return sampled_df.agg(sort_array(collect_set(struct("key", "order")))).scalar()


def _select_keyed_lines(
    lines: DataFrame, key: str, order: str, value: str
) -> DataFrame:
    return (
        lines.filter(col(key).isNotNull())
        .select(key, order, value)
        .toDF("key", "order", "value")
    )


def _pivot(
    lines: DataFrame,
    boundaries: _RangeBoundaries,
    slots: Sequence[str],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the slot rows for all keys, or only those in `keys_df`, each with the `_range` that completes it."""
    num_slots = len(slots)
    group_keys = ["key", "_range"]
    values = sort_array(collect_list(struct("order", "value")))["value"].alias("values")
    if boundaries.divide:
        groups = (
            boundaries.with_range(lines)
            .groupBy(*group_keys)
            .agg(values, F.max(boundaries.border_the_key()).alias("is_cut"))
        )
        filtered_df = (
            groups
            if keys_df is None
            else groups.join(
                boundaries.per_range(keys_df, "key"), group_keys, "left_semi"
            )
        )
        groups = _apply_carryover(
            filtered_df, _compute_carryover(groups.filter("is_cut"), num_slots)
        )
    else:
        filtered_df = (
            lines if keys_df is None else lines.join(keys_df, "key", "left_semi")
        )
        single_range_columns = {
            "_range": lit(0),
            "rows_before": lit(0),
            "is_last": lit(True),
        }
        groups = (
            filtered_df.groupBy("key").agg(values).withColumns(single_range_columns)
        )

    # A key's last line always gets a cell: a null there changes no slot, but it may start a new row.
    mask = when(col("is_last"), regexp_replace(_value_mask(), r".\z", "x")).otherwise(
        _value_mask()
    )
    marked_values = arrays_zip(
        col("values"), split(_mark_occupied_slots(mask, num_slots), "").alias("mark")
    )
    slot_values = F.filter(marked_values, lambda line: line["mark"] == "x")["values"]
    cells = when(exists("values", isnull), slot_values).otherwise(col("values"))
    num_rows = (
        (size("cells") + when(col("is_last"), num_slots - 1).otherwise(0)) / num_slots
    ).cast("int")
    rows = transform(
        array_repeat(lit(0), num_rows),
        lambda _, i: F.slice("cells", i * num_slots + 1, num_slots),
    )
    return (
        groups.withColumn("cells", cells)
        .select(*group_keys, "rows_before", posexplode(rows).alias("row", "row_cells"))
        .select(
            *group_keys,
            (col("rows_before") + col("row") + 1).cast("int").alias("slot_row"),
            *[get("row_cells", index).alias(slot) for index, slot in enumerate(slots)],
        )
    )


def _compute_carryover(groups: DataFrame, num_slots: int) -> DataFrame:
    """Compute `rows_before`, the carried-over `open` cells and the key's `last_range` for each (key, range) group.

    Each group is summarized by only its last few values and its final cell count for each possible carryover size.
    """

    def append_next_state(acc: Column, summary: Column) -> Column:
        state = element_at(acc, -1)
        num_cells = get(summary["cells"], size(state["open"]))
        rows_before = state["rows_before"] + floor(num_cells / num_slots)
        open_cells = _last(
            concat(state["open"], summary["tail"]), num_cells % num_slots
        )
        return concat(
            acc,
            array(struct(rows_before.alias("rows_before"), open_cells.alias("open"))),
        )

    masks = (
        _mark_occupied_slots(concat(lit("x" * offset), "marks"), num_slots)
        for offset in range(num_slots)
    )
    cell_counts = array(*[length(replace(mask, lit("-"))) for mask in masks])
    summary = struct(
        "_range",
        cell_counts.alias("cells"),
        _last(array_compact("values"), num_slots - 1).alias("tail"),
    )
    state_type = f"array<struct<rows_before: bigint, open: {groups.schema['values'].dataType.simpleString()}>>"
    states = aggregate(
        "reports", array(struct(lit(0), array())).cast(state_type), append_next_state
    )
    return (
        groups.withColumn("marks", _value_mask())
        .groupBy("key")
        .agg(
            sort_array(collect_list(summary)).alias("reports"),
            F.max("_range").alias("last_range"),
        )
        .select(
            "key", "last_range", inline(arrays_zip("reports", states.alias("state")))
        )
        .select("key", "reports._range", "state.*", "last_range")
    )


def _apply_carryover(groups: DataFrame, carryover_df: DataFrame) -> DataFrame:
    """Prepend the carried-over cells to each group's `values`, and add `rows_before` and `is_last`."""
    return groups.join(carryover_df, ["key", "_range"], "left").select(
        "key",
        "_range",
        coalesce(concat("open", "values"), "values").alias("values"),
        zeroifnull("rows_before").alias("rows_before"),
        (~col("is_cut") | (col("_range") == col("last_range"))).alias("is_last"),
    )


def _value_mask() -> Column:
    """Encode `values` as a string mask, with `x` for a non-null value and `-` for a null."""
    return array_join(
        transform("values", lambda value: when(value.isNull(), "-").otherwise("x")), ""
    )


def _mark_occupied_slots(mask: Column, num_slots: int) -> Column:
    """Mark each null that completes a row with `x`. Each regex match consumes one row, so this runs in linear time."""
    return regexp_replace(mask, rf"\G((?:-*+x){{{num_slots - 1}}}).", "$1x")


def _last(values: Column, count: Column | int) -> Column:
    return F.slice(values, greatest(size(values) - count, lit(0)) + 1, count)
