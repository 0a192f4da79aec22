"""Compare a target table with its source. Source text is sanitised first, as in a load; the target is used as is."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    map_from_arrays,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from casemirror.functions.columns import named, row_hash, sketch_shard, sum_where
from casemirror.functions.text import sanitize_text
from casemirror.functions.times import wall_clock
from casemirror.operators.differences import count_rows_by_key, symmetric_difference
from casemirror.operators.joins import skew_join
from casemirror.operators.key_sets import key_set
from casemirror.operators.stacking import repeat_rows, union_by_name
from casemirror.scratch import materialize, scratch_folder
from casemirror.sources.tables import literal_rows

# Possible results of comparing a target value with its source value.
SAME, CHANGED, NULL_IN_COPY, NULL_IN_SOURCE = range(4)

# Sketches with 2**15 entries estimate agreement with a standard error of at most 0.003.
SKETCH_BITS = 15


def compare_key_counts(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the numeric keys whose row counts differ, once with null distinct from 0 and once with null as 0."""
    null_as_zero = col("null_rule") == "null_as_zero"
    difference = when(col("target_rows") == 0, "missing").when(
        col("source_rows") == 0, "surplus"
    )
    return (
        count_rows_by_key(source, target, keys)
        .withColumn("null_rule", explode(lit(["null_safe", "null_as_zero"])))
        .groupBy(
            "null_rule",
            *[coalesce(named(key), when(null_as_zero, 0)).alias(key) for key in keys],
        )
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
        )
        .filter(col("source_rows") != col("target_rows"))
        .withColumn("difference", difference.otherwise("count"))
    )


def find_unmatched_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the rows that exist on only one side, preserving duplicates.

    Row hashes identify the affected keys, and only the rows for those keys are compared in full.
    """
    unmatched_hashes = _count_row_versions(source, target, key).filter(
        least("source_rows", "target_rows") == 0
    )
    with key_set(unmatched_hashes.select(col("key").alias(key))) as keys:
        unmatched_rows = materialize(
            symmetric_difference(
                keys.matching(sanitize_text(source)), keys.matching(target)
            )
        )
    return repeat_rows(unmatched_rows, "copies")


class CopyCounts(NamedTuple):
    """A target's total row count and the number of its rows that match no source row."""

    rows: int = 0
    stale: int = 0


def count_stale_rows(pairs: Sequence[tuple[DataFrame, DataFrame]]) -> list[CopyCounts]:
    """Count total and stale target rows for each (source, target) pair, in one job that shuffles only row hashes.

    A source DataFrame shared by several pairs is read once.
    """
    if not pairs:
        return []
    indices_by_source = defaultdict(list)
    for index, (source, _) in enumerate(pairs):
        indices_by_source[source].append(index)
    hashed = union_by_name(
        df.select(
            lit(group).alias("group"),
            row_hash(source.schema).alias("hash"),
            lit(side).alias("side"),
        )
        for group, (source, indices) in enumerate(indices_by_source.items())
        for side, df in enumerate(
            [sanitize_text(source), *[pairs[index][1] for index in indices]]
        )
    )
    index_groups = list(indices_by_source.values())
    count_columns = [f"rows_{side}" for side in range(1 + max(map(len, index_groups)))]
    side_aggs = [
        count_if(col("side") == side).alias(name)
        for side, name in enumerate(count_columns)
    ]
    target_aggs = [
        array(F.sum(name), sum_where(col(count_columns[0]) == 0, name))
        for name in count_columns[1:]
    ]
    totals = (
        hashed.groupBy("group", "hash")
        .agg(*side_aggs)
        .groupBy("group")
        .agg(*target_aggs)
    )
    counts_by_pair = {
        index: CopyCounts(*counts)
        for group, *target_counts in totals.collect()
        for index, counts in zip(index_groups[group], target_counts, strict=False)
    }
    return [counts_by_pair.get(index, CopyCounts()) for index in range(len(pairs))]


def measure_value_drift(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Count, per column, the target rows that differ from their source row. `key` must be unique in the source.

    Row hashes identify the drifted keys. Only their rows are compared in full, and duplicate target rows only once.
    """
    count_aggs = (F.sum("source_rows") * F.sum("target_rows")).alias("pairs"), count(
        "*"
    ).alias("versions")
    key_counts = (
        _count_row_versions(source, target, key)
        .dropna(subset="key")
        .groupBy("key")
        .agg(*count_aggs)
    )
    drifted_key = when(col("versions") > 1, col("key")).alias("key")
    with scratch_folder(source.sparkSession) as scratch:
        # Keys without drift (the vast majority) are aggregated under a single null key.
        pair_counts = (
            key_counts.filter("pairs > 0")
            .groupBy(drifted_key)
            .agg(F.sum("pairs").alias("pairs"))
        )
        pair_counts = materialize(pair_counts, scratch)
        unchanged_pair_count = pair_counts.agg(
            sum_where(col("key").isNull(), "pairs")
        ).first()[0]
        with key_set(pair_counts.dropna().select(col("key").alias(key))) as keys:
            sides = keys.matching(sanitize_text(source)), keys.matching(target)
            return materialize(
                _count_drift_by_column(*sides, key, unchanged_pair_count)
            )


def _count_drift_by_column(
    source: DataFrame, target: DataFrame, key: str, unchanged_pair_count: int
) -> DataFrame:
    columns = [column for column in source.columns if column != key]

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            named(key).alias("key"), struct(*map(named, columns)).alias(name)
        )

    def compare_column(column: str) -> Column:
        expected = col("source")[column]
        actual = col("copy")[column]
        return (
            when(expected.eqNullSafe(actual), SAME)
            .when(actual.isNull(), NULL_IN_COPY)
            .when(expected.isNull(), NULL_IN_SOURCE)
            .otherwise(CHANGED)
        )

    target_counts = (
        pack_columns(target, "copy")
        .groupBy("key", "copy")
        .agg(count("*").alias("pairs"))
    )
    joined = skew_join(
        target_counts, pack_columns(source, "source"), ["key"], by="copy"
    )
    comparisons = joined.select(
        "key", array(*map(compare_column, columns)).alias("states"), "pairs"
    )
    unchanged = [([SAME] * len(columns), unchanged_pair_count)]
    differs = col("state") != SAME
    return (
        union_by_name(
            [
                comparisons,
                literal_rows(
                    source.sparkSession, unchanged, "states array<int>, pairs bigint"
                ),
            ]
        )
        .select(
            "key",
            "pairs",
            explode(map_from_arrays(lit(columns), "states")).alias(
                "column_name", "state"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("pairs").alias("pairs"),
            sum_where(differs, "pairs").alias("differing"),
            sum_where(col("state") == NULL_IN_COPY, "pairs").alias("null_in_copy"),
            sum_where(col("state") == NULL_IN_SOURCE, "pairs").alias("null_in_source"),
            count_distinct(when(differs, col("key"))).alias("ids_affected"),
        )
    )


def find_mismatched_ids(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each mismatched non-null `id` with its `problem` in the target: missing, surplus, repeated or stale."""
    problem = (
        when(col("target_rows") == 0, "missing")
        .when(col("source_rows") == 0, "surplus")
        .when(col("target_rows") > 1, "repeated")
        .when(col("versions_differ"), "stale")
    )
    return (
        _hash_and_union(source, target, col("id"))
        .dropna(subset="id")
        .groupBy("id")
        .agg(*_side_counts(), (F.min("hash") != F.max("hash")).alias("versions_differ"))
        .select("id", problem.alias("problem"))
        .dropna(subset="problem")
    )


def find_missed_by_refresh(
    mismatched_ids: DataFrame, table_audits: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Return mismatched ids with no audit record since `cutoff`. No cutoff means a full reload, which misses none."""
    latest_audits = table_audits.groupBy(col("table_id").alias("id")).agg(
        F.max("dte").alias("last_audit")
    )
    last_audit = col("last_audit")
    is_missed = (
        lit(False)
        if cutoff is None
        else last_audit.isNull() | (last_audit < wall_clock(cutoff))
    )
    return mismatched_ids.join(latest_audits, "id", "left").filter(is_missed)


def estimate_agreement(
    source: DataFrame, target: DataFrame, group_key: Column
) -> DataFrame:
    """Return source and target row counts and the estimated Jaccard similarity of their rows, per `group_key`.

    Each task aggregates its rows into fixed-size theta sketches, so individual rows are never shuffled.
    """
    in_source = col("in_source")
    sketches = (
        _hash_and_union(source, target, group_key.alias("group"))
        .withColumn("shard", sketch_shard())
        .groupBy("group", "shard")
        .agg(
            *_side_counts(),
            theta_sketch_agg(when(in_source, col("hash")), SKETCH_BITS).alias("source"),
            theta_sketch_agg(when(~in_source, col("hash")), SKETCH_BITS).alias("copy"),
        )
        .groupBy("group")
        .agg(
            *[F.sum(column).alias(column) for column in ("source_rows", "target_rows")],
            *[
                theta_union_agg(side, SKETCH_BITS).alias(side)
                for side in ("source", "copy")
            ],
        )
    )
    # Restricting the intersection to the union's sample keeps the ratio at most 1, and exactly 1 for identical sides.
    union_sketch = theta_union("source", "copy", SKETCH_BITS)
    intersection_sketch = theta_intersection(
        theta_intersection("source", "copy"), union_sketch
    )
    agreement = theta_sketch_estimate(intersection_sketch) / theta_sketch_estimate(
        union_sketch
    )
    return sketches.select(
        "group", "source_rows", "target_rows", agreement.alias("agreement")
    )


def _count_row_versions(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Count the source and target occurrences of each distinct row, identified by `key` and `hash`."""
    return (
        _hash_and_union(source, target, named(key).alias("key"))
        .groupBy("key", "hash")
        .agg(*_side_counts())
    )


def _hash_and_union(
    source: DataFrame, target: DataFrame, group_key: Column
) -> DataFrame:
    """Union source and target rows, projected to `group_key`, a `hash` of all columns and an `in_source` flag."""
    return union_by_name(
        df.select(
            group_key,
            row_hash(source.schema).alias("hash"),
            lit(in_source).alias("in_source"),
        )
        for df, in_source in ((sanitize_text(source), True), (target, False))
    )


def _side_counts() -> list[Column]:
    return [
        count_if("in_source").alias("source_rows"),
        count_if(~col("in_source")).alias("target_rows"),
    ]
