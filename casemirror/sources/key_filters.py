"""Build JDBC pushdown predicates for a key set of any size.

Spark sorts the keys and groups them into a bounded number of ranges, so only the range bounds are collected to the
driver. If there are fewer keys than that limit, each key gets its own range.
"""

import math
import re
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    floor,
    get,
    left,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType, StringType

from casemirror.functions.columns import named
from casemirror.functions.text import sanitized
from casemirror.operators.key_sets import KeySet

MAX_KEY_RANGES = 200_000
RANGES_PER_QUERY = 100

# Candidate prefix lengths for grouping string keys.
PREFIX_LENGTHS = (*range(1, 17), 20, 24, 32, 48, 64, 128)


class KeyFilter(NamedTuple):
    """One SQL predicate per partition, and a Spark filter that keeps only the rows belonging to each partition."""

    conditions: list[str]
    is_own: Column


def build_key_filter(keys: KeySet, column: str, quoted_column: str) -> KeyFilter:
    """Build a filter on an integer or string `column` that selects a superset of the rows matching `keys`, each once."""
    keys_df = keys.rows.select(named(column).alias("key")).dropna().distinct()
    sorted_df = keys_df.repartitionByRange("key").sortWithinPartitions("key")
    key_type = keys_df.schema["key"].dataType
    ranges = _runs(
        sorted_df,
        isinstance(key_type, StringType),
        max(1, math.ceil(keys.size / MAX_KEY_RANGES)),
    )

    batches = [
        ranges[start : start + RANGES_PER_QUERY]
        for start in range(0, len(ranges), RANGES_PER_QUERY)
    ]
    predicates = [
        " OR ".join(_build_range_predicate(quoted_column, *bounds) for bounds in batch)
        for batch in batches
    ]
    predicates.append(
        f"{quoted_column} IS NULL" if column in keys.nullable else "1 = 0"
    )

    # LIKE patterns can overlap, so each partition keeps only keys within its bounds. The last one keeps the null keys.
    partition_id = spark_partition_id()
    key = (
        sanitized(named(column)) if isinstance(key_type, StringType) else named(column)
    )
    lower, upper = (
        get(lit([batch[index][index] for batch in batches]), partition_id).cast(
            key_type
        )
        for index in (0, -1)
    )
    return KeyFilter(
        predicates, (partition_id == len(batches)) | key.between(lower, upper)
    )


def choose_filter_column(keys: KeySet) -> str | None:
    """Return the first key column that `build_key_filter` supports, or None."""
    candidates = (
        field.name
        for field in keys.rows.schema
        if isinstance(field.dataType, IntegralType | StringType)
    )
    return next(candidates, None)


def _runs(sorted_df: DataFrame, is_string: bool, keys_per_range: int) -> list[tuple]:
    """Return the minimum and maximum key of each range, in sorted order.

    Strings are queried by prefix, so they are grouped by the longest prefix that keeps the range count within the
    limit. This prevents a range from spanning different prefixes, which would select the whole table.
    """
    range_id = floor(monotonically_increasing_id() / keys_per_range)
    if is_string and keys_per_range > 1:
        prefixes = [left("key", lit(length)) for length in PREFIX_LENGTHS]
        counts = sorted_df.agg(*map(approx_count_distinct, prefixes)).first()
        range_id = prefixes[
            max(
                [
                    index
                    for index, count in enumerate(counts)
                    if count <= MAX_KEY_RANGES
                ],
                default=0,
            )
        ]
    return sorted(
        sorted_df.withColumn("run", range_id)
        .groupBy("run")
        .agg(F.min("key"), F.max("key"))
        .drop("run")
        .collect()
    )


def _build_range_predicate(column: str, low: int | str, high: int | str) -> str:
    """Build the SQL predicate for a key range. Strings match on their common prefix, which works in any collation.

    Special characters are replaced with wildcards, so keys never need escaping and a sanitized key still
    matches the raw value.
    """
    if isinstance(low, int):
        return f"{column} BETWEEN {low} AND {high}"
    pattern = re.sub(r"[^A-Za-z0-9 .-]+", "%", commonprefix([low, high]))
    return f"{column} LIKE '{pattern}%'"
