"""Split a JDBC table read into partitions of roughly equal size.

Spark's built-in JDBC partitioning splits the key range into equal strides, which causes skew when IDs have large gaps.
These partitions are instead based on a key histogram computed in the database.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Executes a query and returns its rows with values as strings.
Fetch = Callable[[str], Sequence[Sequence[str | None]]]

# COUNT(*) is a 32-bit integer in some databases.
ROW_COUNT = "SUM(CAST(1 AS DECIMAL(19)))"

BINS_PER_PARTITION = 4


class KeyRange(NamedTuple):
    """An inclusive key range and its row count."""

    low: int
    high: int
    rows: int


def build_partition_predicates(
    fetch: Fetch, table: str, column: str, num_partitions: int, max_rows: int
) -> list[str]:
    """Build SQL predicates on an integer column that together match every row once, including null and new keys.

    Return roughly `num_partitions` predicates, or more to keep each partition near `max_rows` rows.
    """
    [full_range] = _fetch_ranges(
        fetch, f"SELECT MIN({column}), MAX({column}), {ROW_COUNT} FROM {table}"
    )
    target_rows = max(1, min(max_rows, math.ceil(full_range.rows / num_partitions)))
    bounds, current_rows = [], 0
    for key_bin in _build_histogram(fetch, table, column, full_range, target_rows):
        if current_rows and current_rows + key_bin.rows > target_rows:
            bounds.append(key_bin.low)
            current_rows = 0
        current_rows += key_bin.rows
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def _build_histogram(
    fetch: Fetch, table: str, column: str, key_range: KeyRange, max_rows: int
) -> Iterator[KeyRange]:
    """Recursively split a key range into bins that contain at most `max_rows` rows or a single key."""
    if key_range.rows <= max_rows or key_range.low == key_range.high:
        yield key_range
        return
    stride = max(
        1,
        (key_range.high - key_range.low)
        // (BINS_PER_PARTITION * math.ceil(key_range.rows / max_rows)),
    )
    bins = _fetch_ranges(
        fetch,
        f"SELECT MIN(k), MAX(k), {ROW_COUNT} FROM ("
        f"SELECT {column} AS k, FLOOR({column} / {stride} - ({key_range.low // stride})) AS cell FROM {table} "
        f"WHERE {column} BETWEEN {key_range.low} AND {key_range.high}) cells GROUP BY cell",
    )
    for key_bin in sorted(bins):
        yield from _build_histogram(fetch, table, column, key_bin, max_rows)


def _fetch_ranges(fetch: Fetch, query: str) -> list[KeyRange]:
    return [KeyRange(*(int(value or 0) for value in row)) for row in fetch(query)]
