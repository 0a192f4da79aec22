"""Detect skewed key values that would overload a task, for all keys of a table in a single pass."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when, xxhash64

from casemirror.functions.columns import named, sketch_shard
from casemirror.session import shuffle_partitions

# A single-column or composite key.
Key = str | Sequence[str]

# A value is hot if its row count exceeds this fraction of the average rows per task.
HOT_KEY_LOAD_THRESHOLD = 0.5

# Tracking this many values per task keeps the sketch error below a fifth of a task's load, so no hot value is missed.
TRACKED_PER_TASK = 16
MAX_SKETCH_SIZE = 1_000_000

# Salts are assigned to tasks at random, so each salt holds only a fraction of the average rows per task.
SALTS_PER_TASK_LOAD = 8

# Spark's hash functions skip nulls, so a null hashes to the seed.
NULL_HASH = 42


class HotKeys:
    """Detects the hot values, including null, of each of a table's `keys` when it is shuffled into `tasks` partitions.

    Detection is lazy. When a join first needs it, one scan of the key columns builds all sketches, which are merged in
    two stages. A chain of joins from this table therefore needs a single pass, and no join is recomputed.
    """

    def __init__(self, table: DataFrame, *keys: Key, tasks: int | None = None):
        self.table = table
        self._keys = [_columns(key) for key in keys]
        self._tasks = tasks or shuffle_partitions(table.sparkSession)

    def loads(self, key: Key) -> dict[int, float]:
        """Map the hash of each hot value to its load, as a multiple of the average rows per task."""
        return self._loads[_columns(key)]

    def is_hot(self, key: Key) -> Column:
        """Return a predicate for rows with a hot value, usable on any DataFrame that has the key columns."""
        return self._hash(key).isin(list(self.loads(key)))

    def salts(self, key: Key, assume_null_is_hot: bool = False) -> Column:
        """Return the salt count for a row's key value. With `assume_null_is_hot`, null is salted for worst-case skew.

        Counts are rounded up to powers of two, so the lookup takes only a few `isin` checks for any number of hot values.
        """
        hashes_by_salt_count = defaultdict(list)
        for value_hash, load in self.loads(key).items():
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(SALTS_PER_TASK_LOAD * load))
            ].append(value_hash)
        branches = [
            when(self._hash(key).isin(hashes), salt_count)
            for salt_count, hashes in hashes_by_salt_count.items()
        ]
        if assume_null_is_hot:
            branches.insert(
                0, when(self._hash(key) == NULL_HASH, SALTS_PER_TASK_LOAD * self._tasks)
            )
        return coalesce(*branches, lit(1))

    def _hash(self, key: Key) -> Column:
        return xxhash64(
            *[
                named(name).try_cast(self.table.schema[name].dataType)
                for name in _columns(key)
            ]
        )

    @cached_property
    def _loads(self) -> dict[tuple[str, ...], dict[int, float]]:
        max_items_tracked = lit(min(TRACKED_PER_TASK * self._tasks, MAX_SKETCH_SIZE))
        key_aliases = [f"key_{index}" for index in range(len(self._keys))]

        def build_top_k_exprs(step: str) -> list[Column]:
            return [
                call_function(
                    f"approx_top_k_{step}", col(name), max_items_tracked
                ).alias(name)
                for name in key_aliases
            ]

        key_hashes = self.table.select(
            *map(self._hash, self._keys), sketch_shard()
        ).toDF(*key_aliases, "shard")
        shard_sketches = key_hashes.groupBy("shard").agg(
            F.count("*").alias("rows"), *build_top_k_exprs("accumulate")
        )
        # Group by a constant: on empty input a global aggregate would combine zero sketches, which fails in Spark.
        merged_sketches = shard_sketches.groupBy(lit(True)).agg(
            F.sum("rows").alias("rows"), *build_top_k_exprs("combine")
        )
        estimates = merged_sketches.select(
            "rows", *build_top_k_exprs("estimate")
        ).collect()
        total_rows, *frequent_items = (
            estimates[0] if estimates else (0, *[[] for _ in key_aliases])
        )
        return {
            key: {
                value_hash: load
                for value_hash, count in counts
                if (load := count * self._tasks / total_rows) > HOT_KEY_LOAD_THRESHOLD
            }
            for key, counts in zip(self._keys, frequent_items, strict=True)
        }


def _columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)
