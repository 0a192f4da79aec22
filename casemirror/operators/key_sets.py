"""A set of keys that is materialized once and then matched against several tables."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType

from casemirror.functions.columns import named, observe_metrics, quoted
from casemirror.operators.digests import ROW_COUNT_COLUMN
from casemirror.operators.joins import join_on_keys, skew_join
from casemirror.scratch import materialize, scratch_folder
from casemirror.session import broadcast_limit, fits_broadcast

# Maximum number of ids to push down as an IN predicate, which a database can serve from its index.
PUSHED_IDS = 1_000

# Bloom filter sizing: keys per 64-bit word, and a maximum word count that bounds the broadcast size.
KEYS_PER_WORD, MOST_WORDS = 6, 2**20

# Approximate bytes per key, and per column of each key, in a broadcast hash table, excluding string data.
KEY_BYTES, COLUMN_BYTES = 64, 8


@dataclass(frozen=True)
class KeySet:
    """Distinct keys and their statistics. Null is treated as a regular key value.

    Only the `nullable` columns need the slower null-safe comparison. `scan_filter` is true for every matching
    row, and lets Parquet skip buckets and row groups and a database use its index. If row counts are available for
    the table the keys will be deleted from, `held` is the result of `held_in` as of its change number `held_after`.
    `memory_bytes` estimates the driver memory needed to broadcast the keys.
    """

    rows: DataFrame
    size: int
    memory_bytes: int
    nullable: Collection[str]
    scan_filter: Column
    held: DataFrame | None = None
    held_after: int | None = None

    @property
    def is_large(self) -> bool:
        """Whether the keys are too large to broadcast. Spark's estimate uses file size, which is far smaller."""
        return self.memory_bytes > broadcast_limit(
            self.rows.sparkSession
        ) or not fits_broadcast(self.rows)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in this set. Duplicate rows are preserved."""
        candidates = self._possible(df)
        key_names = self.rows.columns
        return skew_join(
            candidates,
            self.rows,
            key_names,
            "left_semi",
            nullable=self.nullable,
            shuffle=self.is_large,
        )

    def held_in(self, df: DataFrame) -> DataFrame:
        """Return the keys present in `df` with their `ROW_COUNT_COLUMN`, rebalanced into as few partitions as needed.

        Row counts are partially aggregated before any shuffle.
        """
        key_names = self.rows.columns
        counts = (
            self._possible(df)
            .groupBy(*map(named, key_names))
            .agg(count("*").alias(ROW_COUNT_COLUMN))
        )
        if self.is_large:
            # Spark could push a semi join below the aggregation, which would shuffle every row of a hot key.
            matched_df = join_on_keys(
                counts, self.rows.hint("merge"), key_names, "inner", self.nullable
            ).distinct()
        else:
            matched_df = join_on_keys(
                counts, self.rows, key_names, "left_semi", self.nullable
            )
        return matched_df.hint("rebalance")

    def _possible(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to a superset of the matching rows without shuffling it."""
        candidates = df.filter(self.scan_filter)
        return self._screened(candidates) if self.is_large else candidates

    def _screened(self, df: DataFrame) -> DataFrame:
        """Apply a Bloom filter of the keys to reduce shuffle volume, keeping all matches and a few false positives.

        Only integer and plain string columns are used, since their equal values always hash the same on both sides.
        """
        key_types = {
            key.name: {key.dataType, df.select(named(key.name)).schema[0].dataType}
            for key in self.rows.schema
        }
        integer_keys = [
            name
            for name, types in key_types.items()
            if all(isinstance(t, IntegralType) for t in types)
        ]
        string_keys = [
            name for name, types in key_types.items() if types == {StringType()}
        ]
        if not integer_keys and not string_keys:
            return df
        key_hash = xxhash64(
            *[named(name).cast("bigint") for name in integer_keys],
            *map(named, string_keys),
        )
        word_index = pmod(
            shiftright(key_hash, 12),
            lit(min(self.size // KEYS_PER_WORD + 1, MOST_WORDS)),
        )
        bit_positions = (
            shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6)
        )
        first_bit, second_bit = (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        )
        bitmask = first_bit.bitwiseOR(second_bit)
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return df.join(broadcast(bloom_filter), might_contain, "left_semi")


@contextmanager
def key_set(keys: DataFrame, held_after: int | None = None) -> Iterator[KeySet]:
    """Materialize the distinct rows of `keys` in the shared scratch folder for the duration of a `with` block.

    Every step in the block sees the same keys even if their source changes, and their actual size determines
    whether joins broadcast or shuffle. If `held_after` (a table's change number) is given, `ROW_COUNT_COLUMN`
    must contain each key's row count in that table as of that change.
    """
    key_names = keys.drop(ROW_COUNT_COLUMN).columns
    first_key = keys.schema[0]
    id_column = (
        named(first_key.name)
        if isinstance(first_key.dataType, IntegralType)
        else lit(None).cast("bigint")
    )
    variable_width_keys = [
        named(key.name)
        for key in keys.schema
        if isinstance(key.dataType, StringType | BinaryType)
    ]
    byte_lengths = [
        coalesce(octet_length(column), lit(0)) for column in variable_width_keys
    ]
    distinct_keys, observation = observe_metrics(
        keys.distinct(),
        size=count("*"),
        bytes=F.sum(sum(byte_lengths, lit(KEY_BYTES + COLUMN_BYTES * len(key_names)))),
        ids=count(id_column),
        low=F.min(id_column),
        high=F.max(id_column),
        **{
            f"nulls_{index}": count_if(named(key).isNull())
            for index, key in enumerate(key_names)
        },
    )
    with scratch_folder(keys.sparkSession) as scratch_dir:
        materialized_df = materialize(distinct_keys, scratch_dir)
        keys_df = materialized_df.drop(ROW_COUNT_COLUMN)
        metrics = observation.get
        nullable = [
            key for index, key in enumerate(key_names) if metrics[f"nulls_{index}"]
        ]
        row_counts = (
            None
            if held_after is None
            else materialized_df.filter(col(ROW_COUNT_COLUMN) > 0)
        )
        yield KeySet(
            keys_df,
            metrics["size"],
            metrics["bytes"] or 0,
            nullable,
            _build_scan_filter(keys_df, metrics),
            row_counts,
            held_after,
        )


def _build_scan_filter(keys: DataFrame, metrics: Mapping[str, int]) -> Column:
    """Build a predicate on an integer or string leading key: an IN list for small sets, otherwise an id range."""
    first_key = keys.columns[0]
    if (
        isinstance(keys.schema[0].dataType, StringType)
        and metrics["size"] <= PUSHED_IDS
    ):
        predicate = named(first_key).isin(
            sorted({row[0] for row in keys.collect()} - {None})
        )
        return (
            predicate | named(first_key).isNull() if metrics["nulls_0"] else predicate
        )
    if not metrics["ids"]:
        return lit(metrics["size"] > 0)
    if metrics["size"] <= PUSHED_IDS:
        ids = sorted({row[0] for row in keys.collect()} - {None})
        predicate = expr(f"{quoted(first_key)} IN ({', '.join(map(str, ids))})")
    else:
        predicate = named(first_key).between(metrics["low"], metrics["high"])
    return (
        predicate
        if metrics["ids"] == metrics["size"]
        else predicate | named(first_key).isNull()
    )
