"""Find keys whose row counts differ between two tables without shuffling the matching keys.

Keys are hashed into buckets, and each side is aggregated into one digest per bucket: the row count and the sum of the
key hashes. Only buckets with mismatched digests are then compared key by key. Identical tables therefore shuffle only
digests, and the optimization is effective as long as there are fewer mismatched keys than buckets.

New rows, a lost batch or an expired year involve far more keys than that, but their ids are clustered. Id ranges
therefore get digests too, and a key is compared only if both its bucket and its range are mismatched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    explode,
    floor,
    lit,
    log2,
    pmod,
    shiftright,
    size,
    try_sum,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from casemirror.functions.columns import named, row_hash

# Column holding the number of rows that a record represents for its key.
ROW_COUNT_COLUMN = "_rows"

# Upper bound on the digests that each scan task emits and on the bucket ids that are broadcast.
DIGEST_BUCKETS = 2**16

# Ranges are log-scaled, so they need no statistics on table size or id gaps. There are fewer than 64 times this many
# ranges, which bounds their overhead in the digests and the broadcast.
RANGES_PER_DOUBLING = 2**13

# Key hashes are summed in two parts of this many bits. A mismatched bucket goes undetected about once in 2**48.
PART_BITS = 24


def to_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the key columns with a row count of 1, as input for `find_count_mismatches_by_digest`."""
    return df.select(*map(named, keys), lit(1).cast("bigint").alias(ROW_COUNT_COLUMN))


def first_integer_key(key_counts: DataFrame) -> str | None:
    """Return the name of the first integer key column, if any, as it most likely reflects insertion order."""
    return next(
        (
            field.name
            for field in key_counts.drop(ROW_COUNT_COLUMN).schema
            if isinstance(field.dataType, IntegralType)
        ),
        None,
    )


def find_count_mismatches_by_digest(
    source: DataFrame,
    target: DataFrame,
    buckets: int = DIGEST_BUCKETS,
    id_column: str | None = None,
) -> DataFrame:
    """Return the keys whose source and target row counts differ, with the target count in `ROW_COUNT_COLUMN`.

    Both DataFrames have the key columns and `ROW_COUNT_COLUMN`, and may contain duplicate keys. Null is treated as a
    regular key value. The inputs are scanned twice if they differ. `id_column` is the integer key used for range
    digests; it affects only performance.
    """
    signed_df = source.withColumn("_sign", lit(1)).unionByName(
        target.withColumn("_sign", lit(-1))
    )
    key_schema = signed_df.drop(ROW_COUNT_COLUMN, "_sign").schema
    key_hash = row_hash(key_schema)
    signed_count = col("_sign") * col(ROW_COUNT_COLUMN)
    group_exprs = [
        pmod(key_hash, lit(buckets)),
        *([_id_range(named(id_column))] if id_column else []),
    ]

    hash_parts = [
        shiftright(key_hash, 64 - PART_BITS * part).bitwiseAND(2**PART_BITS - 1)
        for part in (1, 2)
    ]
    # try_sum returns null on overflow, in which case the bucket is treated as mismatched.
    digest = array(*[try_sum(signed_count * term) for term in (lit(1), *hash_parts)])
    digests = (
        signed_df.withColumn("_group", explode(array(*group_exprs)))
        .groupBy("_group")
        .agg(digest.alias("digest"))
    )
    mismatched_groups = broadcast(
        digests.filter(size(array_remove("digest", 0)) > 0).select("_group")
    )

    for group_expr in group_exprs:
        signed_df = signed_df.join(
            mismatched_groups, group_expr == col("_group"), "left_semi"
        )
    candidates_by_key = signed_df.groupBy(*map(named, key_schema.names))
    target_count = F.sum(when(col("_sign") < 0, col(ROW_COUNT_COLUMN)).otherwise(0))
    return (
        candidates_by_key.agg(
            F.sum(signed_count).alias("_surplus"), target_count.alias(ROW_COUNT_COLUMN)
        )
        .filter("_surplus != 0")
        .drop("_surplus")
    )


def _id_range(id_col: Column) -> Column:
    """Return an id's range number, negative to avoid colliding with bucket ids. Null maps to the same range as 0."""
    return -1 - zeroifnull(
        floor(RANGES_PER_DOUBLING * log2(F.abs(id_col.cast("double")) + 1))
    )
