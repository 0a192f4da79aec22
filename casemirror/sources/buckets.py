"""Store a table's base layer as a Spark bucketed table, so deleted keys can be joined without shuffling it.

Each bucket is read by one task. Rows with null or hot keys would skew their buckets, so they are written to a separate
partition and read as plain files. Spark only treats a directory as bucketed if it is registered in a catalog, so an
external table is created for the duration of the write or of read planning. Dropping it does not delete the files.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from casemirror.files import escape_glob
from casemirror.functions.columns import named, observe_metrics, quoted
from casemirror.operators.hot_keys import HotKeys
from casemirror.session import estimated_bytes, shuffle_partitions
from casemirror.sources.schemas import with_metadata

# Target bucket size. The bucket count is capped at the session's number of shuffle partitions.
BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 8

# Partition directories of a write: EVEN holds the bucketed rows, CROWDED the rows with null or hot keys.
PARTITION_COLUMN = "casemirror_part"
EVEN = f"{PARTITION_COLUMN}=even"
CROWDED = f"{PARTITION_COLUMN}=crowded"


class BucketedWrite(NamedTuple):
    """Row and bucket counts of the `EVEN` partition, and the row count of the `CROWDED` partition."""

    even_rows: int
    buckets: int
    crowded_rows: int


def write_buckets(
    df: DataFrame, path: str, column: str, source_df: DataFrame
) -> BucketedWrite:
    """Write a DataFrame to a new directory, bucketed and sorted by `column`.

    `source_df` is either `df` itself or plain scans of the rows it is selected from. Its size determines the bucket
    count, and an initial pass over its `column` detects hot keys.
    """
    spark = df.sparkSession
    buckets = min(
        max(estimated_bytes(source_df) // BUCKET_BYTES, MIN_BUCKETS),
        shuffle_partitions(spark),
    )
    key = named(column)
    hot_keys = HotKeys(source_df, column, tasks=buckets)
    is_regular_key = key.isNotNull() & ~hot_keys.is_hot(column)
    # Regular keys always get salt 0, so the partition ID equals the bucket ID and each bucket is a single sorted file.
    partition_id = pmod(
        F.hash(key) + pmod(xxhash64(spark_partition_id()), hot_keys.salts(column)),
        lit(buckets),
    )
    tagged_df = df.withColumns(
        {
            PARTITION_COLUMN: when(is_regular_key, "even").otherwise("crowded"),
            "_task": partition_id.cast("int"),
        }
    )
    repartitioned_df, observation = observe_metrics(
        tagged_df.repartitionById(buckets, "_task").drop("_task"),
        **{
            partition: count_if(col(PARTITION_COLUMN) == partition)
            for partition in ("even", "crowded")
        },
    )
    with _temporary_catalog_table(
        spark, path, repartitioned_df.schema, column, buckets
    ) as table_name:
        repartitioned_df.write.insertInto(table_name)
    return BucketedWrite(observation.get["even"], buckets, observation.get["crowded"])


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, column: str, buckets: int
) -> DataFrame:
    """Read an `EVEN` directory. Joins on `column` do not shuffle its rows, and filters on it prune buckets."""
    with _temporary_catalog_table(
        spark, escape_glob(path), schema, column, buckets
    ) as table_name:
        return with_metadata(
            spark.table(table_name), {field.name: field.metadata for field in schema}
        )


def drop_keys_by_bucket(
    bucketed_df: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Anti-join bucketed rows on all columns of `keys_df`, which must include `column`. Only the keys are shuffled.

    Spark uses bucketing only for a plain equi-join on exactly the bucket column. The other columns are therefore
    compared in a null-safe residual condition, and keys of a different integer type are cast to match.
    """
    aliases = {name: f"_key_{index}" for index, name in enumerate(keys_df.columns)}
    join_key = col(aliases[column])
    key_types = [df.schema[column].dataType for df in (bucketed_df, keys_df)]
    if all(isinstance(data_type, IntegralType) for data_type in key_types):
        join_key = join_key.try_cast(key_types[0])
    other_conditions = [
        named(name).eqNullSafe(col(alias))
        for name, alias in aliases.items()
        if name != column
    ]
    residual = least(lit(True), *other_conditions) if other_conditions else lit(True)
    return bucketed_df.join(
        keys_df.withColumnsRenamed(aliases),
        (named(column) == join_key) & residual,
        "left_anti",
    )


@contextmanager
def _temporary_catalog_table(
    spark: SparkSession, path: str, schema: StructType, column: str, buckets: int
) -> Iterator[str]:
    table_name = f"casemirror_buckets_{uuid4().hex}"
    location = re.sub(r"(['\\])", r"\\\1", path)
    partition_clause = (
        f"PARTITIONED BY ({PARTITION_COLUMN})"
        if PARTITION_COLUMN in schema.names
        else ""
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
        f"CLUSTERED BY ({quoted(column)}) SORTED BY ({quoted(column)}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
