"""Column quoting, hashing and metrics helpers for tables whose schema is only known at runtime."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, which may contain dots, spaces or brackets."""
    return col(quoted(name))


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that collects `metrics` during the write, without an extra pass.

    Do not shuffle between this call and the write. Spark accepts one result per write task, so metrics stay
    exact under task retries only in the write stage.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of the schema's columns.

    Spark's hash skips nulls, so a null flag is also hashed for each column and nested values are serialized to JSON.
    """
    hash_inputs = []
    for field in schema:
        column = quoted(field.name)
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        hash_inputs += [isnull(column), to_json(column) if is_nested else column]
    return xxhash64(*hash_inputs)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def sketch_shard(num_shards: int = 256) -> Column:
    """Return a grouping key for a two-stage sketch merge, so no single task merges every scan task's sketches."""
    return spark_partition_id() % num_shards
