"""Schema comparison, schema enforcement and key column metadata for DataFrames."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from casemirror.functions.columns import named

# Field metadata that marks a column as part of a primary, unique or foreign key. Preserved in Parquet.
KEY_FLAG = "key"

# Field metadata holding a column's source SQL dialect and its full type in that dialect.
SQL_DIALECT, SQL_TYPE = "sql_dialect", "sql_type"


def same_columns(left: StructType, right: StructType) -> bool:
    """Return whether two schemas have the same column names and types, ignoring order, nullability and key flags.

    If both record a column's full SQL type in the same dialect, those types must also match, including string length.
    """
    if _typed_names(left) != _typed_names(right):
        return False
    metadata_pairs = [(column.metadata, right[column.name].metadata) for column in left]
    same_dialect_pairs = [
        (lhs, rhs)
        for lhs, rhs in metadata_pairs
        if lhs.get(SQL_DIALECT) == rhs.get(SQL_DIALECT)
    ]
    return all(
        lhs.get(SQL_TYPE) == rhs.get(SQL_TYPE) for lhs, rhs in same_dialect_pairs
    )


def select_declared(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order. Raise on a missing column or type mismatch instead of filling nulls."""
    missing_columns = _typed_names(schema) - _typed_names(df.schema)
    if missing_columns:
        raise ValueError(
            f"The input lacks these declared columns: {', '.join(sorted(missing_columns))}"
        )
    return df.select(*map(named, schema.names))


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply `select_declared`, but also raise on extra columns, since their values would be lost."""
    extra_columns = set(df.columns) - set(schema.names)
    if extra_columns:
        raise ValueError(
            f"The table has no place for these columns: {', '.join(sorted(extra_columns))}"
        )
    return select_declared(df, schema)


def with_metadata(df: DataFrame, metadata: Mapping[str, Mapping]) -> DataFrame:
    """Merge `metadata`, keyed by column name, into the field metadata of every column."""
    return df.select(
        [
            named(field.name).alias(
                field.name, metadata=field.metadata | metadata[field.name]
            )
            for field in df.schema
        ]
    )


def mark_keys(df: DataFrame, keys: Collection[str]) -> DataFrame:
    """Flag the given columns as keys and all others as non-keys."""
    return with_metadata(df, {name: {KEY_FLAG: name in keys} for name in df.columns})


def get_marked_keys(schema: StructType) -> list[str] | None:
    """Return the columns flagged as keys, or None if the schema has no key metadata."""
    if not any(KEY_FLAG in column.metadata for column in schema):
        return None
    return [column.name for column in schema if column.metadata.get(KEY_FLAG)]


def _typed_names(schema: StructType) -> set[str]:
    return {f"{column.name} {column.dataType.simpleString()}" for column in schema}
