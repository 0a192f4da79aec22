"""Describe and compare table schemas using catalog metadata.

A catalog follows the `information_schema.columns` schema plus `constraint_name`, with one row per column
and associated key constraint. Schema and table names are case-insensitive; column names are case-sensitive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from casemirror.functions.sql_types import type_signature
from casemirror.operators.differences import symmetric_difference

TABLE = ("table_schema", "table_name")
COLUMN = (*TABLE, "column_name")


def filter_catalog(catalog: DataFrame, catalog_name: str) -> DataFrame:
    """Return the rows for one catalog: 'source', 'target' or 'declared'."""
    return catalog.filter(col("table_catalog") == catalog_name)


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Lowercase the schema and table names and add each column's full `column_type`."""
    type_cols = map(
        col,
        ("data_type", "character_maximum_length", "numeric_precision", "numeric_scale"),
    )
    return catalog.withColumns(
        {
            **{name: lower(name) for name in TABLE},
            "column_type": type_signature(*type_cols),
        }
    )


def describe_columns(catalog: DataFrame) -> DataFrame:
    """Return each column's position, type and key flag, ordered by table and position."""
    group_keys = (*TABLE, "ordinal_position", "column_name", "column_type")
    return (
        normalize_catalog(catalog)
        .groupBy(*group_keys)
        .agg(F.max(col("constraint_name").isNotNull().cast("int")).alias("is_key"))
        .withColumn("is_key", F.max("is_key").over(Window.partitionBy(*COLUMN)))
        .orderBy(*group_keys)
    )


def get_manifest_columns(
    manifest: DataFrame, catalog: DataFrame, schema_column: str, table_column: str
) -> DataFrame:
    """Return the normalized catalog rows for each manifest entry's table, along with the entry's `to_table`."""
    entries = manifest.select(
        "to_table",
        lower(schema_column).alias(TABLE[0]),
        lower(table_column).alias(TABLE[1]),
    )
    return normalize_catalog(catalog).join(entries, list(TABLE))


def schema_differences(
    manifest: DataFrame, source_catalog: DataFrame, target_catalog: DataFrame
) -> DataFrame:
    """Return the (column, type) pairs found only in the source or only in the target for each manifest table."""
    compare_cols = ("to_table", "column_name", "column_type")
    source = get_manifest_columns(
        manifest, source_catalog, "from_schema", "from_table"
    ).select(*compare_cols)
    target = get_manifest_columns(
        manifest, target_catalog, "to_schema", "to_table"
    ).select(*compare_cols)
    return symmetric_difference(source, target).select(*compare_cols, "only_in")
