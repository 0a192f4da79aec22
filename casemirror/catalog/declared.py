"""Declared schemas: the expected columns and types of each table and view."""

from collections.abc import Mapping
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from casemirror.functions.sql_types import declared_length, spark_type
from casemirror.sources.tables import literal_rows

# Maps each table or view name to its ordered columns and their SQL types, e.g. INTEGER or NVARCHAR(255).
Declarations = Mapping[str, Mapping[str, str]]

# Field metadata key for a string column's maximum length.
MAX_LENGTH = "max_length"


def load_declarations(*files: str | Path) -> Declarations:
    """Load and merge YAML files in `table: {column: TYPE}` format.

    All scalars are loaded as strings, so a column named `No` is not parsed as a boolean.
    """
    merged: dict[str, Mapping[str, str]] = {}
    for file in files:
        tables = (
            yaml.load(Path(file).read_text(encoding="utf-8"), yaml.BaseLoader) or {}
        )
        duplicates = merged.keys() & tables.keys()
        if duplicates:
            raise ValueError(
                f"{file} declares {', '.join(sorted(duplicates))} a second time"
            )
        merged.update(tables)
    return merged


def declared_catalog(
    spark: SparkSession, declarations: Declarations, schema_name: str
) -> DataFrame:
    """Convert schema declarations to a catalog DataFrame."""
    rows = [
        (schema_name, table, column, position, data_type)
        for table, columns in declarations.items()
        for position, (column, data_type) in enumerate(columns.items(), start=1)
    ]
    schema_ddl = "table_schema string, table_name string, column_name string, ordinal_position int, data_type string"
    return literal_rows(spark, rows, schema_ddl)


def declared_types(declared: DataFrame) -> DataFrame:
    """Return each declared column with its Spark type and, for bounded strings, its maximum length."""
    return declared.select(
        "table_schema",
        "table_name",
        "ordinal_position",
        "column_name",
        spark_type(col("data_type")).alias("spark_type"),
        declared_length(col("data_type")).alias("max_length"),
    ).distinct()


def declared_schema(spark: SparkSession, columns: Mapping[str, str]) -> StructType:
    """Convert a table declaration to a Spark schema for reading or creating the table."""
    declared_type = col("declared")
    column_types = literal_rows(
        spark, columns.items(), "name string, declared string"
    ).select("name", spark_type(declared_type), declared_length(declared_type))
    schema = StructType()
    for name, type_name, length in column_types.collect():
        if type_name is None:
            raise ValueError(f"No Spark type is agreed for {name} {columns[name]}")
        schema.add(
            name,
            DataType.fromDDL(type_name),
            metadata={} if length is None else {MAX_LENGTH: length},
        )
    return schema
