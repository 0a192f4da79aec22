"""Helpers for formatting database catalog types and mapping them to Spark types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    regexp_extract,
    replace,
    try_element_at,
    upper,
    when,
)

# Maps unparameterized SQL types to Spark types.
PLAIN_TYPES = {
    "INTEGER": "int",
    "INT": "int",
    "BIGINT": "bigint",
    "BIT": "boolean",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "FLOAT": "double",
    "DECIMAL": "decimal(18,0)",
}
DECIMAL_TYPE = r"\ADECIMAL\([0-9]+,[0-9]+\)\z"
TEXT_TYPE = r"\AN?(?:VAR)?CHAR\((MAX|[0-9]{1,9})\)\z"


def type_signature(
    data_type: Column, length: Column, precision: Column, scale: Column
) -> Column:
    """A catalog row's type as a declaration spells it: INT, NVARCHAR(255), NVARCHAR(MAX), DECIMAL(10,2)."""
    length_suffix = when(length > 0, concat(lit("("), length, lit(")"))).when(
        length <= 0, "(MAX)"
    )
    precision_suffix = when(
        scale != 0, concat_ws("", lit("("), precision, lit(","), scale, lit(")"))
    )
    return concat_ws("", upper(data_type), length_suffix, precision_suffix)


def spark_type(declared_type: Column) -> Column:
    """Return the Spark type name for a declared SQL type, or null if no mapping is defined."""
    normalized_type = _compact(declared_type)
    type_map = create_map(*[lit(name) for pair in PLAIN_TYPES.items() for name in pair])
    return (
        when(normalized_type.rlike(TEXT_TYPE), "string")
        .when(normalized_type.rlike(DECIMAL_TYPE), lower(normalized_type))
        .otherwise(try_element_at(type_map, normalized_type))
    )


def declared_length(declared_type: Column) -> Column:
    """Return the maximum length of a declared text type, or null for unbounded text and non-text types."""
    return regexp_extract(_compact(declared_type), TEXT_TYPE, 1).try_cast("int")


def _compact(declared_type: Column) -> Column:
    return replace(upper(declared_type), lit(" "), lit(""))
