"""SQL type mappings and size limits per database product, used to preserve source types across databases."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class Product:
    """SQL dialect settings. `types` maps catalog types without a length, precision or scale to native types.

    `text_length` and `exact_text` are SQL templates with a `{}` placeholder. The first computes a string's length
    including trailing spaces, and the second applies a case-sensitive collation.
    """

    types: Mapping[str, str]
    longest_char: int
    longest_varchar: int
    greatest_precision: int
    char: str = "CHAR"
    varchar: str = "VARCHAR"
    long_text: str = "CLOB"
    decimal: str = "DECIMAL"
    text_length: str = "LENGTH({})"
    exact_text: str = "{}"

    def catalog_type(self, native_type: str) -> str:
        """Map a native type name, without size parameters, to its catalog type."""
        sized_types = {
            "char": self.char,
            "varchar": self.long_text,
            "decimal": self.decimal,
        }
        type_pairs = chain(self.types.items(), sized_types.items())
        return next(
            (
                name
                for name, sql_type in type_pairs
                if sql_type.lower() == native_type.lower()
            ),
            native_type,
        )

    def target_type(self) -> Column:
        """Build an expression mapping a catalog row to a lossless native type, or null if there is none."""
        data_type = lower("data_type")
        length = col("character_maximum_length")
        precision = col("numeric_precision")
        scale = zeroifnull("numeric_scale")
        is_fixed_length = data_type.isin("char", "nchar")
        is_string = data_type.isin("char", "nchar", "varchar", "nvarchar")
        fits_decimal = precision.between(1, self.greatest_precision) & scale.between(
            0, precision
        )

        def format_type(type_name: str, *sizes: Column) -> Column:
            return concat(lit(f"{type_name}("), concat_ws(",", *sizes), lit(")"))

        return (
            when(
                is_fixed_length & length.between(1, self.longest_char),
                format_type(self.char, length),
            )
            .when(
                is_string & length.between(1, self.longest_varchar),
                format_type(self.varchar, length),
            )
            .when(is_string, self.long_text)
            .when(
                data_type.isin("decimal", "numeric") & fits_decimal,
                format_type(self.decimal, precision, scale),
            )
            .otherwise(
                create_map(*map(lit, chain.from_iterable(self.types.items())))[
                    data_type
                ]
            )
        )


# Catalog types without size parameters, mapped to their Apache Derby, PostgreSQL and Microsoft SQL Server equivalents.
_TYPES = {
    "int": ("INTEGER", "INT4", "INT"),
    "bigint": ("BIGINT", "INT8", "BIGINT"),
    "smallint": ("SMALLINT", "INT2", "SMALLINT"),
    "tinyint": ("SMALLINT", "INT2", "SMALLINT"),
    "bit": ("BOOLEAN", "BOOL", "BIT"),
    "float": ("DOUBLE", "FLOAT8", "FLOAT"),
    "date": ("DATE", "DATE", "DATE"),
    "datetime": ("TIMESTAMP", "TIMESTAMP", "DATETIME2"),
    "uniqueidentifier": ("CHAR(36)", "BPCHAR(36)", "UNIQUEIDENTIFIER"),
    "varbinary": ("BLOB", "BYTEA", "VARBINARY(MAX)"),
}
_DERBY, _POSTGRESQL, _SQL_SERVER = (
    dict(zip(_TYPES, native_types)) for native_types in zip(*_TYPES.values())
)

DERBY = Product(_DERBY, longest_char=254, longest_varchar=32_672, greatest_precision=31)
POSTGRESQL = Product(
    _POSTGRESQL,
    longest_char=10_485_760,
    longest_varchar=10_485_760,
    greatest_precision=1_000,
    char="BPCHAR",
    long_text="TEXT",
    decimal="NUMERIC",
)
SQL_SERVER = Product(
    _SQL_SERVER,
    longest_char=4_000,
    longest_varchar=4_000,
    greatest_precision=38,
    char="NCHAR",
    varchar="NVARCHAR",
    long_text="NVARCHAR(MAX)",
    text_length="(LEN(CAST({} AS NVARCHAR(MAX)) + '.') - 1)",
    exact_text="{} COLLATE Latin1_General_BIN2",
)

# Keyed by the product name that JDBC reports.
PRODUCTS = {
    "Apache Derby": DERBY,
    "PostgreSQL": POSTGRESQL,
    "Microsoft SQL Server": SQL_SERVER,
}

# Fallback for unknown products, assuming only standard SQL and its string types.
STANDARD = Product(
    {},
    longest_char=254,
    longest_varchar=4_000,
    greatest_precision=31,
    text_length="CHAR_LENGTH({})",
)
