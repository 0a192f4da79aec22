"""Profile text columns before replication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StringType

from casemirror.defaults import TEXT_LIMIT
from casemirror.functions.columns import named, sum_where
from casemirror.functions.text import unsafe_character_count
from casemirror.operators.stacking import union_by_name
from casemirror.sources.tables import Tables, literal_rows

# Values longer than this many bytes are replaced by their SHA-256 digest to avoid shuffling long free text.
MAX_SHUFFLED_LENGTH = 128


def profile_text(tables: Tables, limit: int = TEXT_LIMIT) -> DataFrame:
    """Profile each string column: nulls, distinct values, lengths, values over `limit` and sanitisation changes.

    Each table is scanned once. Duplicate values are aggregated before the shuffle.
    """
    columns = [
        (table, field.name)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]

    def unpivot(table: str) -> DataFrame:
        value_structs = [
            struct(lit(index).alias("column"), named(column).alias("value"))
            for index, (column_table, column) in enumerate(columns)
            if column_table == table
        ]
        return tables[table].select(inline(array(*value_structs)))

    table_names, column_names = map(list, zip(*columns, strict=True))
    unpivoted = union_by_name(map(unpivot, dict.fromkeys(table_names)))
    stats = _compute_value_stats(unpivoted)
    zero_counts = literal_rows(
        stats.sparkSession,
        [(i, 0) for i in range(len(columns))],
        "column int, rows bigint",
    )
    value = col("value")
    length = col("length")
    unsafe_count = col("unsafe")
    return (
        union_by_name([stats, zero_counts])
        .groupBy(
            get(lit(table_names), "column").alias("table_name"),
            get(lit(column_names), "column").alias("column_name"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(value.isNull(), "rows").alias("null_values"),
            sum_where(length == 0, "rows").alias("empty_values"),
            count(value).alias("distinct_values"),
            F.max(length).alias("max_length"),
            sum_where(length > limit, "rows").alias(f"over_{limit}"),
            sum_where(unsafe_count > 0, "rows").alias("values_changed"),
            sum_where(unsafe_count > 0, unsafe_count * col("rows")).alias(
                "characters_changed"
            ),
        )
    )


def _compute_value_stats(unpivoted: DataFrame) -> DataFrame:
    """Return one row per column and distinct value, with its `rows` count, `length` and `unsafe` character count.

    Metrics are computed before hashing for long values, and once after the shuffle for short values.
    """
    value = col("value")
    is_long = octet_length(value) > MAX_SHUFFLED_LENGTH
    metrics = {"length": F.length(value), "unsafe": unsafe_character_count(value)}
    return (
        unpivoted.withColumns(
            {name: when(is_long, metric) for name, metric in metrics.items()}
        )
        .groupBy(
            "column",
            when(is_long, sha2(value, 256)).otherwise(value).alias("value"),
            *metrics,
        )
        .agg(count("*").alias("rows"))
        .withColumns({name: coalesce(name, metric) for name, metric in metrics.items()})
    )
