"""Pack many short string columns into one column to reduce shuffle size.

A shuffled row stores an offset-and-length word for every string, and these words compress poorly. For short,
repetitive strings, this overhead is a large fraction of the shuffled bytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json

from casemirror.functions.columns import named
from casemirror.session import fits_broadcast

PACKED_COLUMN = "_bundle"

# Parse strings of any length, and fail on an unparsable value instead of returning null.
READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


class PackedColumns:
    """Packs `column_names` into one JSON column. `rows` is the result, and `columns` lists the columns holding them.

    Packing costs CPU time, so a DataFrame within the broadcast threshold is left unchanged. Spark cannot estimate the
    size of a join result, so in that case pass the table it derives from as `origin`.
    """

    def __init__(
        self, df: DataFrame, *column_names: str, origin: DataFrame | None = None
    ):
        self.rows = df
        self.columns = column_names
        self._names = column_names
        self._type = None
        if not fits_broadcast(df if origin is None else origin):
            struct_col = struct(
                *[
                    named(name).alias(str(index))
                    for index, name in enumerate(column_names)
                ]
            )
            self._type = df.select(struct_col).schema[0].dataType
            self.rows = df.withColumn(PACKED_COLUMN, to_json(struct_col)).drop(
                *column_names
            )
            self.columns = (PACKED_COLUMN,)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the original columns on a DataFrame derived from `rows`, preserving row order."""
        if self._type is None:
            return df
        parsed_df = df.withColumn(
            PACKED_COLUMN, from_json(PACKED_COLUMN, self._type, READ_OPTIONS)
        )
        unpacked_cols = {
            name: col(PACKED_COLUMN)[str(index)]
            for index, name in enumerate(self._names)
        }
        return parsed_df.withColumns(unpacked_cols).drop(PACKED_COLUMN)
