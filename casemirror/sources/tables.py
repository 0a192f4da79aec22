"""Access source tables by name."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemirror.files import Folder, escape_glob
from casemirror.operators.stacking import union_by_name

# Job inputs keyed by lowercase table name, backed by a folder, a database or a plain dict of DataFrames.
Tables = Mapping[str, DataFrame]

SUFFIX = ".parquet"


class FolderTables(Tables):
    """Tables stored as `NAME.parquet` in one folder. Names are case-insensitive and reads are not cached."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def path_of(self, name: str) -> str:
        """Return the path of the named table."""
        entry = (
            name + SUFFIX
            if self._folder.has(name + SUFFIX)
            else self._entries().get(name.lower())
        )
        if entry is None:
            raise KeyError(f"No table {name!r} in {self._folder.path}")
        return self._folder.path_of(entry)

    def row_count(self, name: str) -> int:
        """Return a table's row count from its Parquet footers."""
        return self.row_counts([name])[0]

    def row_counts(self, names: Sequence[str]) -> list[int]:
        """Return the row counts of one or more tables using a single query over their Parquet footers."""
        reader = self._folder.spark.read.schema(StructType())
        scans = [reader.parquet(escape_glob(self.path_of(name))) for name in names]
        union_df = union_by_name(
            scan.select(lit(index).alias("table")) for index, scan in enumerate(scans)
        )
        counts = dict(union_df.groupBy("table").count().collect())
        return [counts.get(index, 0) for index in range(len(names))]

    def __getitem__(self, name: str) -> DataFrame:
        return self._folder.spark.read.parquet(escape_glob(self.path_of(name)))

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries())

    def __len__(self) -> int:
        return len(self._entries())

    def _entries(self) -> dict[str, str]:
        return {
            name.removesuffix(SUFFIX).lower(): name
            for name in self._folder.names()
            if name.endswith(SUFFIX)
        }


def row_count(tables: Tables, name: str) -> int:
    """Return a table's row count, using the source's own `row_count` when available to avoid a scan."""
    return (
        tables.row_count(name) if hasattr(tables, "row_count") else tables[name].count()
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of control rows. Arrow avoids Python workers and provides exact size statistics."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
