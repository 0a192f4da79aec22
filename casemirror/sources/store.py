"""Versioned tables with atomic replace, append and merge, built on Spark's file writers.

Spark cannot update Parquet in place, and overwriting a folder deletes it before the new data is committed.
Each change therefore writes its added rows and deleted keys to new folders, then commits a small version record,
`_versions/<N>.json`, listing all the table's folders. The highest version is the current state. A failed write has
no record and is never read. Nothing is overwritten or removed, and `upkeep.compact` keeps the folder list short.
"""

import json
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull
from pyspark.sql.types import StructType

from casemirror.files import Folder
from casemirror.functions.columns import observe_metrics
from casemirror.operators.digests import ROW_COUNT_COLUMN, to_key_counts
from casemirror.operators.key_sets import KeySet
from casemirror.session import fits_broadcast, run_concurrently
from casemirror.sources.buckets import CROWDED, EVEN, write_buckets
from casemirror.sources.formats import detect_format, file_uris, read_files, write_files
from casemirror.sources.layers import Contents, Layer
from casemirror.sources.schemas import enforce_schema, same_columns
from casemirror.sources.tables import Tables
from casemirror.sources.targets import (
    EMPTY_COMMIT_METADATA,
    Change,
    RowCountError,
    CommitMetadata,
)


@dataclass(frozen=True)
class Version(Change):
    """A committed change and the resulting table state. `contents` is None if the table does not exist."""

    contents: Contents | None = None
    progress: Mapping[str, int] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        """The table's row count after this change."""
        return self.contents.rows if self.contents else 0


class StoredTable:
    """A table in its own folder, with optimistic concurrency: a second commit on the same base version fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.name = self.path.rpartition("/")[2]
        self._last_seen = Version()

    def latest(self) -> Version:
        """Return the latest version, or an empty one if there is none. Only the first call lists version records."""
        cached = self._last_seen
        number = cached.number or int(
            (self.folder.last_name("_versions/*.json") or "0").removesuffix(".json")
        )
        while self.folder.has(_version_record_path(number + 1)):
            number += 1
        if number != cached.number:
            cached = self._last_seen = self._version(number)
        return cached

    def last_change(self) -> int:
        """Return the latest version number, or 0 if the table has never been written."""
        return self.latest().number

    def changes_after(self, number: int) -> list[Version]:
        """Return the versions after version `number`, oldest first."""
        return [self._version(n) for n in range(number + 1, self.latest().number + 1)]

    def exists(self) -> bool:
        """Return whether the table has been written and not dropped since."""
        return self.latest().contents is not None

    def contents(self) -> Contents:
        """Return the current layers, schema and row count. Raise if the table does not exist."""
        return self._required(self.latest())

    def schema(self) -> StructType:
        """Return the table schema."""
        return self.contents().schema

    def has_columns(self, schema: StructType) -> bool:
        """Return whether the table exists and its column names and types match `schema`."""
        return self.exists() and same_columns(schema, self.schema())

    def row_count(self) -> int:
        """Return the row count without scanning data, or 0 if the table does not exist."""
        return self.latest().rows

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not affect the returned DataFrame."""
        return self.contents().read(self.spark)

    def key_counts(self, keys: Sequence[str], folder: str) -> DataFrame:
        """Return the key columns with a count of 1 per row. They are scanned in place, so `folder` is unused."""
        return to_key_counts(self.read(), keys)

    def read_since(self, counter: str, min_value: int) -> DataFrame:
        """Read the table, skipping files committed while the monotonic progress `counter` was below `min_value`."""
        latest = self.latest()
        contents = self._required(latest)
        numbers = range(1, latest.number + 1)
        cutoff_number = bisect_left(
            numbers,
            min_value,
            key=lambda n: self._version(n).progress.get(counter, -math.inf),
        )
        cutoff_contents = (
            self._version(cutoff_number).contents if cutoff_number else None
        )
        skipped_layers = set(cutoff_contents.layers if cutoff_contents else ())
        new_layers = tuple(
            layer for layer in contents.layers if layer not in skipped_layers
        )
        return replace(contents, layers=new_layers).read(self.spark)

    def create(self, schema: StructType, overwrite: bool = False) -> None:
        """Create an empty table with `schema`. An existing table is kept unless `overwrite` is set."""
        base = self.latest()
        if overwrite or base.contents is None:
            self._commit(
                base, Contents((), schema.toNullable().json(), 0), base.rows, 0
            )

    def drop(self) -> None:
        """Drop the table if it exists."""
        base = self.latest()
        if base.contents is not None:
            self._commit(base, None, base.rows, None)

    def adopt(
        self,
        path: str,
        schema: StructType | None = None,
        merge_column: str | None = None,
    ) -> Version:
        """Register existing files as the table's contents. They are read in place and never modified.

        A partitioned folder is copied instead, because its data files lack the partition columns. A large table with
        a `merge_column` is also copied, into buckets: shuffling once here avoids a shuffle on every later read.
        """
        root = Folder(self.spark, path).path
        file_format = detect_format(self.spark, [root])
        df = read_files(self.spark, [root], file_format, schema)
        is_partitioned = any(
            "=" in unquote(uri).removeprefix(root) for uri in file_uris(df)
        )
        if is_partitioned or (merge_column and not fits_broadcast(df)):
            return self.replace(df, merge_column=merge_column)
        return self.replace(
            Contents((Layer(root),), df.schema.json(), df.count(), file_format)
        )

    def replace(
        self,
        rows: DataFrame | Contents,
        stamp: CommitMetadata = EMPTY_COMMIT_METADATA,
        file_format: str = "parquet",
        expected_rows: int | None = None,
        merge_column: str | None = None,
    ) -> Version:
        """Replace the table's schema and rows with a DataFrame or previously written files.

        If `expected_rows` is set, the files are read back first, and a count mismatch raises without changing the
        table. Set `merge_column` to a high-cardinality key that later merges will match on to write a large table
        as Parquet bucketed by that column.
        """
        base = self.latest()
        if isinstance(rows, Contents):
            written = rows
        else:
            written = self._write_buckets(rows, merge_column, rows) or self._write(
                rows, file_format
            )
        if (
            expected_rows is not None
            and (actual_rows := written.read(self.spark).count()) != expected_rows
        ):
            raise RowCountError(
                f"Wrote {actual_rows} rows to {self.path} instead of {expected_rows}"
            )
        return self._commit(base, written, base.rows, written.rows, stamp)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        stamp: CommitMetadata = EMPTY_COMMIT_METADATA,
    ) -> Version:
        """Rewrite the table by applying `transform` to its rows. Fail rather than overwrite a concurrent commit."""
        base = self.latest()
        written = self._write(transform(self._required(base).read(self.spark)))
        return self._commit(base, written, base.rows, written.rows, stamp)

    def fold(self) -> Version:
        """Compact the table into one folder, bucketed if the table is large and receives merges."""
        base = self.latest()
        contents = self._required(base)
        df = contents.read(self.spark)
        data_contents = replace(
            contents,
            layers=tuple(layer for layer in contents.layers if not layer.key_columns),
        )
        bucketed = self._write_buckets(
            df, contents.merge_column, data_contents.read(self.spark)
        )
        written = bucketed or self._write(df.hint("rebalance"))
        return self._commit(base, written, base.rows, written.rows)

    def append(
        self,
        rows: DataFrame | Contents,
        stamp: CommitMetadata = EMPTY_COMMIT_METADATA,
        batch_rows: int | None = None,
    ) -> Version:
        """Append previously written files, or a DataFrame by column name with at most `batch_rows` rows per file."""
        base = self.latest()
        current = self._columnar(base)
        added = (
            rows
            if isinstance(rows, Contents)
            else self._write(enforce_schema(rows, current.schema), file_rows=batch_rows)
        )
        updated = replace(
            current,
            layers=current.layers + added.layers,
            rows=current.rows + added.rows,
        )
        return self._commit(
            base, updated if added.rows else current, 0, added.rows, stamp
        )

    def record_empty_load(self, stamp: CommitMetadata) -> Version:
        """Record a load that found no changes. No data is written."""
        base = self.latest()
        return self._commit(base, self._required(base), 0, 0, stamp)

    def merge(
        self,
        keys: KeySet,
        incoming: DataFrame | None = None,
        stamp: CommitMetadata = EMPTY_COMMIT_METADATA,
    ) -> Version:
        """Delete all rows matching `keys` and insert `incoming` in a single commit.

        Only `incoming` and the keys matching existing rows are written, so new keys add no read overhead. Unless the
        keys were counted against the current version, they are looked up in the key columns of the candidate buckets.
        """
        base = self.latest()
        current = self._columnar(base)
        has_current_counts = keys.held_after == base.number
        tasks = (
            lambda: self._write_keys(
                keys.held
                if has_current_counts
                else keys.held_in(current.read(self.spark))
            ),
            lambda: (
                None
                if incoming is None
                else self._write(enforce_schema(incoming, current.schema))
            ),
        )
        (delete_layer, deleted), added = run_concurrently(
            self.spark, lambda task: task(), tasks
        )
        loaded = added.rows if added else None
        layers = (
            current.layers
            + ((delete_layer,) if deleted else ())
            + (added.layers if loaded else ())
        )
        updated = replace(
            current, layers=layers, rows=current.rows - deleted + (loaded or 0)
        )
        return self._commit(base, updated, deleted, loaded, stamp)

    def new_folder_name(self) -> str:
        """Generate a unique folder name for the next version's files."""
        return f"v{self.latest().number + 1:06d}-{uuid4().hex[:12]}"

    def _write(
        self, df: DataFrame, file_format: str = "parquet", file_rows: int | None = None
    ) -> Contents:
        path = self.folder.path_of(self.new_folder_name())
        row_count = write_files(df, path, file_format, file_rows)
        return Contents(
            (Layer(path),), df.schema.toNullable().json(), row_count, file_format
        )

    def _write_keys(self, key_counts_df: DataFrame) -> tuple[Layer, int]:
        """Write a delete layer for the keys and return it with the sum of their `ROW_COUNT_COLUMN`."""
        observed_df, observation = observe_metrics(
            key_counts_df, rows=zeroifnull(F.sum(ROW_COUNT_COLUMN))
        )
        keys_df = observed_df.drop(ROW_COUNT_COLUMN)
        return (
            Layer(*self._write(keys_df).paths, keys_df.schema.toNullable().toDDL()),
            observation.get["rows"],
        )

    def _write_buckets(
        self, df: DataFrame, column: str | None, source_df: DataFrame
    ) -> Contents | None:
        """Write `df` bucketed by `column`. Return None if `column` is None or `source_df` fits in a broadcast."""
        if column is None or fits_broadcast(source_df):
            return None
        path = self.folder.path_of(self.new_folder_name())
        bucketed_rows, buckets, skewed_rows = write_buckets(df, path, column, source_df)
        counts = {
            Layer(f"{path}/{EVEN}", None, column, buckets): bucketed_rows,
            Layer(f"{path}/{CROWDED}"): skewed_rows,
        }
        return Contents(
            tuple(filter(counts.get, counts)),
            df.schema.toNullable().json(),
            sum(counts.values()),
        )

    def _commit(
        self,
        base: Version,
        contents: Contents | None,
        deleted: int,
        loaded: int | None,
        stamp: CommitMetadata = EMPTY_COMMIT_METADATA,
    ) -> Version:
        timestamp = stamp.at.isoformat() if stamp.at else None
        version = Version(
            base.number + 1,
            deleted,
            loaded,
            timestamp,
            contents,
            {**base.progress, **stamp.progress},
        )
        self.folder.create_text(
            _version_record_path(version.number), json.dumps(asdict(version))
        )
        return version

    def _version(self, number: int) -> Version:
        record = json.loads(self.folder.read_text(_version_record_path(number)))
        if contents := record["contents"]:
            record["contents"] = Contents(
                **{**contents, "layers": tuple(map(Layer._make, contents["layers"]))}
            )
        return Version(**record)

    def _required(self, version: Version) -> Contents:
        if version.contents is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return version.contents

    def _columnar(self, version: Version) -> Contents:
        contents = self._required(version)
        if contents.file_format != "parquet":
            raise ValueError(
                f"{self.path} is stored as {contents.file_format}; convert it before changing rows"
            )
        return contents


class TableStore:
    """A folder of stored tables. Schema and table names are case-insensitive."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str, schema: str | None = None) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        parts = [name] if schema is None else [schema, name]
        return StoredTable(
            self.spark, f"{self.path}/{'.'.join(map(_escape_name, parts))}"
        )

    def tables(self) -> list[StoredTable]:
        """List all tables with a folder in the store, including dropped tables."""
        return [
            StoredTable(self.spark, f"{self.path}/{name}")
            for name in Folder(self.spark, self.path).names()
        ]


class StoredSchema(Tables):
    """One schema of a store exposed as source tables, so reports can be served from the replicas."""

    def __init__(self, store: TableStore, schema: str):
        self._store = store
        self._schema = schema

    def __getitem__(self, name: str) -> DataFrame:
        table = self._store.table(name, self._schema)
        if not table.exists():
            raise KeyError(f"No table at {table.path}")
        return table.read()

    def __iter__(self) -> Iterator[str]:
        prefix = f"{_escape_name(self._schema)}."
        tables = (
            table
            for table in self._store.tables()
            if table.name.startswith(prefix) and table.exists()
        )
        return (_unescape_name(table.name.removeprefix(prefix)) for table in tables)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def write_split(
    df: DataFrame, condition: Column, passed: StoredTable, failed: StoredTable
) -> list[Contents]:
    """Split `df` in one pass, writing rows that satisfy `condition` under `passed` and the rest under `failed`.

    Return the written contents for `passed` and `failed`. Neither table changes until the caller commits them.
    """
    labeled_df, observation = observe_metrics(
        df.withColumn("outcome", when(condition, "passed").otherwise("failed")),
        **{
            outcome: count_if(col("outcome") == outcome)
            for outcome in ("passed", "failed")
        },
    )
    splits = []
    with passed.folder.temporary_folder() as path:
        staging = Folder(passed.spark, f"{path}/rows")
        labeled_df.write.partitionBy("outcome").parquet(staging.path)
        for outcome, table in (("passed", passed), ("failed", failed)):
            name = table.new_folder_name()
            staging.create(f"outcome={outcome}")
            staging.move(f"outcome={outcome}", name, table.folder)
            schema_json = df.schema.toNullable().json()
            splits.append(
                Contents(
                    (Layer(table.folder.path_of(name)),),
                    schema_json,
                    observation.get[outcome],
                )
            )
    return splits


def _version_record_path(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _escape_name(name: str) -> str:
    """Escape a name from a manifest to prevent path traversal and invalid file names."""
    return (
        re.sub(
            r"[^a-z0-9_-]|^_", lambda match: f"~{ord(match.group()):x}~", name.lower()
        )
        or "~"
    )


def _unescape_name(escaped_name: str) -> str:
    return re.sub(
        r"~([0-9a-f]+)~", lambda match: chr(int(match.group(1), 16)), escaped_name
    )
