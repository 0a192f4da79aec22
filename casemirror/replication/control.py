"""Control tables: the manifest lists the tables to replicate, and the copy log records every load and deletion."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, struct
from pyspark.sql.types import StructType

from casemirror.session import run_concurrently
from casemirror.sources.store import StoredTable, TableStore
from casemirror.sources.tables import literal_rows
from casemirror.sources.targets import Change, CommitMetadata, Target
from casemirror.sources.upkeep import compact

CONTROL_SCHEMA = "control"

MANIFEST_COLUMNS = (
    "to_table string, to_schema string, from_schema string, from_table string, from_rows bigint, to_rows bigint, "
    "replace_table boolean, replace_keys boolean, replace_updated boolean, id_column string, "
    "last_update_datetime timestamp_ntz, copy_start_datetime timestamp_ntz"
)
RECORDED_COLUMNS = (
    "from_rows",
    "to_rows",
    "last_update_datetime",
    "copy_start_datetime",
)
LOG_COLUMNS = "table_name string, copy_rows bigint, copy_datetime timestamp_ntz"

# Maximum number of attempts for a control table write that conflicts with concurrent jobs.
WRITE_ATTEMPTS = 20


class CopyLog:
    """Log with one entry per load, including empty loads, and one with a negative row count per deletion."""

    def __init__(self, table: StoredTable):
        self.table = table

    def read(self) -> DataFrame:
        """Return all log entries, or an empty DataFrame if the log does not exist yet."""
        return (
            self.table.read()
            if self.table.exists()
            else literal_rows(self.table.spark, [], LOG_COLUMNS)
        )

    def catch_up(self, targets: Mapping[str, Target]) -> None:
        """Append entries for the timestamped target changes that have not been logged yet.

        Each target commits row counts together with each change, and the log stores a checkpoint per target.
        Every change is therefore logged exactly once, regardless of where a previous run was interrupted.
        """
        checkpoints = self.table.latest().progress
        entries, new_checkpoints = [], {}
        for name, target in targets.items():
            for change in target.changes_after(checkpoints.get(target.name, 0)):
                entries += _entries(name, change)
                new_checkpoints[target.name] = change.number
        if not entries:
            return
        entries_df = literal_rows(self.table.spark, entries, LOG_COLUMNS).coalesce(1)
        _retry_on_conflict(lambda: self.table.create(entries_df.schema))
        _retry_on_conflict(
            lambda: self.table.append(
                entries_df, CommitMetadata(progress=new_checkpoints)
            )
        )

    def compact(self, max_folders: int | None) -> None:
        """Compact the log if it spans more than `max_folders` folders."""
        _retry_on_conflict(lambda: compact(self.table, max_folders))


class ControlTables:
    """A store's manifest and copy log, shareable by jobs on different targets. Table names are case-insensitive."""

    def __init__(self, store: TableStore):
        self.manifest = store.table("table_list", CONTROL_SCHEMA)
        self.log = CopyLog(store.table("copy_log", CONTROL_SCHEMA))

    def list_tables(self, entries: DataFrame) -> None:
        """Overwrite the manifest with `entries`, which must have `to_table` and may have other manifest columns.

        Tables already in the manifest keep their row counts and timestamps if `entries` omits those columns.
        """
        schema = StructType.fromDDL(MANIFEST_COLUMNS)
        if unknown_columns := set(entries.columns) - set(schema.names):
            raise ValueError(
                f"The manifest has no column {', '.join(sorted(unknown_columns))}"
            )
        if self.manifest.exists():
            preserved_columns = [
                name for name in RECORDED_COLUMNS if name not in entries.columns
            ]
            entries = entries.join(
                self.manifest.read().select("to_table", *preserved_columns),
                "to_table",
                "left",
            )
        new_manifest = entries.withColumns(
            {name: lit(None) for name in schema.names if name not in entries.columns}
        )
        self.manifest.replace(
            new_manifest.select(
                [col(field.name).cast(field.dataType) for field in schema]
            )
        )

    def record(
        self,
        targets: Mapping[str, Target],
        source_counts: Mapping[str, int],
        now: datetime,
        started_at: datetime | None = None,
    ) -> None:
        """Update the copy log and manifest after the targets have changed."""
        updates = [
            lambda: self.log.catch_up(targets),
            lambda: self.update_manifest(targets, source_counts, now, started_at),
        ]
        run_concurrently(self.manifest.spark, lambda update: update(), updates)

    def update_manifest(
        self,
        targets: Mapping[str, Target],
        source_counts: Mapping[str, int],
        now: datetime,
        started_at: datetime | None = None,
    ) -> None:
        """Record the targets' row counts and update time, plus the source row counts and start time if provided."""
        rows = [
            (name.lower(), source_counts.get(name), target.row_count(), now, started_at)
            for name, target in targets.items()
        ]
        update_schema = StructType(
            [self.manifest.schema()[name] for name in ("to_table", *RECORDED_COLUMNS)]
        )
        updates = literal_rows(self.manifest.spark, rows, update_schema).select(
            struct("*").alias("new")
        )

        def apply_updates(manifest: DataFrame) -> DataFrame:
            joined = manifest.join(
                updates, lower("to_table") == col("new.to_table"), "left"
            )
            return joined.withColumns(
                {name: coalesce(f"new.{name}", name) for name in RECORDED_COLUMNS}
            ).drop("new")

        _retry_on_conflict(lambda: self.manifest.rewrite(apply_updates))


def _retry_on_conflict(write: Callable[[], object]) -> None:
    for attempts_left in reversed(range(WRITE_ATTEMPTS)):
        try:
            write()
            return
        except FileExistsError:
            if not attempts_left:
                raise


def _entries(table_name: str, change: Change) -> list[tuple[str, int, datetime]]:
    if change.at is None:
        return []
    changed_at = datetime.fromisoformat(change.at).replace(microsecond=0)
    deletion_entries = (
        [(table_name, -change.deleted, changed_at)] if change.deleted else []
    )
    load_entries = (
        [] if change.loaded is None else [(table_name, change.loaded, changed_at)]
    )
    return deletion_entries + load_entries
