"""Refresh strategies for a single target table. All loaded text is sanitised, and each change is atomic."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from casemirror.defaults import BATCH_ROWS
from casemirror.functions.columns import named, row_hash
from casemirror.functions.text import sanitize_text
from casemirror.operators.differences import find_count_mismatches, find_missing_keys
from casemirror.operators.digests import (
    first_integer_key,
    to_key_counts,
    find_count_mismatches_by_digest,
)
from casemirror.operators.key_sets import KeySet, key_set
from casemirror.plans.changes import ChangeFinder
from casemirror.scratch import materialize, scratch_folder
from casemirror.session import run_concurrently
from casemirror.sources.database import Database
from casemirror.sources.tables import Tables
from casemirror.sources.targets import (
    EMPTY_COMMIT_METADATA,
    Change,
    CommitMetadata,
    Target,
)


class SourceTable(NamedTuple):
    """A reference to a named source table. Counts and key filters are pushed down to databases; files are scanned."""

    tables: Tables
    name: str

    def key_counts(self, key_cols: Sequence[str], folder: str) -> DataFrame:
        """Return the unsanitised keys with their row counts. Database results are materialised in `folder`."""
        if isinstance(self.tables, Database):
            return materialize(self.tables.key_counts(self.name, key_cols), folder)
        return to_key_counts(self.tables[self.name], key_cols)

    def rows_of(self, keys: KeySet) -> DataFrame:
        """Return a superset of the rows matching `keys`."""
        return (
            self.tables.read_keys(self.name, keys)
            if isinstance(self.tables, Database)
            else self.tables[self.name]
        )


def rebuild(
    source: DataFrame,
    target: Target,
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
    merge_column: str | None = None,
) -> Change:
    """Overwrite the target with the source's rows and schema.

    `merge_column` is the merge key for later refreshes, or its first column if the key is composite.
    """
    return target.replace(sanitize_text(source), metadata, merge_column=merge_column)


def schema_changed(source: DataFrame, target: Target) -> bool:
    """Return whether the target is missing or its column names or types differ from the source."""
    return not target.has_columns(source.schema)


def rebuild_if_schema_changed(
    source: DataFrame, target: Target, metadata: CommitMetadata = EMPTY_COMMIT_METADATA
) -> bool:
    """Rebuild the target if its schema differs from the source, and return whether it was rebuilt."""
    changed = schema_changed(source, target)
    if changed:
        rebuild(source, target, metadata)
    return changed


def reload_keys(
    source: DataFrame | SourceTable,
    target: Target,
    keys: DataFrame,
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
) -> Change:
    """Replace the target rows for the given keys with the source rows, covering inserts, updates and deletes.

    Keys are sanitised before comparison, to match how the target stores them. No data is written if `keys` is empty.
    """
    return _reload(_as_source_table(source), target, sanitize_text(keys), metadata)


def refresh_changed(
    source: DataFrame,
    target: Target,
    find_changes: ChangeFinder,
    cutoff: datetime | None,
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
) -> Change:
    """Reload the keys that changed since the cutoff. Without a cutoff the changes are unknown, so do a full refresh."""
    if cutoff is None:
        return rebuild(source, target, metadata)
    return reload_keys(source, target, find_changes(cutoff), metadata)


def reconcile(
    source: DataFrame | SourceTable,
    target: Target,
    key_cols: Sequence[str],
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
) -> Change:
    """Reload every key whose row counts differ. This needs no change feed, but does not detect changed values.

    Only key columns are compared, starting with their digests. The comparison also yields the number of rows to
    delete, so they are recounted only if a concurrent writer has modified the target.
    """
    source = _as_source_table(source)
    baseline_version = target.last_change()
    with scratch_folder(target.spark) as scratch:
        source_counts, target_counts = run_concurrently(
            target.spark,
            lambda table: table.key_counts(key_cols, scratch),
            (source, target),
        )
        mismatches = find_count_mismatches_by_digest(
            sanitize_text(source_counts),
            target_counts,
            id_column=first_integer_key(source_counts),
        )
        return _reload(source, target, mismatches, metadata, baseline_version)


def repair(
    source: DataFrame,
    target: Target,
    key_cols: Sequence[str],
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
) -> Change:
    """Like `reconcile`, but also detect changed values using row hashes. Reads all columns of both tables."""
    hashed_dfs = (
        df.withColumn("_hash", row_hash(source.schema))
        for df in (sanitize_text(source), target.read())
    )
    return reload_keys(
        source,
        target,
        find_count_mismatches(*hashed_dfs, [*key_cols, "_hash"]).drop("_hash"),
        metadata,
    )


def purge(
    target: Target, keys: DataFrame, metadata: CommitMetadata = EMPTY_COMMIT_METADATA
) -> Change:
    """Delete every target row that matches a row of `keys`."""
    with key_set(sanitize_text(keys)) as keys_to_delete:
        return target.merge(keys_to_delete, stamp=metadata)


def append_missing(
    source: DataFrame,
    target: Target,
    key_col: str,
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
    batch_rows: int = BATCH_ROWS,
) -> Change:
    """Append the source rows whose key is missing from the target, in batches of at most `batch_rows` rows.

    Only the key column is read to find the missing keys. No data is written if there are none.
    """
    with key_set(
        find_missing_keys(
            sanitize_text(source.select(named(key_col))), target.read(), [key_col]
        )
    ) as missing_keys:
        if not missing_keys.size:
            return target.record_empty_load(metadata)
        return target.append(_rows_to_load(source, missing_keys), metadata, batch_rows)


def _as_source_table(source: DataFrame | SourceTable) -> SourceTable:
    return (
        SourceTable({"source": source}, "source")
        if isinstance(source, DataFrame)
        else source
    )


def _reload(
    source: SourceTable,
    target: Target,
    keys: DataFrame,
    metadata: CommitMetadata,
    baseline_version: int | None = None,
) -> Change:
    with key_set(keys, baseline_version) as changed_keys:
        if not changed_keys.size:
            return target.record_empty_load(metadata)
        return target.merge(
            changed_keys,
            _rows_to_load(source.rows_of(changed_keys), changed_keys),
            metadata,
        )


def _rows_to_load(source: DataFrame, keys: KeySet) -> DataFrame:
    """Return the sanitised source rows matching `keys`, shuffled once to avoid writing a small file per scan task.

    If the key set is too large to broadcast, the join already provides that shuffle.
    """
    matched_df = keys.matching(sanitize_text(source))
    return matched_df if keys.is_large else matched_df.hint("rebalance")
