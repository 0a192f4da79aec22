"""Interfaces for replication targets, backed by either a folder or a database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemirror.operators.key_sets import KeySet


class RowCountError(RuntimeError):
    """Raised when a replica's row count does not match its source."""


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata that a writer commits with a change.

    `at` is the change's timestamp in the copy log. `progress` holds counters, such as a stream's batch ID,
    that a stored table persists so that a restarted writer can tell what it has already committed.
    """

    at: datetime | None = None
    progress: Mapping[str, int] = field(default_factory=dict)


EMPTY_COMMIT_METADATA = CommitMetadata()


@dataclass(frozen=True)
class Change:
    """A committed change, numbered from 1. `loaded` is None if delete-only; `at` is its metadata's ISO timestamp."""

    number: int = 0
    deleted: int = 0
    loaded: int | None = None
    at: str | None = None


class Target(Protocol):
    """A replica of one table. Each change is committed atomically with its change record."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        """Return whether the table exists."""

    def schema(self) -> StructType:
        """Return the table schema."""

    def has_columns(self, schema: StructType) -> bool:
        """Return whether the table exists with the column names and types that `schema` maps to in this target."""

    def row_count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""

    def read(self) -> DataFrame:
        """Read the current rows."""

    def key_counts(self, keys: Sequence[str], folder: str) -> DataFrame:
        """Return key counts for `find_count_mismatches_by_digest`, materializing expensive reads in `folder`."""

    def replace(
        self,
        rows: DataFrame,
        stamp: CommitMetadata = EMPTY_COMMIT_METADATA,
        *,
        merge_column: str | None = None
    ) -> Change:
        """Replace the schema and rows. The target may optimize its layout for later merges on `merge_column`."""

    def append(
        self,
        rows: DataFrame,
        stamp: CommitMetadata = EMPTY_COMMIT_METADATA,
        batch_rows: int | None = None,
    ) -> Change:
        """Append rows by column name, in batches of at most `batch_rows`."""

    def merge(
        self,
        keys: KeySet,
        incoming: DataFrame | None = None,
        stamp: CommitMetadata = EMPTY_COMMIT_METADATA,
    ) -> Change:
        """Delete all rows matching `keys` and insert `incoming`."""

    def record_empty_load(self, stamp: CommitMetadata) -> Change:
        """Record a load that found no changes."""

    def last_change(self) -> int:
        """Return the latest change number, or 0 if there are no changes."""

    def changes_after(self, number: int) -> Sequence[Change]:
        """Return the changes after change `number`, oldest first."""


class Targets(Protocol):
    """A catalog of replication targets, looked up by name."""

    spark: SparkSession

    def table(self, name: str, schema: str | None = None) -> Target:
        """Return a handle to the named target, which may not exist yet. Names are case-insensitive."""
