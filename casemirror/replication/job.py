"""The replication job: sync every table in the manifest, repeating until source and target row counts match."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lower

from casemirror.functions.times import lookback_cutoff
from casemirror.plans.changes import build_change_finder, choose_tracking_column
from casemirror.plans.keys import SourceLayout, key_columns
from casemirror.plans.strategy import CHANGED, FULL, SKIP, Thresholds, choose_strategy
from casemirror.plans.watermarks import get_last_copy_times
from casemirror.replication import refresh
from casemirror.replication.columnar import ensure_columnar
from casemirror.replication.control import ControlTables
from casemirror.session import Result, run_concurrently
from casemirror.sources.store import StoredTable
from casemirror.sources.tables import FolderTables, Tables, literal_rows, row_count
from casemirror.sources.targets import Change, CommitMetadata, Target, Targets
from casemirror.sources.upkeep import MAX_FOLDERS, compact_if_needed

logger = logging.getLogger(__name__)

# Schema of the per-table input to the strategy rules.
STATE_COLUMNS = (
    "to_table string, to_rows bigint, replace_table boolean, replace_keys boolean, replace_updated boolean, "
    "last_update_datetime timestamp_ntz, last_copy timestamp_ntz, pass_number int, schemas_differ boolean, "
    "counts_differ boolean"
)

# Maximum number of file-based tables counted in a single query.
COUNT_BATCH_SIZE = 64


class Step(NamedTuple):
    """The result of one pass over one table: the change, the merge keys used, and the resulting row counts."""

    to_table: str
    pass_number: int
    started_at: datetime
    strategy: str
    matched_on: Sequence[str]
    change: Change
    from_rows: int
    to_rows: int

    @property
    def rows_deleted(self) -> int:
        """Number of rows deleted from the target in this pass."""
        return self.change.deleted

    @property
    def rows_loaded(self) -> int:
        """Number of rows loaded into the target in this pass."""
        return self.change.loaded or 0

    def __str__(self) -> str:
        return (
            f"{self.to_table}, pass {self.pass_number}, {self.strategy}: {self.rows_deleted} rows deleted and "
            f"{self.rows_loaded} loaded; the copy has {self.to_rows} rows and the source {self.from_rows}"
        )


@dataclass(frozen=True)
class RunReport:
    """A run's initial manifest entries, its steps, and the tables whose counts still differed after the last pass."""

    entries: list[Row]
    steps: list[Step]
    still_differing: list[str]


class ReplicationError(RuntimeError):
    """Raised when some tables fail to replicate. The rest are replicated and recorded in the log and manifest."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{table}: {error}" for table, error in failures.items())
        )
        self.failures = failures


class _State(NamedTuple):
    """A table's state from the manifest and log. Read once per run, then kept in sync with them in memory."""

    to_table: str
    to_rows: int | None
    replace_table: bool | None
    replace_keys: bool | None
    replace_updated: bool | None
    last_update_datetime: datetime | None
    last_copy: datetime | None

    def after(self, step: Step, logged_at: datetime) -> "_State":
        """Return the updated state after `step` has been recorded."""
        last_copy = (
            max(self.last_copy or logged_at, logged_at)
            if step.rows_loaded
            else self.last_copy
        )
        return self._replace(
            to_rows=step.to_rows,
            last_update_datetime=step.started_at,
            last_copy=last_copy,
        )


@dataclass
class _Run:
    started: datetime
    states: dict[str, _State]
    steps: list[Step] = field(default_factory=list)
    source_rows: dict[str, int] = field(default_factory=dict)
    failures: dict[str, Exception] = field(default_factory=dict)


class _Comparison(NamedTuple):
    source: DataFrame
    schemas_differ: bool
    target_rows: int


@dataclass(frozen=True)
class Replication:
    """Replicates the manifest's tables from `sources`, keyed by source schema, into `store`, a folder or a database.

    Manifest entries for other schemas are skipped, as are those whose source table is not in `only`, if set.
    `clock` returns the wall-clock time in the time zone of the source's audit feed. All state is persisted in the
    store and the control tables, so an interrupted run can be resumed by rerunning it. A run ends by compacting
    the targets and the log if they span more than `max_folders` folders, along with any targets that need bucketing.
    Set `max_folders` to None to leave compaction to `upkeep.compact`.
    """

    sources: Mapping[str, Tables]
    store: Targets
    control: ControlTables
    thresholds: Thresholds = field(default_factory=Thresholds)
    clock: Callable[[], datetime] = datetime.now
    layout: SourceLayout = field(default_factory=SourceLayout)
    only: Collection[str] | None = None
    tables_at_once: int = 8
    max_folders: int | None = MAX_FOLDERS

    def run(self) -> RunReport:
        """Run passes until all row counts match or the pass limit is reached."""
        pending = entries = self.entries()
        self.control.log.catch_up(self._targets(pending))
        run = _Run(self.clock(), self._states(entries))
        for pass_number in range(1, self.thresholds.max_passes + 1):
            if pending:
                pending = self._run_pass(run, pending, pass_number)
        self._attempt(run, self._compact, entries)
        self.control.log.compact(self.max_folders)

        mismatched_tables = [entry.to_table for entry in pending]
        if mismatched_tables:
            logger.warning(
                "Row counts still differ after the last pass: %s",
                ", ".join(mismatched_tables),
            )
        if run.failures:
            raise ReplicationError(run.failures) from next(iter(run.failures.values()))
        return RunReport(entries, run.steps, mismatched_tables)

    def recount(self) -> None:
        """Update the manifest with the current source and target row counts, without copying any data."""
        entries = self.entries()
        self.control.update_manifest(
            self._targets(entries), self._source_counts(entries), self.clock()
        )

    def is_selected(self) -> Column:
        """Return the predicate that selects the manifest entries this job replicates."""
        predicate = col("from_schema").isin(list(self.sources))
        if self.only is not None:
            predicate &= lower("from_table").isin([name.lower() for name in self.only])
        return predicate

    def entries(self) -> list[Row]:
        """Collect the selected manifest entries. There is one per table, and each table needs its own Spark jobs."""
        if not self.control.manifest.exists():
            raise FileNotFoundError(
                f"No manifest at {self.control.manifest.path}: list the tables to copy first"
            )
        entries = sorted(
            self.control.manifest.read().filter(self.is_selected()).collect(),
            key=lambda row: row.to_table,
        )
        duplicates = [
            name
            for name, count in Counter(
                entry.to_table.lower() for entry in entries
            ).items()
            if count > 1
        ]
        if duplicates:
            raise ValueError(
                f"The manifest lists these targets more than once: {', '.join(duplicates)}"
            )
        return entries

    def source(self, entry: Row) -> DataFrame:
        """Return the current contents of a manifest entry's source table."""
        return self.sources[entry.from_schema][entry.from_table.lower()]

    def target(self, entry: Row) -> Target:
        """Return a manifest entry's target table."""
        return self.store.table(entry.to_table, entry.to_schema)

    def _states(self, entries: Sequence[Row]) -> dict[str, _State]:
        copy_times = get_last_copy_times(
            self.control.log.read(), [entry.to_table for entry in entries]
        )
        manifest_fields = _State._fields[:-1]
        return {
            entry.to_table: _State(
                *[entry[name] for name in manifest_fields], copy_times[entry.to_table]
            )
            for entry in entries
        }

    def _run_pass(
        self, run: _Run, entries: Sequence[Row], pass_number: int
    ) -> list[Row]:
        """Compare, plan, copy and record the tables, and return the entries whose row counts still differ."""
        now = self.clock()
        # Reuse the source counts taken at the end of the previous pass.
        self._count(
            run, [entry for entry in entries if entry.to_table not in run.source_rows]
        )
        comparisons = self._attempt(run, self._compare, entries)
        plans = self._plan(run, comparisons, pass_number, now)

        def copy_table(entry: Row) -> tuple[list[str], Change, int]:
            # Log all changes with the run's start time. A later time would advance the watermark past
            # source updates that a key-based pass does not pick up.
            outcome = self._apply(
                entry,
                plans[entry.to_table],
                comparisons[entry.to_table].source,
                CommitMetadata(run.started),
            )
            return *outcome, self.target(entry).row_count()

        copy_results = self._attempt(run, copy_table, entries)
        # Recount the sources so that rows written during this pass trigger another one.
        self._count(run, entries)
        copied = [entry for entry in entries if entry.to_table not in run.failures]
        for name in (entry.to_table for entry in copied):
            *outcome, to_rows = copy_results[name]
            run.steps.append(
                Step(
                    name,
                    pass_number,
                    now,
                    plans[name].strategy,
                    *outcome,
                    run.source_rows[name],
                    to_rows,
                )
            )
            run.states[name] = run.states[name].after(run.steps[-1], run.started)
            logger.info("%s", run.steps[-1])
        self.control.record(
            self._targets(copied),
            run.source_rows,
            now,
            run.started if pass_number == 1 else None,
        )
        return [
            entry
            for entry in copied
            if run.source_rows[entry.to_table] != run.states[entry.to_table].to_rows
        ]

    def _compare(self, entry: Row) -> _Comparison:
        source = self.source(entry)
        target = self.target(entry)
        return _Comparison(
            source, refresh.schema_changed(source, target), target.row_count()
        )

    def _plan(
        self,
        run: _Run,
        comparisons: Mapping[str, _Comparison],
        pass_number: int,
        now: datetime,
    ) -> dict[str, Row]:
        """Choose each table's strategy from its state and comparison. The rows are literals, so no Spark job runs."""
        rows = [
            (
                *run.states[name],
                pass_number,
                comparison.schemas_differ,
                run.source_rows[name] != comparison.target_rows,
            )
            for name, comparison in comparisons.items()
        ]
        plans = choose_strategy(
            literal_rows(self.store.spark, rows, STATE_COLUMNS), now, self.thresholds
        )
        cutoff = lookback_cutoff(col("last_copy"), self.thresholds.lookback_hours)
        return {
            plan.to_table: plan for plan in plans.withColumn("cutoff", cutoff).collect()
        }

    def _apply(
        self, entry: Row, plan: Row, source: DataFrame, metadata: CommitMetadata
    ) -> tuple[list[str], Change]:
        """Execute a table's plan and return the merge keys used, if any, and the resulting change."""
        target = self.target(entry)
        # The source schema can change mid-run, even during a key-based pass, and a merge cannot handle that.
        if plan.strategy == FULL or plan.schemas_differ:
            return [], refresh.rebuild(
                source, target, metadata, self._merge_column(entry, source)
            )
        if (
            isinstance(target, StoredTable)
            and target.contents().file_format != "parquet"
        ):
            ensure_columnar(target)
        if plan.strategy == SKIP:
            return [], Change()

        table = refresh.SourceTable(
            self.sources[entry.from_schema], entry.from_table.lower()
        )
        if plan.strategy == CHANGED:
            changed_keys = build_change_finder(
                table.tables, source.columns, self.layout, *_get_source_key(entry)
            )(plan.cutoff)
            return changed_keys.columns, refresh.reload_keys(
                table, target, changed_keys, metadata
            )
        key_cols = key_columns(source.schema, self.layout)
        return key_cols, refresh.reconcile(table, target, key_cols, metadata)

    def _merge_column(self, entry: Row, source: DataFrame) -> str | None:
        """Return the merge column implied by the entry's flags, or None. A missing column does not fail a rebuild."""
        with suppress(ValueError):
            if entry.replace_updated:
                return choose_tracking_column(
                    source.columns, self.layout, *_get_source_key(entry)
                )
            if entry.replace_keys:
                return key_columns(source.schema, self.layout)[0]
        return None

    def _compact(self, entry: Row) -> None:
        if isinstance(target := self.target(entry), StoredTable):
            compact_if_needed(target, self.max_folders)

    def _count(self, run: _Run, entries: Sequence[Row]) -> None:
        """Count source rows in batches. On error, fall back to per-table counts to isolate the failing tables."""
        try:
            run.source_rows |= self._source_counts(
                [entry for entry in entries if entry.to_table not in run.failures]
            )
        except Exception:
            run.source_rows |= self._attempt(run, self._source_rows, entries)

    def _source_counts(self, entries: Sequence[Row]) -> dict[str, int]:
        counts = {}
        for schema, tables in self.sources.items():
            schema_entries = [entry for entry in entries if entry.from_schema == schema]
            for batch in (
                schema_entries[start : start + COUNT_BATCH_SIZE]
                for start in range(0, len(schema_entries), COUNT_BATCH_SIZE)
            ):
                if isinstance(tables, FolderTables):
                    batch_counts = tables.row_counts(
                        [entry.from_table.lower() for entry in batch]
                    )
                else:
                    batch_counts = run_concurrently(
                        self.store.spark, self._source_rows, batch, self.tables_at_once
                    )
                counts.update(
                    zip([entry.to_table for entry in batch], batch_counts, strict=True)
                )
        return counts

    def _attempt(
        self, run: _Run, func: Callable[[Row], Result], entries: Sequence[Row]
    ) -> dict[str, Result]:
        """Run `func` concurrently for tables that have not failed. Record new failures and omit them from the result."""
        entries = [entry for entry in entries if entry.to_table not in run.failures]

        def try_run(entry: Row) -> Result | None:
            try:
                return func(entry)
            except Exception as error:
                run.failures[entry.to_table] = error
                return None

        results = zip(
            entries,
            run_concurrently(self.store.spark, try_run, entries, self.tables_at_once),
            strict=True,
        )
        return {
            entry.to_table: result
            for entry, result in results
            if entry.to_table not in run.failures
        }

    def _source_rows(self, entry: Row) -> int:
        return row_count(self.sources[entry.from_schema], entry.from_table.lower())

    def _targets(self, entries: Sequence[Row]) -> dict[str, Target]:
        return {entry.to_table: self.target(entry) for entry in entries}


def _get_source_key(entry: Row) -> tuple[str, str, str | None]:
    return entry.from_schema, entry.from_table, entry.id_column
