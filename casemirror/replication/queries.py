"""Predefined replication queries over a folder of source tables. Each runs in an isolated workspace."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_percentile, col

from casemirror.defaults import AUDITED_SCHEMA, CASE_YEARS, REFERENCE_TIME
from casemirror.functions.columns import is_true
from casemirror.operators.differences import count_rows_by_key
from casemirror.plans.changes import get_audited_ids, build_change_finder
from casemirror.plans.keys import SourceLayout
from casemirror.plans.watermarks import get_change_cutoff
from casemirror.replication import refresh
from casemirror.replication.history import WRITES, record_writes, initialize_history
from casemirror.replication.lab_summary import refresh_summary, summarize_cases
from casemirror.replication.serving import serve_toxicology, toxicology_as_of
from casemirror.replication.workspace import RESULTS, RESULTS_COPY, Workspace
from casemirror.scratch import new_work_folder
from casemirror.sources.published import PublishedFolder
from casemirror.sources.store import StoredTable
from casemirror.sources.tables import FolderTables
from casemirror.sources.targets import CommitMetadata

# The primary and foreign key columns of the laboratory results.
RESULT_KEYS = ("id", "case_id", "range_id")

# Source layout that treats laboratory results as a child table of cases.
RESULTS_UNDER_CASES = SourceLayout(
    parent_table="cases", parent_key="id", parent_id="case_id"
)

# The as-of timestamps for the point-in-time toxicology extract.
EXTRACT_MOMENTS = (
    REFERENCE_TIME,
    REFERENCE_TIME + timedelta(minutes=30),
    REFERENCE_TIME + timedelta(days=1),
)


def refresh_manifest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the manifest's source and target row counts for the case tables, and return the stored manifest."""
    job = Workspace(spark, data_dir).replication()
    job.recount()
    return job.control.manifest.read().select(
        "to_table",
        "from_rows",
        "to_rows",
        "last_update_datetime",
        is_true(job.is_selected()).alias("counted"),
        (col("from_rows") == col("to_rows")).alias("counts_match"),
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the laboratory results replica from all source rows, and return it."""
    workspace = Workspace(spark, data_dir)
    source = workspace.tables[RESULTS]
    target = workspace.results_copy()
    refresh.rebuild(source, target, CommitMetadata(REFERENCE_TIME), merge_column="id")
    return workspace.record(source, target)


def refresh_by_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the results whose ids appear in the audit feed since the last load, and return the replica."""
    workspace = Workspace(spark, data_dir)
    source = workspace.tables[RESULTS]
    target = workspace.results_copy("id")
    find_changes = build_change_finder(
        workspace.tables, source.columns, SourceLayout(), AUDITED_SCHEMA, RESULTS
    )
    refresh.refresh_changed(
        source, target, find_changes, workspace.cutoff(), CommitMetadata(REFERENCE_TIME)
    )
    return workspace.record(source, target)


def refresh_by_parent_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all results of the cases modified since the last load, and return the replica."""
    workspace = Workspace(spark, data_dir)
    source = workspace.tables[RESULTS]
    target = workspace.results_copy("case_id")
    find_changes = build_change_finder(
        workspace.tables, source.columns, RESULTS_UNDER_CASES
    )
    refresh.refresh_changed(
        source, target, find_changes, workspace.cutoff(), CommitMetadata(REFERENCE_TIME)
    )
    return workspace.record(source, target)


def reconcile_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the results for each composite key whose row count differs from the source, and return the replica."""
    workspace = Workspace(spark, data_dir)
    source = workspace.tables[RESULTS]
    target = workspace.results_copy("id")
    refresh.reconcile(source, target, RESULT_KEYS, CommitMetadata(REFERENCE_TIME))
    return workspace.record(source, target)


def repair_stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every result id whose row count or values differ from the source, and return the replica."""
    workspace = Workspace(spark, data_dir)
    source = workspace.tables[RESULTS]
    target = workspace.results_copy("id")
    refresh.repair(source, target, ["id"], CommitMetadata(REFERENCE_TIME))
    return workspace.record(source, target)


def purge_deleted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge soft-deleted results from the replica, and return the before, deleted and after row counts per case."""
    workspace = Workspace(spark, data_dir)
    target = workspace.results_copy("id")
    before_df = target.read()
    refresh.purge(
        target,
        workspace.tables[RESULTS].filter(col("is_deleted")).select("id"),
        CommitMetadata(REFERENCE_TIME),
    )
    workspace.control.record({RESULTS: target}, {}, REFERENCE_TIME)
    return count_rows_by_key(before_df, target.read(), ["case_id"]).select(
        "case_id",
        col("source_rows").alias("rows_before"),
        (col("source_rows") - col("target_rows")).alias("rows_deleted"),
        col("target_rows").alias("rows_after"),
    )


def refresh_case_lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the replicated results per case, then recompute cases with audited changes (all, if no cutoff)."""
    tables = FolderTables(spark, data_dir)
    summary = StoredTable(spark, new_work_folder(spark, "lab-summary"))
    source = tables[RESULTS]
    replica = tables[RESULTS_COPY]
    summary.replace(summarize_cases(replica, refreshed=False), merge_column="case_id")
    cutoff = get_change_cutoff(tables["copy_log"], RESULTS)
    if cutoff is None:
        summary.replace(summarize_cases(source, refreshed=True), merge_column="case_id")
    else:
        refresh_summary(
            summary, source, replica, get_audited_ids(tables["audits"], RESULTS, cutoff)
        )
    return summary.read()


def replicate_then_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the replicas that feed the toxicology extract, then publish the extract and read it back."""
    workspace = Workspace(spark, data_dir)
    workspace.adopt({workspace.store.table(RESULTS): RESULTS_COPY}, merge_column="id")
    output = PublishedFolder(spark, new_work_folder(spark, "extracts"))
    return serve_toxicology(workspace.tables, workspace.store, CASE_YEARS, output)


def keep_result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each laboratory result after applying its subsequent writes in two batches."""
    return _result_history(spark, data_dir).read().drop(*WRITES)


def extract_toxicology_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the toxicology extract from the history as of the reference time, 30 minutes later and one day later."""
    history = _result_history(spark, data_dir)
    return toxicology_as_of(
        history, FolderTables(spark, data_dir), EXTRACT_MOMENTS, CASE_YEARS
    )


def _result_history(spark: SparkSession, data_dir: str) -> StoredTable:
    tables = FolderTables(spark, data_dir)
    history = StoredTable(spark, new_work_folder(spark, "history"))
    writes = tables["tox_result_writes"]
    median_write_id = writes.agg(approx_percentile("write_id", 0.5)).first()[0] or 0
    initialize_history(tables[RESULTS], history)
    for batch_filter in (
        col("write_id") <= median_write_id,
        col("write_id") > median_write_id,
    ):
        record_writes(history, writes.filter(batch_filter))
    return history
