"""Query entry points that run the monitoring reports on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from casemirror.monitoring.audit_feed import (
    count_changes_per_case,
    summarize_late_audits,
    count_missed_by_lookback,
)
from casemirror.monitoring.copy_log import (
    check_copy_health,
    build_daily_history,
    find_out_of_sync_tables,
)
from casemirror.monitoring.estimates import (
    find_frequent_case_numbers,
    estimate_changed_case_counts,
)
from casemirror.sources.tables import FolderTables

# Candidate lookback windows in hours, from one hour to 90 days.
LOOKBACK_CHOICES = (1, 3, 6, 12, 24, 48, 168, 720, 2160)


def copy_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag manifest tables that are out of sync, inconsistent with the copy log or interrupted after a delete."""
    tables = FolderTables(spark, data_dir)
    return check_copy_health(tables["table_list"], tables["copy_log"])


def out_of_sync_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest rows of tables that need a resync because their recorded row counts differ."""
    return find_out_of_sync_tables(FolderTables(spark, data_dir)["table_list"])


def copy_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily loads, deletions and running row count of each replicated table."""
    return build_daily_history(FolderTables(spark, data_dir)["copy_log"])


def late_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving audit rows to show whether the lookback window is long enough."""
    return summarize_late_audits(FolderTables(spark, data_dir)["audits"])


def audits_missed_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate lookback windows by the worst-case number of audit rows an incremental refresh misses."""
    return count_missed_by_lookback(
        FolderTables(spark, data_dir)["audits"], LOOKBACK_CHOICES
    )


def case_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and when each case was changed, including after its certificate was completed."""
    tables = FolderTables(spark, data_dir)
    return count_changes_per_case(
        tables["cases"], tables["death_certificates"], tables["audits"]
    )


def approx_changed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed cases per table, by month and overall."""
    return estimate_changed_case_counts(FolderTables(spark, data_dir)["audits"])


def approx_busiest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter case numbers in the audit feed, which would skew a refresh keyed by case."""
    return find_frequent_case_numbers(FolderTables(spark, data_dir)["audits"])
