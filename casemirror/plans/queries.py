"""Predefined queries that preview a replication run over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from casemirror.catalog.columns import filter_catalog
from casemirror.defaults import REFERENCE_TIME
from casemirror.plans.changes import (
    count_missed_by_cap,
    compare_change_detectors,
    find_changes_per_table,
)
from casemirror.plans.keys import SourceLayout, infer_keys_from_catalog
from casemirror.plans.strategy import Thresholds, plan_from_catalog
from casemirror.plans.watermarks import get_change_cutoff, build_watermark_report
from casemirror.sources.tables import FolderTables

# A typical limit on the number of audit rows read per refresh, plus two smaller limits.
AUDIT_CAPS = (500, 5_000, 50_000)


def choose_copy_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest table's copy strategy for the first pass of a run and for the first keyed pass."""
    tables = FolderTables(spark, data_dir)
    thresholds = Thresholds()
    passes = (1, thresholds.first_keyed_pass)
    plan = plan_from_catalog(
        tables["table_list"],
        tables["catalog_columns"],
        tables["copy_log"],
        REFERENCE_TIME,
        passes,
        thresholds,
    )
    return plan.withColumnRenamed("pass_number", "round_number")


def copy_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest table's last load time, next cutoff and staleness."""
    tables = FolderTables(spark, data_dir)
    return build_watermark_report(
        tables["table_list"], tables["copy_log"], REFERENCE_TIME
    )


def resolve_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest table's key columns and change detector."""
    tables = FolderTables(spark, data_dir)
    return infer_keys_from_catalog(
        tables["table_list"],
        filter_catalog(tables["catalog_columns"], "source"),
        SourceLayout(),
    )


def changed_ids_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that the next incremental refresh of each audited table would reload."""
    tables = FolderTables(spark, data_dir)
    return find_changes_per_table(
        tables["table_list"], tables["copy_log"], tables["audits"]
    )


def audit_cap_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed ids a refresh would miss by reading only the latest audit rows."""
    tables = FolderTables(spark, data_dir)
    return count_missed_by_cap(
        tables["table_list"], tables["copy_log"], tables["audits"], AUDIT_CAPS
    )


def changed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases changed since the `tox_results` cutoff, flagged by detector: timestamp, audit feed or both."""
    tables = FolderTables(spark, data_dir)
    return compare_change_detectors(
        tables["cases"],
        tables["audits"],
        get_change_cutoff(tables["copy_log"], "tox_results"),
    )
