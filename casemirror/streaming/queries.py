"""Predefined queries for the streaming jobs. Each replays a full source table and returns the stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casemirror.defaults import REFERENCE_TIME, KEYWORDS
from casemirror.operators.stacking import union_by_name
from casemirror.replication.control import ControlTables
from casemirror.scratch import new_work_folder
from casemirror.sources.store import TableStore
from casemirror.sources.tables import FolderTables
from casemirror.streaming.copies import follow_audits
from casemirror.streaming.intake import alert_on_keywords, ingest_lab_results
from casemirror.streaming.replay import replay
from casemirror.streaming.summaries import (
    EDIT_BURSTS,
    HOURLY_CHANGES,
    RECORD_CHANGES,
    Summary,
    maintain_summaries,
)


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full audit feed to the laboratory results replica and return its rows."""
    tables, store = _open_tables_and_store(spark, data_dir)
    target = store.table("tox_results")
    log = ControlTables(store).log
    target.adopt(tables.path_of("tox_results_copy"), merge_column="id")
    job = partial(
        follow_audits,
        source=tables,
        table="tox_results",
        target=target,
        log=log,
        clock=lambda: REFERENCE_TIME,
    )
    replay(tables["audits"], job)
    return target.read()


def stream_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one up-to-date row per changed record, as a work list for refreshes."""
    return _run_audit_summary(spark, data_dir, RECORD_CHANGES)


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changes by table and event-time hour, including late-arriving rows."""
    return _run_audit_summary(spark, data_dir, HOURLY_CHANGES)


def stream_case_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each case's changes into edit bursts, so a case is re-extracted only once per burst."""
    return _run_audit_summary(spark, data_dir, EDIT_BURSTS)


def stream_new_keyword_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per case number with a certificate whose hold note contains all keywords."""
    tables, store = _open_tables_and_store(spark, data_dir)
    alerts = store.table("alerts")
    job = partial(alert_on_keywords, source=tables, terms=KEYWORDS, alerts=alerts)
    replay(tables["death_certificates"], job)
    return alerts.read()


def stream_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned, active laboratory results from the toxicology and quarantine tables."""
    tables, store = _open_tables_and_store(spark, data_dir)
    accepted = store.table("toxicology")
    quarantine = store.table("quarantine")
    job = partial(
        ingest_lab_results, source=tables, accepted=accepted, quarantine=quarantine
    )
    replay(tables["tox_results"], job)
    return union_by_name([accepted.read(), quarantine.read()]).select(
        "id",
        "quarantined",
        "case_num",
        "entered_date",
        "analyte",
        "quant_result",
        "qualitative_result",
    )


def _run_audit_summary(
    spark: SparkSession, data_dir: str, summary: Summary
) -> DataFrame:
    tables, store = _open_tables_and_store(spark, data_dir)
    table = store.table("summary")
    job = partial(
        maintain_summaries,
        history=store.table("audit_history"),
        tables={summary: table},
    )
    replay(tables["audits"], job)
    return table.read()


def _open_tables_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[FolderTables, TableStore]:
    return FolderTables(spark, data_dir), TableStore(
        spark, new_work_folder(spark, "store")
    )
