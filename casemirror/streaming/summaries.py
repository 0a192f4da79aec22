"""Incrementally maintained summary tables over the audit stream.

Audits can arrive months late and duplicates can be arbitrarily far apart, so no watermark is safe, and Spark's
state store would grow unbounded on the executors. Instead, each micro-batch is deduplicated and appended to a
history table, and every summary then merges in the history rows it has not processed yet.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, max_by
from pyspark.sql.streaming import StreamingQuery

from casemirror.functions.times import hour_start
from casemirror.operators.bursts import build_burst_fragments, merge_bursts
from casemirror.operators.key_sets import key_set
from casemirror.sources.store import StoredTable
from casemirror.sources.tables import literal_rows
from casemirror.sources.targets import CommitMetadata
from casemirror.streaming.batches import Batch, Schedule

# Session gap: a longer interval between two changes to a case starts a new burst.
BURST_GAP = timedelta(hours=6)

# Progress counters. The history tracks its delivery sequence number and highest audit id; each summary tracks
# the last delivery and the number of audits it has processed.
DELIVERY = "delivery"
HIGHEST_ID = "highest_id"
FOLDED_AUDITS = "folded_audits"


@dataclass(frozen=True)
class Summary:
    """An aggregation that can be computed incrementally.

    `partial` maps deduplicated audits to partial aggregates, and `combine` reduces any partial or stored
    aggregates to final rows, independently for each value of `keys`.
    """

    keys: tuple[str, ...]
    partial: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def _to_hourly_rows(audits: DataFrame) -> DataFrame:
    return audits.dropna(subset="dte").select(
        lower("table_name").alias("table_name"),
        hour_start(col("dte")).alias("hour_start"),
        lit(1).alias("changes"),
        col("case_number").isNull().cast("int").alias("without_case"),
    )


def _combine_hourly_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_name", "hour_start").agg(
        F.sum("changes").alias("changes"), F.sum("without_case").alias("without_case")
    )


def _to_record_rows(audits: DataFrame) -> DataFrame:
    return audits.dropna(subset=["table_name", "table_id"]).select(
        lower("table_name").alias("table_name"),
        "table_id",
        lit(1).alias("changes"),
        col("id").alias("last_audit_id"),
        "case_number",
        col("dte").alias("last_change"),
    )


def _combine_record_rows(rows: DataFrame) -> DataFrame:
    # Aggregating a string forces a sort-based aggregate, which is much faster with the high-cardinality key first.
    combined = rows.groupBy("table_id", "table_name").agg(
        F.sum("changes").alias("changes"),
        F.max("last_audit_id").alias("last_audit_id"),
        max_by("case_number", "last_audit_id").alias("case_number"),
        F.max("last_change").alias("last_change"),
    )
    return combined.select(rows.columns)


def _to_burst_rows(audits: DataFrame) -> DataFrame:
    return build_burst_fragments(
        audits.dropna(subset=["case_number", "dte"]), "case_number", "dte", BURST_GAP
    )


def _combine_burst_rows(rows: DataFrame) -> DataFrame:
    return merge_bursts(rows, "case_number", BURST_GAP)


HOURLY_CHANGES = Summary(
    ("table_name", "hour_start"), _to_hourly_rows, _combine_hourly_rows
)
RECORD_CHANGES = Summary(
    ("table_id", "table_name"), _to_record_rows, _combine_record_rows
)
EDIT_BURSTS = Summary(("case_number",), _to_burst_rows, _combine_burst_rows)

SUMMARIES = {
    "hourly_changes": HOURLY_CHANGES,
    "record_changes": RECORD_CHANGES,
    "edit_bursts": EDIT_BURSTS,
}


def maintain_summaries(
    audits: DataFrame,
    schedule: Schedule,
    *,
    history: StoredTable,
    tables: Mapping[Summary, StoredTable]
) -> StreamingQuery:
    """Keep each summary table in sync with all distinct audits received, regardless of order or batching.

    A summary added later is backfilled from the history on the next batch.
    """

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(history):
            _append_new_audits(batch, history)
        for summary, table in tables.items():
            _update_summary(history, summary, table)

    empty_audits = literal_rows(history.spark, [], audits.schema)
    history.create(empty_audits.withColumn(DELIVERY, lit(0)).schema)
    for summary, table in tables.items():
        if not table.exists():
            table.create(summary.combine(summary.partial(empty_audits)).schema)
    return schedule.start(audits, process_batch, [history, *tables.values()])


def _append_new_audits(batch: Batch, history: StoredTable) -> None:
    """Append audits with new ids. The deduplication and anti join share one shuffle and sort by id.

    Ids increase over time, so usually only the latest history files can overlap with the batch.
    """
    progress = history.latest().progress
    min_id, max_id = batch.rows.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return
    existing_ids = (
        history.read_since(HIGHEST_ID, min_id)
        .select("id")
        .filter(col("id").between(min_id, max_id))
    )
    new_audits = batch.rows.dropDuplicates(["id"]).join(
        existing_ids.hint("merge"), "id", "left_anti"
    )

    counters = {
        DELIVERY: progress.get(DELIVERY, 0) + 1,
        HIGHEST_ID: max(max_id, progress.get(HIGHEST_ID, max_id)),
    }
    history.append(
        new_audits.withColumn(DELIVERY, lit(counters[DELIVERY])),
        batch.stamp(**counters),
    )


def _update_summary(history: StoredTable, summary: Summary, table: StoredTable) -> None:
    """Merge in the audits appended since the summary's last commit, updating only the affected keys."""
    history_version = history.latest()
    summary_progress = table.latest().progress
    if history_version.rows == summary_progress.get(FOLDED_AUDITS, 0):
        return
    next_delivery = summary_progress.get(DELIVERY, 0) + 1
    partials = summary.partial(
        history.read_since(DELIVERY, next_delivery).filter(
            col(DELIVERY) >= next_delivery
        )
    )
    metadata = CommitMetadata(
        progress={
            DELIVERY: history_version.progress[DELIVERY],
            FOLDED_AUDITS: history_version.rows,
        }
    )
    with key_set(partials.select(*summary.keys)) as keys:
        table.merge(
            keys,
            summary.combine(keys.matching(table.read()).unionByName(partials)),
            metadata,
        )
