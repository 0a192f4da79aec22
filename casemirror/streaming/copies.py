"""Keep a replica in sync by applying changes from the audit stream."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from casemirror.plans.changes import filter_audits_for_table
from casemirror.replication.control import CopyLog
from casemirror.replication.refresh import SourceTable, reload_keys
from casemirror.sources.store import StoredTable
from casemirror.sources.tables import Tables
from casemirror.streaming.batches import Batch, Schedule

AUDIT_COLUMNS = "id bigint, table_name string, table_id bigint, case_number string, dte timestamp_ntz"


def follow_audits(
    audits: DataFrame,
    schedule: Schedule,
    *,
    source: Tables,
    table: str,
    target: StoredTable,
    log: CopyLog,
    id_column: str = "id",
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Reload the target rows for each audited ID of `table` from the current source, and log the changes."""

    def apply_changes(batch: Batch) -> None:
        if batch.is_new_to(target):
            changed_ids_df = filter_audits_for_table(batch.rows, table).select(
                col("table_id").alias(id_column)
            )
            reload_keys(
                SourceTable(source, table), target, changed_ids_df, batch.stamp(clock())
            )
        log.catch_up({table: target})
        log.compact(schedule.max_folders)

    if not target.exists():
        target.create(source[table].schema)
    return schedule.start(audits, apply_changes, [target])
