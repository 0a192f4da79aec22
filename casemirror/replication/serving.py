"""Build the toxicology extract from replicas and history tables to keep query load off the source."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casemirror.extracts.reports import (
    TOXICOLOGY_ORDER,
    enrich_active_results,
    toxicology_columns,
    toxicology_report,
)
from casemirror.operators.hot_keys import HotKeys
from casemirror.replication import refresh
from casemirror.replication.history import versions_as_of
from casemirror.session import run_concurrently
from casemirror.sources.published import PublishedFolder
from casemirror.sources.store import StoredTable, TableStore
from casemirror.sources.tables import Tables, row_count
from casemirror.sources.targets import RowCountError

# Input tables of the toxicology extract, mapped to their reconciliation key. None means always rebuild.
TOXICOLOGY_TABLES = {"cases": None, "code_items": None, "tox_results": "id"}


def serve_toxicology(
    source: Tables, store: TableStore, prefixes: Sequence[str], output: PublishedFolder
) -> DataFrame:
    """Refresh the three replicas and publish the extract, or raise `RowCountError` on a row count mismatch."""

    def refresh_and_check_count(name: str) -> bool:
        source_df = source[name]
        target = store.table(name)
        key_col = TOXICOLOGY_TABLES[name]
        if key_col is None or refresh.schema_changed(source_df, target):
            refresh.rebuild(source_df, target, merge_column=key_col)
        else:
            refresh.reconcile(refresh.SourceTable(source, name), target, [key_col])
        return target.row_count() == row_count(source, name)

    counts_match = run_concurrently(
        store.spark, refresh_and_check_count, TOXICOLOGY_TABLES
    )
    mismatched = [
        name
        for name, matches in zip(TOXICOLOGY_TABLES, counts_match, strict=True)
        if not matches
    ]
    if mismatched:
        raise RowCountError(
            f"Nothing was published: the row counts of {', '.join(mismatched)} differ from the source's"
        )
    replicas = {name: store.table(name).read() for name in TOXICOLOGY_TABLES}
    return output.publish("toxicology", toxicology_report(replicas, prefixes))


def toxicology_as_of(
    history: StoredTable,
    source: Tables,
    timestamps: Collection[datetime],
    prefixes: Sequence[str],
) -> DataFrame:
    """Return the sorted extract as of each timestamp, with each row's originating `result_id` and `version`.

    Results are read only from the history, so those later reassigned, soft-deleted or removed appear as they were.
    Cases and pick lists have no history, so their current source values are used.
    """
    hot_keys = HotKeys(history.read(), "id", "case_id")
    enriched = enrich_active_results(
        versions_as_of(hot_keys.table, timestamps, hot_keys), source, prefixes, hot_keys
    )
    lineage_cols = "as_of", col("id").alias("result_id"), "version"
    return enriched.orderBy("as_of", *TOXICOLOGY_ORDER).select(
        *lineage_cols, *toxicology_columns()
    )
