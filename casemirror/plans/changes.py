"""Detect records changed since a cutoff. The change feed identifies records but does not contain their values."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
)

from casemirror.defaults import AUDITED_SCHEMA, LOOKBACK_HOURS
from casemirror.functions.columns import is_true
from casemirror.functions.times import hour_start, lookback_cutoff, wall_clock
from casemirror.operators.joins import flag_matches, join_on_keys, skew_join
from casemirror.operators.running import with_running_totals
from casemirror.operators.stacking import union_by_name
from casemirror.plans.keys import SourceLayout
from casemirror.plans.watermarks import with_last_copy
from casemirror.scratch import materialize, scratch_folder
from casemirror.sources.tables import Tables

# Returns the keys changed since a cutoff, in a column named after the tracking column used to replace their rows.
ChangeFinder = Callable[[datetime], DataFrame]


def build_change_finder(
    tables: Tables,
    columns: Collection[str],
    layout: SourceLayout,
    from_schema: str | None = None,
    from_table: str = "",
    id_column: str | None = None,
) -> ChangeFinder:
    """Build a `ChangeFinder` for a table with these columns, keyed on the result of `choose_tracking_column`."""
    tracking_column = choose_tracking_column(
        columns, layout, from_schema, from_table, id_column
    )

    def read_change_feed() -> DataFrame:
        return tables[layout.audit_table].withColumnsRenamed(dict(layout.audit_columns))

    if from_schema == layout.audited_schema:
        return lambda cutoff: get_audited_ids(
            read_change_feed(), from_table, cutoff
        ).toDF(tracking_column)
    if tracking_column == layout.parent_id:
        parents = tables[layout.parent_table].withColumnRenamed(
            layout.parent_key, tracking_column
        )
        return lambda cutoff: get_modified_parent_ids(
            parents, tracking_column, layout.parent_time, cutoff
        )
    return lambda cutoff: get_audited_case_numbers(read_change_feed(), cutoff).toDF(
        tracking_column
    )


def choose_tracking_column(
    columns: Collection[str],
    layout: SourceLayout,
    from_schema: str | None,
    from_table: str,
    id_column: str | None,
) -> str:
    """Return a table's change tracking column: its id if audited, otherwise its parent id, else its case number."""
    if from_schema == layout.audited_schema:
        id_column = id_column or layout.id_column
        if id_column not in columns:
            raise ValueError(
                f"Cannot follow the changes of {from_table}: it lacks the audited column {id_column}"
            )
        return id_column
    for column in (layout.parent_id, layout.case_number):
        if column in columns:
            return column
    raise ValueError(
        f"Cannot follow the changes of a table with columns {', '.join(columns)}: it has no audited id, "
        f"no {layout.parent_id} and no {layout.case_number}"
    )


def filter_audits_for_table(audits: DataFrame, table: str) -> DataFrame:
    """Return the audit rows that reference a record in `table`."""
    return audits.filter(
        (lower("table_name") == table.lower()) & col("table_id").isNotNull()
    )


def get_audited_ids(audits: DataFrame, table: str, cutoff: datetime) -> DataFrame:
    """Return the distinct ids in `table` that were audited at or after the cutoff."""
    return _get_changed_keys(
        filter_audits_for_table(audits, table), "table_id", "dte", cutoff
    )


def get_audited_case_numbers(audits: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the distinct case numbers audited at or after the cutoff, across all tables."""
    return _get_changed_keys(audits, "case_number", "dte", cutoff)


def get_modified_parent_ids(
    parents: DataFrame, id_column: str, time_column: str, cutoff: datetime
) -> DataFrame:
    """Return the distinct ids of the parent records modified at or after the cutoff."""
    return _get_changed_keys(parents, id_column, time_column, cutoff)


def compare_change_detectors(
    cases: DataFrame, audits: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Return the cases that a refresh by parent timestamp or by case number would reload, with a flag per detector.

    A case with only one flag set is a change that the other detector misses. The result is empty without a cutoff.
    """
    case_numbers = get_audited_case_numbers(audits, cutoff).toDF("case_num")
    return (
        flag_matches(cases, case_numbers, "by_case_number")
        .withColumn("by_parent_time", is_true(col("modified_at") >= wall_clock(cutoff)))
        .filter(col("by_parent_time") | col("by_case_number"))
        .select(
            col("id").alias("case_id"), "case_num", "by_parent_time", "by_case_number"
        )
    )


def find_changes_per_table(
    manifest: DataFrame,
    log: DataFrame,
    audits: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Find the ids to reload for all audited tables, using per-table cutoffs and a single scan of the change feed."""
    cutoffs = _get_audited_table_cutoffs(manifest, log, lookback_hours)
    return (
        _filter_since_table_cutoff(
            _filter_since_earliest_cutoff(audits, cutoffs), cutoffs
        )
        .groupBy("to_table", "table_id")
        .agg(count_distinct("id").alias("changes"), F.max("dte").alias("last_change"))
    )


def get_latest_audits(
    audits: DataFrame, rows: int, scratch_dir: str | None = None
) -> DataFrame:
    """Return the latest `rows` distinct audits with a non-null timestamp and table name, with a 1-based `rank`.

    A plain top-k would send `rows` rows from every task to a single task. Instead, hourly counts identify the
    earliest hour needed, and only audits from that hour on are sorted and materialized in `scratch_dir`. The
    unpartitioned window has just one row per hour, and ranking a high-volume hour is distributed across tasks.
    """
    valid_audits = audits.dropna(subset=["table_name", "dte"])
    hourly_counts = valid_audits.groupBy(hour_start(col("dte")).alias("hour")).agg(
        count_distinct("id").alias("rows")
    )
    newer_rows = F.sum("rows").over(Window.orderBy(desc("hour"))) - col("rows")
    first_hour = (
        hourly_counts.withColumn("newer_rows", newer_rows)
        .filter(col("newer_rows") < rows)
        .agg(F.min("hour"))
    )

    recent_audits = (
        valid_audits.filter(col("dte") >= first_hour.scalar())
        .distinct()
        .withColumn("one", lit(1))
    )
    ranked_df = with_running_totals(
        recent_audits, [desc("dte"), desc("id")], scratch_dir, newer="one"
    )
    return ranked_df.filter(col("newer") < rows).select(
        *audits.columns, (col("newer") + 1).alias("rank")
    )


def count_missed_by_cap(
    manifest: DataFrame,
    log: DataFrame,
    audits: DataFrame,
    caps: Sequence[int],
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Count the changed ids each table would miss if a refresh read only the latest N audits, for each N in `caps`.

    Refreshes in this package do not apply such a cap. Audits older than the earliest cutoff rank below all
    relevant ones, so they are dropped before ranking.
    """
    cutoffs = _get_audited_table_cutoffs(manifest, log, lookback_hours)
    recent_audits = _filter_since_earliest_cutoff(audits, cutoffs)
    with scratch_folder(audits.sparkSession) as scratch_dir:
        counts = materialize(
            _filter_since_table_cutoff(
                union_by_name(
                    [
                        recent_audits,
                        get_latest_audits(recent_audits, max(caps), scratch_dir),
                    ]
                ),
                cutoffs,
            )
            .groupBy("to_table", "table_id")
            .agg(F.min("rank").alias("rank"))
            .withColumn("row_cap", _explode_literals(caps))
            .groupBy("to_table", "row_cap")
            .agg(
                count("*").alias("changed_ids"),
                count_if(col("rank") <= col("row_cap")).alias("seen_ids"),
            )
        )
    table_cap_pairs = cutoffs.select(
        "to_table", _explode_literals(caps).alias("row_cap")
    )
    return (
        join_on_keys(table_cap_pairs, counts, ["to_table", "row_cap"], "left")
        .fillna(0, ["changed_ids", "seen_ids"])
        .withColumn("lost_ids", col("changed_ids") - col("seen_ids"))
    )


def _get_changed_keys(
    df: DataFrame, key: str, time_column: str, cutoff: datetime | None
) -> DataFrame:
    return (
        df.filter(col(time_column) >= wall_clock(cutoff))
        .select(key)
        .dropna()
        .distinct()
    )


def _get_audited_table_cutoffs(
    manifest: DataFrame, log: DataFrame, lookback_hours: int
) -> DataFrame:
    """Return the cutoffs of loaded audited tables, materialized so Spark computes them once and knows their size."""
    loaded_tables = with_last_copy(
        manifest.filter(col("from_schema") == AUDITED_SCHEMA), log
    ).dropna(subset="last_copy")
    cutoff = lookback_cutoff(col("last_copy"), lookback_hours)
    return materialize(
        loaded_tables.select(
            "to_table", lower("from_table").alias("source"), cutoff.alias("cutoff")
        )
    )


def _filter_since_earliest_cutoff(audits: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Filter out audits older than the earliest table cutoff at scan time."""
    earliest_cutoff = cutoffs.agg(F.min("cutoff")).first()[0]
    return audits.filter(col("dte") >= wall_clock(earliest_cutoff)).select(
        "id", "table_name", "table_id", "dte"
    )


def _filter_since_table_cutoff(audits: DataFrame, cutoffs: DataFrame) -> DataFrame:
    valid_audits = audits.dropna(subset="table_id").withColumn(
        "source", lower("table_name")
    )
    return skew_join(valid_audits, cutoffs, ["source"], by="id").filter(
        col("dte") >= col("cutoff")
    )


def _explode_literals(values: Sequence[int]) -> Column:
    return explode(lit(list(values)))
