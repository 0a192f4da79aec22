"""Row-level version history (SCD Type 2) of a table, used to reproduce extracts as of an earlier time.

A history table holds the sanitised source columns plus, for each version of an `id`, its version number, its validity
interval, and the ids of the writes that opened and closed it. Writes can be heavily skewed towards one id, so they are
ordered using range partitioning and never grouped into one partition per id.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from casemirror.functions.columns import is_true, named
from casemirror.functions.text import sanitize_text
from casemirror.functions.times import wall_clock
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import skew_join
from casemirror.operators.key_sets import key_set
from casemirror.operators.running import (
    POSITION_COLUMNS,
    range_partition,
    with_running_aggregate,
)
from casemirror.operators.stacking import union_by_name
from casemirror.scratch import materialize, scratch_folder
from casemirror.sources.store import StoredTable

TIMES = ("valid_from", "valid_to")
WRITES = ("opened_by", "closed_by")


def initialize_history(source: DataFrame, history: StoredTable) -> None:
    """Overwrite the history with each source row as version 1 of its id, with an unbounded validity interval."""
    time_cols = [lit(None).cast("timestamp_ntz").alias(name) for name in TIMES]
    write_cols = [lit(None).cast("bigint").alias(name) for name in WRITES]
    version_col = lit(1).cast("bigint").alias("version")
    value_cols = map(named, source.drop("id").columns)
    history.replace(
        sanitize_text(source).select(
            "id", version_col, *time_cols, *value_cols, *write_cols
        ),
        merge_column="id",
    )


def record_writes(history: StoredTable, writes: DataFrame) -> None:
    """Merge a batch of writes (`id`, `write_id`, `written_at`, `removed` and the value columns) into the history.

    Writes are applied per id in `write_id` order. No-op writes and writes at or below the id's last applied
    `write_id` are skipped, so loads are idempotent. Only newly opened or closed versions are written.
    """
    history_df = history.read()
    values = struct(
        *map(named, history_df.drop("id", "version", *TIMES, *WRITES).columns)
    )
    state = when(~col("removed"), values).alias("state")
    events = sanitize_text(writes).select("id", "write_id", "written_at", state)
    with key_set(writes.select("id")) as ids, scratch_folder(history.spark) as scratch:
        latest = materialize(
            _get_latest_versions(ids.matching(history_df), values), scratch
        )
        events = skew_join(
            events, latest.select("id", "passed"), ["id"], "left", by="write_id"
        )
        new_events = events.filter(~is_true(col("write_id") <= col("passed")))
        versions = materialize(
            _build_versions(
                union_by_name([latest, new_events]).drop("passed"), scratch
            ),
            scratch,
        )
        with key_set(versions.select("id", "version")) as changed_keys:
            if changed_keys.size:
                history.merge(changed_keys, versions)


def rows_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the table as of `timestamp`, including writes made at exactly that time."""
    return versions_as_of(history, [timestamp]).drop(
        "as_of", "version", *TIMES, *WRITES
    )


def versions_as_of(
    history: DataFrame,
    timestamps: Collection[datetime],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the versions valid at each timestamp, tagged with it in `as_of`. Zero-length intervals never match.

    Out-of-order write timestamps can make several versions of an id valid at once, in which case the highest is kept.
    Only the few versions after an id's first can supersede another, so most of the history skips that aggregation.
    """
    as_of = col("as_of")
    hot_keys = hot_keys or HotKeys(history, "id")
    timestamp_array = array(*map(wall_clock, sorted(set(timestamps)))).cast(
        "array<timestamp_ntz>"
    )
    is_outside_interval = is_true(col("valid_from") > as_of) | is_true(
        col("valid_to") <= as_of
    )
    valid_versions = history.withColumn("as_of", explode(timestamp_array)).filter(
        ~is_outside_interval
    )
    max_versions = (
        valid_versions.filter("version > 1")
        .groupBy("as_of", "id")
        .agg(F.max("version").alias("_highest"))
    )
    joined = skew_join(
        valid_versions,
        max_versions,
        ["as_of", "id"],
        "left",
        by="version",
        hot=hot_keys,
        hot_key="id",
    )
    return joined.filter(~is_true(col("version") < col("_highest"))).drop("_highest")


def _get_latest_versions(versions: DataFrame, values: Column) -> DataFrame:
    """Return each id's latest version as the write event that opened it, with a null state if it is closed."""
    event = struct(
        col("version").alias("stored_version"),
        col("opened_by").alias("write_id"),
        col("valid_from").alias("written_at"),
        when(col("closed_by").isNull(), values).alias("state"),
        greatest(*WRITES).alias("passed"),
    )
    return (
        versions.groupBy("id")
        .agg(max_by(event, "version").alias("event"))
        .select("id", "event.*")
    )


def _build_versions(events: DataFrame, folder: str) -> DataFrame:
    """Build the versions that the events open or close. Each id's stored version, if any, is its first event."""

    def with_previous_row(df: DataFrame, *columns: str) -> DataFrame:
        marked = df.withColumn("mark", struct(POSITION_COLUMNS[-1], *columns))
        return with_running_aggregate(
            marked, "neighbour", F.max, "mark", POSITION_COLUMNS, ["id"]
        ).drop("mark")

    state = col("state")
    is_stored = col("stored_version").isNotNull()
    lagged = with_previous_row(
        range_partition(events, ["id", "write_id"], folder), "state"
    )
    changes = lagged.filter(is_stored | ~state.eqNullSafe(col("neighbour.state"))).drop(
        "neighbour"
    )
    version_increment = coalesce("stored_version", state.isNotNull().cast("bigint"))
    changes = materialize(changes.withColumn("opens", version_increment), folder)

    numbered = with_running_aggregate(
        changes, "opened_before", F.sum, "opens", POSITION_COLUMNS, ["id"]
    )
    with_next = with_previous_row(
        numbered.withColumns({name: -col(name) for name in POSITION_COLUMNS}),
        "write_id",
        "written_at",
    )
    return with_next.filter(
        state.isNotNull() & (~is_stored | col("neighbour").isNotNull())
    ).select(
        "id",
        (zeroifnull("opened_before") + col("opens")).alias("version"),
        col("written_at").alias("valid_from"),
        col("neighbour.written_at").alias("valid_to"),
        "state.*",
        col("write_id").alias("opened_by"),
        col("neighbour.write_id").alias("closed_by"),
    )
