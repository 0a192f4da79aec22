"""Late-arrival metrics and per-case change counts for the audit feed. Duplicate audit rows are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    shiftright,
    when,
    zeroifnull,
)

from casemirror.defaults import LOOKBACK_HOURS
from casemirror.functions.columns import sum_where
from casemirror.functions.times import elapsed, hour_boundaries, lookback_cutoff
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import keep_matching, lookup, skew_join
from casemirror.operators.running import with_running_aggregate
from casemirror.operators.stacking import union_by_name
from casemirror.scratch import materialize, scratch_folder

# Audit ids are bucketed into blocks of 2**20 ids and spans of 2**22 blocks, giving at most 2**22 spans.
# This limits every window partition over ids to about four million narrow rows.
BLOCK_BITS, SPAN_BITS = 20, 42


def summarize_late_audits(
    audits: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Count each table's out-of-order audit rows and how many of them the lookback window would miss."""
    event_time = col("dte")
    high_watermark = col("high_mark")
    return (
        _with_high_watermark(
            audits.select("id", lower("table_name").alias("table_name"), "dte")
        )
        .groupBy("table_name")
        .agg(
            count("*").alias("audit_rows"),
            count_if(event_time < high_watermark).alias("late_rows"),
            count_if(
                event_time < lookback_cutoff(high_watermark, lookback_hours)
            ).alias("beyond_lookback"),
            F.max(elapsed(event_time, high_watermark)).alias("max_hours_late"),
        )
    )


def count_missed_by_lookback(audits: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Count the audit rows that each lookback window, in `hours`, misses in the worst case.

    The worst case is a load just before each audit row is written, as with a continuously refreshed replica. Actual
    load times are ignored, so a replica that is loaded less often misses fewer rows.
    """
    lag_hours = hour_boundaries(col("dte"), col("high_mark")).alias("hours_behind")
    missed_count = sum_where(col("hours_behind") >= col("hours"), "count")
    return (
        _with_high_watermark(audits.select("id", "dte"))
        .groupBy(lag_hours)
        .count()
        .withColumn("hours", explode(lit(list(lookbacks))))
        .groupBy("hours")
        .agg(F.sum("count").alias("audit_rows"), missed_count.alias("worst_case_rows"))
        .withColumn("worst_case_share", col("worst_case_rows") / col("audit_rows"))
    )


def count_changes_per_case(
    cases: DataFrame, certificates: DataFrame, audits: DataFrame
) -> DataFrame:
    """Return each case's change count, first and last change time, table count and post-completion change count.

    Cases and audits are many-to-many on case number, so they are never joined at row level. Audits after a case
    number's last completion count towards all of its completed cases. Only audits between its first and last
    completion need to be ordered by time, and most case numbers have a single completion.
    """
    completions = lookup(cases, certificates, "certificate_id", moment="date_completed")
    with scratch_folder(cases.sparkSession) as scratch:
        completions = materialize(
            completions.select("id", "case_num", "moment"), scratch
        )
        completion_ranges = completions.groupBy("case_num").agg(
            F.min("moment").alias("first"), F.max("moment").alias("last")
        )
        return materialize(
            _aggregate_per_case(
                completions,
                materialize(_preaggregate_changes(audits, completion_ranges), scratch),
            )
        )


def _aggregate_per_case(completions: DataFrame, changes: DataFrame) -> DataFrame:
    totals_by_case_num = changes.groupBy("case_num").agg(
        F.sum("changes").alias("changes"),
        count_distinct("table_name").alias("tables_changed"),
        F.min("first_change").alias("first_change"),
        F.max("last_change").alias("last_change"),
        F.sum("after_last").alias("after_last"),
        sum_where(col("moment").isNotNull(), "changes").alias("in_between"),
    )
    hot_keys = HotKeys(completions, ["case_num", "moment"], "case_num")
    joined_df = skew_join(
        completions,
        _count_changes_until_completion(completions, changes),
        ["case_num", "moment"],
        "left",
        by="id",
        hot=hot_keys,
    )
    changes_after_completion = col("after_last") + zeroifnull(
        col("in_between") - col("changes_until")
    )
    return skew_join(
        joined_df, totals_by_case_num, ["case_num"], "left", by="id", hot=hot_keys
    ).select(
        col("id").alias("case_id"),
        "case_num",
        zeroifnull("changes").alias("changes"),
        zeroifnull("tables_changed").alias("tables_changed"),
        "first_change",
        "last_change",
        zeroifnull(when(col("moment").isNotNull(), changes_after_completion)).alias(
            "changes_after_completion"
        ),
    )


def _with_high_watermark(audits: DataFrame) -> DataFrame:
    """Drop duplicate and undated audit rows and add `high_mark`, the running maximum of `dte` in id order."""
    bucketed_audits = (
        audits.dropna(subset="dte")
        .distinct()
        .withColumns(
            {"span": shiftright("id", SPAN_BITS), "block": shiftright("id", BLOCK_BITS)}
        )
    )
    running_max_df = with_running_aggregate(
        bucketed_audits, "latest_before", F.max, "dte", order=["span", "block", "id"]
    )
    return running_max_df.select(
        *audits.columns, greatest("dte", "latest_before").alias("high_mark")
    )


def _preaggregate_changes(audits: DataFrame, completion_ranges: DataFrame) -> DataFrame:
    """Count distinct audit rows by case number, table and `moment` (null outside the number's completion range)."""
    case_audits = audits.dropna(subset="case_number").withColumnRenamed(
        "case_number", "case_num"
    )
    changes = case_audits.select(
        "id", "case_num", lower("table_name").alias("table_name"), "dte"
    ).distinct()
    event_time = col("dte")
    time_in_range = when(
        (event_time > col("first")) & (event_time <= col("last")), event_time
    )
    return (
        skew_join(
            changes,
            completion_ranges,
            ["case_num"],
            by="id",
            hot=HotKeys(case_audits, "case_num"),
        )
        .groupBy("case_num", "table_name", time_in_range.alias("moment"))
        .agg(
            count("*").alias("changes"),
            count_if(event_time > col("last")).alias("after_last"),
            F.min(event_time).alias("first_change"),
            F.max(event_time).alias("last_change"),
        )
    )


def _count_changes_until_completion(
    completions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the running count of in-range changes at each completion, for case numbers that have such changes."""
    changes_in_range = changes.select("case_num", "moment", "changes").dropna()
    matched_completions = keep_matching(
        completions.select("case_num", "moment").dropna(),
        changes_in_range.select("case_num"),
    )
    timeline = (
        union_by_name(
            [
                changes_in_range,
                matched_completions.withColumn("is_completion", lit(True)),
            ]
        )
        .groupBy("case_num", col("moment").cast("date").alias("day"), "moment")
        .agg(
            F.sum("changes").alias("changes"),
            bool_or("is_completion").alias("is_completion"),
        )
    )
    return (
        with_running_aggregate(
            timeline,
            "earlier",
            F.sum,
            "changes",
            order=["day", "moment"],
            keys=["case_num"],
        )
        .filter(col("is_completion"))
        .select(
            "case_num",
            "moment",
            (zeroifnull("earlier") + zeroifnull("changes")).alias("changes_until"),
        )
    )
