"""Certificate turnaround and backlog metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    percentile,
    sequence,
    try_divide,
    unix_date,
    when,
    year,
)

from casemirror.operators.joins import decode, lookup
from casemirror.records import join_certificates
from casemirror.sources.tables import Tables


def turnaround(tables: Tables) -> DataFrame:
    """Summarize days from case entry to certificate completion per pathologist and entry year.

    Quantiles are exact. Spark keeps one counter per distinct duration, regardless of the number of cases.
    """
    turnaround_days = datediff("completed", "entered_date")
    summary = (
        _entered_cases(tables)
        .withColumn("days", when(turnaround_days >= 0, turnaround_days))
        .groupBy("pathologist_id", year("entered_date").alias("entered_year"))
        .agg(
            count("*").alias("case_count"),
            count_if(col("completed").isNull()).alias("pending"),
            count("days").alias("completed"),
            percentile("days", [0.5, 0.9]).alias("quantiles"),
            F.max("days").alias("max_days"),
        )
    )
    return lookup(
        summary, tables["person_names"], "pathologist_id", pathologist="complete_name"
    ).select(
        "pathologist_id",
        "entered_year",
        "pathologist",
        "case_count",
        "pending",
        "completed",
        col("quantiles")[0].alias("median_days"),
        col("quantiles")[1].alias("p90_days"),
        "max_days",
    )


def daily_backlog(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    """Return the count and mean age in days of cases awaiting a certificate, per hold reason and day.

    Each case emits +1 on its open date and -1 on its close date. The backlog is the running sum of
    these daily deltas, which avoids exploding each case into one row per day.
    """
    entry_date = col("entered_date")
    close_date = when(col("completed").isNotNull(), greatest(entry_date, "completed"))
    events = create_map(
        lit(1), entry_date, lit(-1), close_date, lit(0), lit(start_date)
    )
    daily_deltas = (
        decode(
            _entered_cases(tables),
            tables["code_items"],
            pending_reason="cause_of_hold_id",
        )
        .select("pending_reason", entry_date, explode(events).alias("change", "day"))
        .filter(col("day") <= end_date)
        .groupBy("pending_reason", greatest("day", lit(start_date)).alias("day"))
        .agg(
            F.sum("change").alias("cases"),
            F.sum(col("change") * unix_date(entry_date)).alias("entry_days"),
        )
    )

    # The zero delta above gives every reason a row on start_date. Totals are forward-filled until the next delta.
    window = Window.partitionBy("pending_reason").orderBy("day")
    running_totals = daily_deltas.select(
        "pending_reason",
        sequence(
            "day", coalesce(date_sub(lead("day").over(window), 1), lit(end_date))
        ).alias("days"),
        F.sum("cases").over(window).alias("open_cases"),
        F.sum("entry_days").over(window).alias("entry_days"),
    )
    days_open = unix_date("backlog_date") * col("open_cases") - col("entry_days")
    return running_totals.withColumn("backlog_date", explode("days")).select(
        "pending_reason",
        "backlog_date",
        "open_cases",
        try_divide(days_open, "open_cases").alias("mean_days_open"),
    )


def _entered_cases(tables: Tables) -> DataFrame:
    """Return cases with an entry date and a certificate, adding the certificate's completion date as `completed`."""
    dated_cases = tables["cases"].dropna(subset="entered_date")
    cases = join_certificates(
        dated_cases, tables["death_certificates"], "date_completed", "cause_of_hold_id"
    )
    return cases.withColumn("completed", col("date_completed").cast("date"))
