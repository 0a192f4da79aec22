"""An incrementally maintained summary table of laboratory results per case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from casemirror.functions.text import normalized
from casemirror.operators.key_sets import key_set
from casemirror.operators.stacking import union_by_name
from casemirror.records import filter_active_results
from casemirror.sources.store import StoredTable, Version


def summarize_cases(results: DataFrame, refreshed: bool) -> DataFrame:
    """Aggregate active results per case: result count, distinct analyte count and latest entry date."""
    return (
        filter_active_results(results)
        .dropna(subset="case_id")
        .groupBy("case_id")
        .agg(
            count("*").alias("results"),
            count_distinct(normalized("analyte")).alias("analytes"),
            F.max("entered_date").alias("last_entered"),
            lit(refreshed).alias("refreshed"),
        )
    )


def refresh_summary(
    summary: StoredTable,
    results: DataFrame,
    previous_results: DataFrame,
    changed_ids: DataFrame,
) -> Version:
    """Recompute the summary for cases with a changed result, deleting those left without active results.

    A result can be reassigned or deleted, so the case it belonged to in `previous_results` is recomputed too.
    """
    with key_set(changed_ids.toDF("id")) as changed_keys:
        affected = changed_keys.matching(
            union_by_name(
                df.select("id", "case_id") for df in (results, previous_results)
            )
        )
        with key_set(affected.dropna().select("case_id")) as case_keys:
            return summary.merge(
                case_keys, summarize_cases(case_keys.matching(results), refreshed=True)
            )
