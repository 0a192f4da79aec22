"""Business definitions for the case tables, shared by extracts, surveillance and analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    when,
)

from casemirror.functions.lab import is_detected
from casemirror.functions.text import normalized
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import skew_join
from casemirror.scratch import materialize
from casemirror.session import fits_broadcast

# Inclusive lower and upper bounds of each age band, in years.
AGE_BANDS = ((0, 17), (18, 34), (35, 54), (55, 74), (75, 120))

UNKNOWN_CATEGORY = "Unknown"


def age_band() -> Column:
    """Return a case's age band, such as 18-34, or null if the age is missing or out of range."""
    return coalesce(
        *[
            when(col("age_years").between(low, high), f"{low}-{high}")
            for low, high in AGE_BANDS
        ]
    )


def case_number() -> Column:
    """Return the case number, falling back to `c_case_num` for cremation-only cases, which have no `case_num`."""
    return coalesce("case_num", "c_case_num")


def filter_active_results(tox_results: DataFrame) -> DataFrame:
    """Return the lab results that are not soft-deleted. Rows with a null `is_deleted` flag are excluded."""
    return tox_results.filter(col("is_deleted") == lit(False))


def detected_analyte() -> Column:
    """Return the normalised analyte if the result reports it as detected, otherwise null."""
    return when(is_detected(col("result_text")), normalized("analyte"))


def get_detected_analytes(tox_results: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the distinct (`case_id`, `analyte`) pairs detected in active results for the given cases."""
    detected = (
        filter_active_results(tox_results)
        .select("case_id", detected_analyte().alias("analyte"))
        .dropna()
        .distinct()
    )
    return detected.join(
        cases.select(col("id").alias("case_id")), "case_id", "left_semi"
    )


def filter_overdose_cases(
    cases: DataFrame, certificates: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the cases whose certificate the examiner flagged as a probable overdose."""
    overdose_certificates = certificates.filter(col("drug_related")).select(
        col("id").alias("certificate_id")
    )
    return skew_join(
        cases,
        overdose_certificates,
        ["certificate_id"],
        "left_semi",
        by="id",
        hot=hot_keys,
    )


def join_certificates(
    cases: DataFrame, certificates: DataFrame, *columns: str
) -> DataFrame:
    """Inner join cases to their certificates, adding the given certificate columns."""
    details = certificates.select(col("id").alias("certificate_id"), *columns)
    return skew_join(cases, details, ["certificate_id"], by="id")


def with_races(df: DataFrame, hot_keys: HotKeys, code_items: DataFrame) -> DataFrame:
    """Add `races`, the sorted distinct descriptions of a row's `race_codes`, or null if there are none.

    `df` must derive from the cases in `hot_keys.table`. Their few distinct code arrays are each decoded once,
    which avoids exploding and regrouping `df`.
    """
    descriptions = code_items.select("code", "description").dropna()
    race_lookup = (
        hot_keys.table.select("race_codes")
        .distinct()
        .withColumn("code", explode("race_codes"))
        .join(descriptions, "code")
        .groupBy("race_codes")
        .agg(sort_array(collect_set("description")).alias("races"))
    )
    if not fits_broadcast(hot_keys.table):
        # Materialise the lookup so Spark knows how small it is before shuffling `df` for the join.
        race_lookup = materialize(race_lookup)
    return skew_join(df, race_lookup, ["race_codes"], "left", hot=hot_keys)
