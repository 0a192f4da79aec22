"""Publish a k-anonymous, case-level dataset for external researchers.

The dataset excludes names, case numbers, IDs and narratives, and its row order reveals nothing about them.
Quasi-identifiers of cases in small groups are suppressed one at a time until the group reaches the minimum size.
This protects against re-identification but not attribute disclosure: all cases in a group may still share the same
manner of death.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, when, year

from casemirror.functions.text import normalized
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import decode, lookup
from casemirror.operators.stacking import repeat_rows
from casemirror.records import UNKNOWN_CATEGORY, age_band
from casemirror.scratch import materialize, scratch_folder
from casemirror.sources.published import PublishedFolder
from casemirror.sources.tables import Tables

# Attributes an outsider could use to re-identify a person, and the outcomes published for research.
QUASI_IDENTIFIERS = ("death_year", "age_band", "gender", "county")
SENSITIVE_ATTRIBUTES = ("manner", "drug_related")

SUPPRESSION_ORDER = ("county", "gender", "age_band")
MIN_GROUP_SIZE = 10


class Release(NamedTuple):
    """The published rows as read back, released case counts per suppression level, and the withheld case count."""

    rows: DataFrame
    released: list[int]
    withheld: int


def publish_deidentified(
    source: Tables,
    output: PublishedFolder,
    suppression_order: Sequence[str] = SUPPRESSION_ORDER,
    least_group: int = MIN_GROUP_SIZE,
) -> Release:
    """Overwrite the `cases` output with a dataset that has at least `least_group` rows per quasi-identifier group.

    Start with no suppression, then suppress one more column from `suppression_order` at each level. Each level
    groups the unreleased cases by the remaining quasi-identifiers and releases the groups that meet the minimum
    size. Suppressed values are null.
    """
    if not set(suppression_order) <= set(QUASI_IDENTIFIERS) or len(
        set(suppression_order)
    ) < len(suppression_order):
        raise ValueError(
            f"Name each trait to hide once, from {', '.join(QUASI_IDENTIFIERS)}"
        )
    level = col("hidden_traits")
    with scratch_folder(output.spark) as scratch:
        counts_df = materialize(
            _with_suppression_levels(
                _case_counts(source), suppression_order, least_group
            ),
            scratch,
        )
        counts_by_level = dict(counts_df.groupBy(level).sum("cases").collect())
        suppression_exprs = {
            column: when(level <= index, col(column))
            for index, column in enumerate(suppression_order)
        }
        # Re-aggregate after suppression so that runs of consecutive rows do not leak the suppressed values.
        grouped = (
            counts_df.dropna(subset="hidden_traits")
            .withColumns(suppression_exprs)
            .groupBy(*QUASI_IDENTIFIERS, level, *SENSITIVE_ATTRIBUTES)
        )
        published_df = output.publish(
            "cases", repeat_rows(grouped.agg(F.sum("cases").alias("cases")), "cases")
        )
    return Release(
        published_df,
        [counts_by_level.get(level, 0) for level in range(len(suppression_order) + 1)],
        counts_by_level.get(None, 0),
    )


def _case_counts(source: Tables) -> DataFrame:
    """Count cases by quasi-identifiers and sensitive attributes. Downstream steps use only these counts."""
    hot_keys = HotKeys(source["cases"], "home_address_id", "certificate_id")
    cases_df = lookup(
        hot_keys.table, source["addresses"], "home_address_id", "county", hot=hot_keys
    )
    cases_df = lookup(
        cases_df,
        source["death_certificates"],
        "certificate_id",
        "drug_related",
        hot=hot_keys,
    )
    cases_df = decode(
        cases_df, source["code_items"], gender="gender_id", manner="manner_id"
    )
    exprs = (
        year("death_date").cast("string"),
        age_band(),
        col("gender"),
        normalized("county"),
    )
    quasi_identifiers = [
        coalesce(nullif(expr, lit("")), lit(UNKNOWN_CATEGORY)) for expr in exprs
    ]
    return (
        cases_df.groupBy(*quasi_identifiers, *SENSITIVE_ATTRIBUTES)
        .count()
        .toDF(*QUASI_IDENTIFIERS, *SENSITIVE_ATTRIBUTES, "cases")
    )


def _with_suppression_levels(
    counts_df: DataFrame, suppression_order: Sequence[str], least_group: int
) -> DataFrame:
    """Add the suppression level as `hidden_traits`, which is null for withheld cases.

    Released rows stay partitioned by all quasi-identifiers, so only rare combinations share a coarser window.
    """
    counts_df = counts_df.withColumn("hidden_traits", lit(None).cast("int"))
    is_released = isnotnull("hidden_traits")
    for level in range(len(suppression_order) + 1):
        partition_keys = [
            (
                when(is_released, col(column))
                if column in suppression_order[:level]
                else column
            )
            for column in QUASI_IDENTIFIERS
        ]
        meets_min_size = (
            F.sum("cases").over(Window.partitionBy(*partition_keys, is_released))
            >= least_group
        )
        counts_df = counts_df.withColumn(
            "hidden_traits", coalesce("hidden_traits", when(meets_min_size, level))
        )
    return counts_df
