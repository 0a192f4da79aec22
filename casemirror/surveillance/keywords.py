"""Daily keyword surveillance of death certificate hold notes."""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    lit,
    when,
    zeroifnull,
)

from casemirror.functions.text import contains_all
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import (
    decode,
    flag_matches,
    join_children,
    lookup,
    filter_referenced_rows,
    skew_join,
)
from casemirror.records import case_number
from casemirror.scratch import materialize, scratch_folder
from casemirror.session import run_concurrently
from casemirror.sources.snapshots import SnapshotSeries
from casemirror.sources.tables import Tables, literal_rows

SNAPSHOT_PREFIX = "KeywordCaseSnapshot"

SNAPSHOT_COLUMNS = (
    "case_num",
    "last_name",
    "first_name",
    "middle_name",
    "age_years",
    "birth_date",
    "death_date",
    "gender",
    "race",
    "ethnicity",
    "death_cause",
    "synopsis",
    "narrative_det",
    "is_new",
)

# Columns of the cases table needed to build a snapshot.
CASE_COLUMNS = (
    "id case_num entered_date certificate_id name_id age_years birth_date death_date gender_id ethnicity_id "
    "race_codes synopsis narrative_det"
).split()


def filter_entered_as_of(cases: DataFrame, as_of_date: date) -> DataFrame:
    """Return cases entered on or before `as_of_date`. Cases with a null entry date are always included."""
    return cases.filter(
        col("entered_date").isNull() | (col("entered_date") <= as_of_date)
    )


def find_certificates_by_keywords(
    certificates: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return the `certificate_id` of each certificate whose hold note contains all terms."""
    matched = certificates.filter(contains_all(col("cause_hold_other"), terms))
    return matched.select(col("id").alias("certificate_id"))


def get_cases_for_certificates(
    certificate_ids: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return the cases for the given certificates, with `case_num` set to the effective case number."""
    matched = skew_join(
        cases, certificate_ids, ["certificate_id"], "left_semi", by="id"
    )
    return matched.withColumn("case_num", case_number())


class KeywordMatches(NamedTuple):
    """The small set of cases matched by a keyword search, and their certificates' cause-of-death lines."""

    cases: DataFrame
    lines: DataFrame


def find_matches(
    tables: Tables, terms: Sequence[str], folder: str | None = None
) -> KeywordMatches:
    """Scan each table once and materialize the matches, so Spark knows they are small and joins without a shuffle."""
    certificates = tables["death_certificates"]
    with scratch_folder(certificates.sparkSession) as scratch:
        certificate_ids = materialize(
            find_certificates_by_keywords(certificates, terms).hint("rebalance"),
            scratch,
        )
        lines = tables["death_causes"].select(
            "certificate_id", col("id").alias("line_id"), "death_cause"
        )
        lines = skew_join(
            lines, certificate_ids, ["certificate_id"], "left_semi", by="line_id"
        )
        matched_dfs = [
            df.hint("rebalance")
            for df in (
                get_cases_for_certificates(certificate_ids, tables["cases"]).select(
                    CASE_COLUMNS
                ),
                lines,
            )
        ]
        return KeywordMatches(
            *run_concurrently(
                certificates.sparkSession,
                lambda df: materialize(df, folder),
                matched_dfs,
            )
        )


def flag_new_rows(
    df: DataFrame, previous: DataFrame | None, key: str = "case_num"
) -> DataFrame:
    """Add `is_new`: 1 if the key is absent from `previous` or `previous` is None, otherwise null."""
    if previous is None:
        return df.withColumn("is_new", lit(1))
    flagged = flag_matches(df, previous.select(key), "_seen")
    return flagged.withColumn("is_new", when(~col("_seen"), 1)).drop("_seen")


def build_snapshot(
    matches: KeywordMatches, tables: Tables, previous: DataFrame | None
) -> DataFrame:
    """Return one row per matched case, cause line and race, with demographics, narrative and `is_new`."""
    codes = tables["code_items"]
    names = filter_referenced_rows(tables["person_names"], matches.cases, "name_id")
    races = codes.select(
        col("code").alias("race_code"), col("description").alias("race")
    )

    hot_keys = HotKeys(matches.cases, "name_id")
    df = flag_new_rows(
        join_children(matches.cases, matches.lines, "certificate_id"), previous
    )
    df = lookup(
        df, names, "name_id", "last_name", "first_name", "middle_name", hot=hot_keys
    )
    df = decode(df, codes, gender="gender_id", ethnicity="ethnicity_id")
    df = df.withColumn("race_code", explode_outer("race_codes")).join(
        races, "race_code", "left"
    )
    return df.orderBy("case_num", "id", "line_id").select(*SNAPSHOT_COLUMNS)


def run_surveillance(
    tables: Tables, terms: Sequence[str], folder: str, run_date: date
) -> DataFrame:
    """Save the daily snapshot, flagging cases new since the previous one, and return a one-row summary.

    Idempotent: rerunning a date overwrites its snapshot and returns the same summary. No notification is sent.
    """
    cases = filter_entered_as_of(tables["cases"], run_date)
    series = SnapshotSeries(cases.sparkSession, folder, SNAPSHOT_PREFIX)
    previous_date = series.latest_before(run_date)
    previous = series.read(previous_date) if previous_date else None
    with scratch_folder(cases.sparkSession) as scratch:
        matches = find_matches(ChainMap({"cases": cases}, tables), terms, scratch)
        snapshot = series.save(run_date, build_snapshot(matches, tables, previous))

    counts_by_case = snapshot.groupBy("case_num").agg(
        count("*").alias("rows"), count("is_new").alias("new")
    )
    summary = counts_by_case.agg(
        lit(run_date).alias("run_date"),
        lit(series.name_of(run_date)).alias("snapshot_name"),
        lit(series.name_of(previous_date) if previous_date else None)
        .cast("string")
        .alias("previous_name"),
        zeroifnull(F.sum("rows")).alias("total_rows"),
        zeroifnull(F.sum("new")).alias("new_rows"),
        count_if(col("new") > 0).alias("new_cases"),
    )
    return literal_rows(cases.sparkSession, summary.collect(), summary.schema)
