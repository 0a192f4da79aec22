"""Predefined surveillance queries over a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemirror.defaults import REFERENCE_TIME, KEYWORDS
from casemirror.operators.stacking import union_by_name
from casemirror.scratch import new_work_folder
from casemirror.sources.tables import FolderTables
from casemirror.surveillance.keywords import (
    filter_entered_as_of,
    find_matches,
    run_surveillance,
    build_snapshot,
)

FIRST_RUN_DATE = date(2021, 5, 31)
PREVIOUS_RUN_DATE = date(2021, 12, 15)


def keyword_case_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases whose hold note contains all keywords, flagging case numbers new since the previous run."""
    tables = FolderTables(spark, data_dir)
    matches = find_matches(tables, KEYWORDS)
    return build_snapshot(
        matches, tables, previous=filter_entered_as_of(matches.cases, PREVIOUS_RUN_DATE)
    )


def keyword_surveillance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run surveillance for three dates in one directory, rerun the last date, and return one summary row per run."""
    source = FolderTables(spark, data_dir)
    snapshot_dir = new_work_folder(spark, "snapshots")
    table_names = (
        "cases",
        "death_certificates",
        "death_causes",
        "person_names",
        "code_items",
    )
    tables = {name: source[name] for name in table_names}
    run_dates = (
        FIRST_RUN_DATE,
        PREVIOUS_RUN_DATE,
        REFERENCE_TIME.date(),
        REFERENCE_TIME.date(),
    )
    return union_by_name(
        run_surveillance(tables, KEYWORDS, snapshot_dir, run_date).select(
            lit(run_number).alias("run_number"), "*"
        )
        for run_number, run_date in enumerate(run_dates, start=1)
    )
