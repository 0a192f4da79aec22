"""Predefined analytics queries over a directory of source tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from casemirror.analytics import laboratory, mortality, overdoses, workload
from casemirror.defaults import REFERENCE_TIME
from casemirror.records import filter_overdose_cases
from casemirror.sources.tables import FolderTables

BACKLOG_START = date(2018, 1, 1)


def overdose_case_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per probable overdose death, with its causes and detected drugs."""
    return overdoses.build_overdose_cases(FolderTables(spark, data_dir))


def monthly_overdose_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count probable overdose deaths per county and month, with undecided cases and a rolling 12-month total."""
    return overdoses.monthly_deaths(FolderTables(spark, data_dir))


def weekly_overdose_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a county's probable overdose deaths spike above its recent baseline."""
    return overdoses.weekly_alerts(FolderTables(spark, data_dir))


def overdose_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count probable overdose deaths on a 0.01-degree grid, with totals that include adjacent cells."""
    return overdoses.hotspots(FolderTables(spark, data_dir))


def latest_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest laboratory result per case, analyte and specimen."""
    return laboratory.get_latest_results(FolderTables(spark, data_dir)["tox_results"])


def blood_level_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum blood level of each tracked drug per case."""
    return laboratory.aggregate_blood_levels(
        FolderTables(spark, data_dir)["tox_results"]
    )


def approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median, 90th and 99th percentile concentrations per analyte, specimen and unit."""
    return laboratory.concentration_quantiles(
        FolderTables(spark, data_dir)["tox_results"]
    )


def analyte_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's quarterly positivity rate among tested deaths and flag the quarter of first detection."""
    tables = FolderTables(spark, data_dir)
    return laboratory.quarterly_trends(tables["cases"], tables["tox_results"])


def frequent_drug_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent drug combinations in probable overdose deaths."""
    tables = FolderTables(spark, data_dir)
    cases = filter_overdose_cases(tables["cases"], tables["death_certificates"])
    return laboratory.frequent_combinations(cases, tables["tox_results"])


def leading_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent immediate causes of death per year and manner."""
    return mortality.rank_causes(FolderTables(spark, data_dir))


def county_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths by residence, incident and death county."""
    return mortality.flows_between_counties(FolderTables(spark, data_dir))


def deaths_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly deaths and probable overdoses by gender, ethnicity, housing, age band and race."""
    return mortality.demographic_table(FolderTables(spark, data_dir))


def certificate_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize turnaround time from case entry to certificate completion per pathologist and year."""
    return workload.turnaround(FolderTables(spark, data_dir))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of cases awaiting a certificate per hold reason, through the day before `REFERENCE_TIME`."""
    return workload.daily_backlog(
        FolderTables(spark, data_dir),
        BACKLOG_START,
        REFERENCE_TIME.date() - timedelta(days=1),
    )
