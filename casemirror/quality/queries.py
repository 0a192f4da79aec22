"""Predefined data quality queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from casemirror.defaults import CASE_TABLES
from casemirror.operators.stacking import union_by_name
from casemirror.plans.changes import filter_audits_for_table
from casemirror.plans.watermarks import get_change_cutoff
from casemirror.quality import copies, duplicates, integrity
from casemirror.quality.profile import profile_text
from casemirror.quality.validation import validate_results
from casemirror.scratch import new_work_folder
from casemirror.sources.store import TableStore
from casemirror.sources.tables import FolderTables


def key_count_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (case, range) keys whose row counts differ between the source and target lab results."""
    return copies.compare_key_counts(
        *_results_and_copy(spark, data_dir), ["case_id", "range_id"]
    )


def copy_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab result rows that exist only in the source or only in the target."""
    return copies.find_unmatched_rows(*_results_and_copy(spark, data_dir), "id")


def copy_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the target values that differ from the source row with the same id."""
    return copies.measure_value_drift(*_results_and_copy(spark, data_dir), "id")


def approx_copy_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the agreement between the source and target lab results for each entry year."""
    estimate = copies.estimate_agreement(
        *_results_and_copy(spark, data_dir), year("entered_date")
    )
    return estimate.withColumnRenamed("group", "entered_year")


def unaudited_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched result ids that an incremental refresh would miss because they have no recent audit record."""
    tables = FolderTables(spark, data_dir)
    return copies.find_missed_by_refresh(
        copies.find_mismatched_ids(tables["tox_results"], tables["tox_results_copy"]),
        filter_audits_for_table(tables["audits"], "tox_results"),
        get_change_cutoff(tables["copy_log"], "tox_results"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned references in the foreign keys that the extracts join on."""
    return integrity.count_orphans(FolderTables(spark, data_dir))


def case_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases with inconsistent dates or age."""
    tables = FolderTables(spark, data_dir)
    return integrity.find_date_inconsistencies(
        tables["cases"], tables["death_certificates"]
    )


def repeated_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case numbers shared by multiple cases."""
    return duplicates.find_duplicate_case_numbers(
        FolderTables(spark, data_dir)["cases"]
    )


def probable_duplicate_decedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of cases that probably describe the same death, using fuzzy name matching."""
    tables = FolderTables(spark, data_dir)
    return duplicates.find_similar_decedents(tables["cases"], tables["person_names"])


def linked_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each case to a group linked by shared case numbers, certificates or name records."""
    return duplicates.group_linked_cases(FolderTables(spark, data_dir)["cases"])


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column in the case tables."""
    tables = FolderTables(spark, data_dir)
    return profile_text({name: tables[name] for name in CASE_TABLES})


def validate_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lab results into accepted and quarantine tables, and read both back."""
    tables = FolderTables(spark, data_dir)
    store = TableStore(spark, new_work_folder(spark, "validation"))
    accepted, quarantine = validate_results(
        tables["tox_results"], tables["cases"], store
    )
    return union_by_name(
        [
            accepted.read().select("id", lit(True).alias("accepted")),
            quarantine.read().select("id", lit(False).alias("accepted"), "reasons"),
        ]
    )


def _results_and_copy(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = FolderTables(spark, data_dir)
    return tables["tox_results"], tables["tox_results_copy"]
