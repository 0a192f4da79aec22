"""Predefined extract queries over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from casemirror.defaults import CASE_YEARS
from casemirror.extracts import reports
from casemirror.extracts.deidentified import publish_deidentified
from casemirror.extracts.publish import (
    Recipient,
    publication_summary,
    publish_extracts,
    publish_to_recipients,
    yearly_summary,
)
from casemirror.scratch import new_work_folder
from casemirror.sources.published import PublishedFolder
from casemirror.sources.sql import run_query
from casemirror.sources.tables import FolderTables

CAUSE_LINES_OF_YEARS = """
    SELECT line.certificate_id, line.id AS cause_id, line.death_cause
    FROM cases
    JOIN death_causes AS line ON line.certificate_id = cases.certificate_id
    WHERE startswith(case_num, ?) OR startswith(case_num, ?) OR startswith(case_num, ?) OR startswith(case_num, ?)
    ORDER BY case_num, line.certificate_id, line.id, cases.id
"""


def extract_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decedent's name, scene narrative, demographics and home address."""
    return reports.case_report(FolderTables(spark, data_dir), CASE_YEARS)


def extract_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's housing status, incident place and incident address."""
    return reports.incident_report(FolderTables(spark, data_dir), CASE_YEARS)


def extract_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's certificate: causes A to D, manner, hold reason, pathologists and signer."""
    return reports.certificate_report(FolderTables(spark, data_dir), CASE_YEARS)


def certificate_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's certificate without the pivoted causes, for consumers that need cause lines as rows."""
    return reports.certificate_detail_report(FolderTables(spark, data_dir), CASE_YEARS)


def extract_death_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's place of death, hospital and address."""
    return reports.death_location_report(FolderTables(spark, data_dir), CASE_YEARS)


def extract_toxicology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's non-deleted laboratory results, split into quantitative and qualitative values."""
    return reports.toxicology_report(FolderTables(spark, data_dir), CASE_YEARS)


def cause_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each certificate's cause lines into columns A to D."""
    return reports.pivot_causes(FolderTables(spark, data_dir)["death_causes"])


def query_cause_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause lines for the configured case years using a parameterised SQL query."""
    source = FolderTables(spark, data_dir)
    tables = {name: source[name] for name in ("cases", "death_causes")}
    return run_query(spark, CAUSE_LINES_OF_YEARS, tables, CASE_YEARS)


def publish_case_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extracts twice to one folder to simulate consecutive daily runs, and summarise the final output."""
    source = FolderTables(spark, data_dir)
    output = new_work_folder(spark, "extracts")
    publish_extracts(source, CASE_YEARS, output)
    return publication_summary(publish_extracts(source, CASE_YEARS, output))


def publish_recipient_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to two recipients, republish with fewer case years, and summarise each one's final output by year."""
    source = FolderTables(spark, data_dir)
    folders = {
        name: new_work_folder(spark, name) for name in ("surveillance", "research")
    }
    publish_to_recipients(
        source,
        {
            name: Recipient(folder, (*CASE_YEARS, "22"))
            for name, folder in folders.items()
        },
    )
    updated_recipients = {
        "surveillance": Recipient(folders["surveillance"], CASE_YEARS),
        "research": Recipient(
            folders["research"], CASE_YEARS, {"toxicology": ("18", "19", "20")}
        ),
    }
    return yearly_summary(publish_to_recipients(source, updated_recipients))


def publish_deidentified_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the k-anonymous (k = 10) dataset for external researchers and read it back."""
    output = PublishedFolder(spark, new_work_folder(spark, "research"))
    return publish_deidentified(FolderTables(spark, data_dir), output).rows
