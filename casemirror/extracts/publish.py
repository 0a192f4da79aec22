"""Daily job that publishes the extracts as CSV files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    substring,
    zeroifnull,
)

from casemirror.defaults import CASE_TABLES
from casemirror.extracts import reports
from casemirror.functions.columns import named
from casemirror.functions.text import starts_with_any
from casemirror.operators.stacking import union_by_name
from casemirror.session import run_concurrently
from casemirror.sources.published import PublishedFolder
from casemirror.sources.tables import Tables

REPORTS = {
    "cases": reports.case_report,
    "incidents": reports.incident_report,
    "certificates": reports.certificate_report,
    "death_locations": reports.death_location_report,
    "toxicology": reports.toxicology_report,
}

# Maps column names to the CSV headers that recipients expect.
HEADER_ALIASES = {"probable_od": "Probable OD"}


@dataclass(frozen=True)
class Recipient:
    """A recipient's output folder and case number `prefixes`, with per-report overrides in `report_prefixes`."""

    folder: str
    prefixes: Sequence[str]
    report_prefixes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    archive: str | None = None

    def __post_init__(self) -> None:
        if unknown_reports := self.report_prefixes.keys() - REPORTS.keys():
            raise ValueError(
                f"There is no report {', '.join(sorted(unknown_reports))}; choose from {', '.join(REPORTS)}"
            )


def publish_extracts(
    source: Tables, prefixes: Sequence[str], folder: str
) -> dict[str, DataFrame]:
    """Publish all reports for one recipient and read them back, keyed by report name."""
    published = publish_to_recipients(source, {folder: Recipient(folder, prefixes)})
    return {report: report_df for (_, report), report_df in published.items()}


def publish_to_recipients(
    source: Tables, recipients: Mapping[str, Recipient]
) -> dict[tuple[str, str], DataFrame]:
    """Publish the reports concurrently, replacing earlier output, and read them back keyed by (recipient, report).

    The CSV files have a header, write nulls as blanks, and preserve the sort order when read in file name order.
    Each report is joined and sorted once for the union of all requested prefixes, then filtered per recipient.
    """
    tables = {name: source[name] for name in CASE_TABLES}
    spark = tables["cases"].sparkSession

    def publish_report(report: str) -> dict[str, DataFrame]:
        prefixes = {
            name: recipient.report_prefixes.get(report, recipient.prefixes)
            for name, recipient in recipients.items()
        }
        report_df = REPORTS[report](
            tables, sorted(set().union(*prefixes.values()))
        ).withColumnsRenamed(HEADER_ALIASES)

        def write_for_recipient(name: str) -> DataFrame:
            folder = PublishedFolder(
                spark, recipients[name].folder, "csv", recipients[name].archive
            )
            return folder.publish(
                report,
                report_df.filter(starts_with_any(col("case_num"), prefixes[name])),
            )

        if len(recipients) > 1:
            # Caching preserves partition order, unlike writing to files and reading them back.
            report_df.persist()
        try:
            return dict(
                zip(
                    recipients,
                    run_concurrently(spark, write_for_recipient, recipients, width=1),
                    strict=True,
                )
            )
        finally:
            if report_df.is_cached:
                report_df.unpersist()

    published = dict(
        zip(REPORTS, run_concurrently(spark, publish_report, REPORTS), strict=True)
    )
    return {
        (name, report): published[report][name]
        for name in recipients
        for report in REPORTS
    }


def publication_summary(published: Mapping[str, DataFrame]) -> DataFrame:
    """Count the columns, rows, distinct case numbers and blank cells in each report."""
    return union_by_name(
        report_df.agg(
            lit(report).alias("report"),
            lit(len(report_df.columns)).alias("column_count"),
            *_summary_aggregates(report_df),
        )
        for report, report_df in published.items()
    )


def yearly_summary(published: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Count the delivered rows, distinct case numbers and blank cells per recipient, report and case year."""
    case_year = substring("case_num", 1, 2).alias("case_year")
    return union_by_name(
        report_df.groupBy(
            lit(name).alias("recipient"), lit(report).alias("report"), case_year
        ).agg(*_summary_aggregates(report_df))
        for (name, report), report_df in published.items()
    )


def _summary_aggregates(report_df: DataFrame) -> list[Column]:
    blanks_per_row = sum(
        (coalesce(named(column).cast("string"), lit("")) == "").cast("int")
        for column in report_df.columns
    )
    return [
        count("*").alias("row_count"),
        count_distinct("case_num").alias("case_numbers"),
        zeroifnull(F.sum(blanks_per_row)).alias("blank_cells"),
    ]
