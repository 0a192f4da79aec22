"""Streaming jobs for certificate keyword alerts and laboratory result ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from casemirror.functions.lab import numeric_or_null, qualitative_result
from casemirror.operators.joins import drop_matching, lookup, filter_referenced_rows
from casemirror.records import filter_active_results
from casemirror.sources.store import StoredTable, write_split
from casemirror.sources.tables import Tables, literal_rows
from casemirror.streaming.batches import Batch, Schedule
from casemirror.surveillance.keywords import (
    get_cases_for_certificates,
    find_certificates_by_keywords,
)


def alert_on_keywords(
    certificates: DataFrame,
    schedule: Schedule,
    *,
    source: Tables,
    terms: Sequence[str],
    alerts: StoredTable
) -> StreamingQuery:
    """Append one alert per case number, in the first batch where one of its certificates matches all `terms`."""
    matches_df = find_certificates_by_keywords(certificates, terms)

    def build_alerts(certificate_ids_df: DataFrame) -> DataFrame:
        cases_df = get_cases_for_certificates(certificate_ids_df, source["cases"])
        return cases_df.groupBy("case_num").agg(
            F.min("certificate_id").alias("certificate_id")
        )

    def append_alerts(batch: Batch) -> None:
        if batch.is_new_to(alerts):
            alerts.append(
                drop_matching(
                    build_alerts(batch.rows), alerts.read().select("case_num")
                ),
                batch.stamp(),
            )

    if not alerts.exists():
        alerts.create(
            build_alerts(literal_rows(alerts.spark, [], matches_df.schema)).schema
        )
    return schedule.start(matches_df, append_alerts, [alerts])


def ingest_lab_results(
    results: DataFrame,
    schedule: Schedule,
    *,
    source: Tables,
    accepted: StoredTable,
    quarantine: StoredTable
) -> StreamingQuery:
    """Clean active results and append them to `accepted` with their case number, quarantining those with no case."""

    def clean_results(raw_df: DataFrame) -> DataFrame:
        cases_df = filter_referenced_rows(source["cases"], raw_df, "case_id")
        result_text = col("result_text")
        cleaned_df = lookup(
            filter_active_results(raw_df),
            cases_df,
            "case_id",
            "case_num",
            known_case="id",
        ).withColumns(
            {
                "quant_result": numeric_or_null(result_text),
                "qualitative_result": qualitative_result(
                    col("qualitative_result"), result_text
                ),
                "quarantined": col("known_case").isNull(),
            }
        )
        return cleaned_df.drop("known_case")

    def write_batch(batch: Batch) -> None:
        if batch.is_new_to(accepted):
            matched, unmatched = write_split(
                clean_results(batch.rows), ~col("quarantined"), accepted, quarantine
            )
            accepted.append(matched, batch.stamp())
            quarantine.append(unmatched, batch.stamp())
        elif batch.is_new_to(quarantine):
            # The job stopped between the two commits. Cases may have changed, so quarantine all rows not accepted.
            remaining_df = drop_matching(
                clean_results(batch.rows),
                accepted.read_since(batch.stream, batch.number).select("id"),
            )
            quarantine.append(
                remaining_df.withColumn("quarantined", lit(True)), batch.stamp()
            )

    if not (accepted.exists() and quarantine.exists()):
        schema = clean_results(literal_rows(accepted.spark, [], results.schema)).schema
        accepted.create(schema)
        quarantine.create(schema)
    return schedule.start(results, write_batch, [accepted, quarantine])
