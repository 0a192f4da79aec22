"""Validate lab results before loading and quarantine the invalid rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    nullif,
    trim,
    when,
)
from pyspark.sql.types import StructType

from casemirror.catalog.declared import MAX_LENGTH, declared_schema
from casemirror.operators.joins import lookup
from casemirror.sources.schemas import select_declared
from casemirror.sources.store import StoredTable, TableStore, write_split

LAB_RESULT_COLUMN_TYPES = {
    "id": "BIGINT",
    "case_id": "BIGINT",
    "entered_date": "DATE",
    "entered_time": "INTEGER",
    "test_name": "NVARCHAR(255)",
    "analyte": "NVARCHAR(255)",
    "result_text": "NVARCHAR(255)",
    "units": "NVARCHAR(255)",
    "specimen": "NVARCHAR(255)",
    "qualitative_result": "NVARCHAR(255)",
    "range_id": "BIGINT",
    "range_text": "NVARCHAR(255)",
    "notes": "NVARCHAR(255)",
    "is_deleted": "BIT",
}


def check_results(
    results: DataFrame, cases: DataFrame, schema: StructType
) -> DataFrame:
    """Add `reasons`, the comma-separated names of the rules a result violates, or null if it is valid."""
    max_lengths = {
        field.name: field.metadata[MAX_LENGTH]
        for field in schema
        if MAX_LENGTH in field.metadata
    }
    rules = {
        "no_case": col("known_case").isNull(),
        "no_analyte": coalesce(trim("analyte"), lit("")) == "",
        "too_long": array_contains(
            array(*[length(name) > limit for name, limit in max_lengths.items()]), True
        ),
    }
    reasons = concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return lookup(
        select_declared(results, schema), cases, "case_id", known_case="id"
    ).select(*schema.names, nullif(reasons, lit("")).alias("reasons"))


def validate_results(
    results: DataFrame, cases: DataFrame, store: TableStore
) -> tuple[StoredTable, StoredTable]:
    """Write valid results unchanged to the `accepted` table and invalid ones, with their reasons, to `quarantine`.

    A single partitioned write populates both tables, so the results are read and joined to cases only once.
    """
    schema = declared_schema(store.spark, LAB_RESULT_COLUMN_TYPES)
    accepted = store.table("accepted")
    quarantine = store.table("quarantine")
    valid, invalid = write_split(
        check_results(results, cases, schema), isnull("reasons"), accepted, quarantine
    )
    accepted.replace(replace(valid, schema_json=schema.json()))
    quarantine.replace(invalid)
    return accepted, quarantine
