"""Detect schema drift between the live source and its declared schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, upper, when

from casemirror.catalog.columns import COLUMN, TABLE, normalize_catalog
from casemirror.operators.joins import flag_matches, keep_matching
from casemirror.scratch import materialize, scratch_folder
from casemirror.sources.published import PublishedFolder
from casemirror.sources.tables import literal_rows


def undeclared_columns(live: DataFrame, declared: DataFrame) -> DataFrame:
    """Return live columns that are missing from their table's declaration. Undeclared tables are ignored."""
    expected = _declared_columns(declared)
    columns = normalize_catalog(live).select(
        *COLUMN, "data_type", col("character_maximum_length").alias("max_length")
    )
    return keep_matching(
        columns.join(expected, list(COLUMN), "left_anti"), expected.select(*TABLE)
    ).distinct()


def run_drift_check(
    live: DataFrame, declared: DataFrame, output: PublishedFolder
) -> DataFrame:
    """Return the undeclared columns, and publish a report only if there are any. No notification is sent.

    If none are found, any previously published report is removed.
    """
    with scratch_folder(output.spark) as scratch_dir:
        findings = materialize(undeclared_columns(live, declared), scratch_dir)
        if findings.isEmpty():
            output.withdraw("undeclared_columns")
            return literal_rows(output.spark, [], findings.schema)
        return output.publish("undeclared_columns", findings)


def find_declaration_mismatches(live: DataFrame, declared: DataFrame) -> DataFrame:
    """Return declared columns affected by a missing table, missing column or type change in the source."""
    columns = (
        normalize_catalog(live)
        .select(*COLUMN, col("column_type").alias("live_type"))
        .distinct()
    )
    joined = _declared_columns(declared).distinct().join(columns, list(COLUMN), "left")
    mismatches = joined.filter(~col("live_type").eqNullSafe(col("declared_type")))
    mismatch_type = (
        when(~col("has_table"), "table_missing")
        .when(col("live_type").isNull(), "column_missing")
        .otherwise("retyped")
    )
    return flag_matches(
        mismatches, normalize_catalog(live).select(*TABLE), "has_table"
    ).select(*COLUMN, mismatch_type.alias("gap"), "declared_type", "live_type")


def _declared_columns(declared: DataFrame) -> DataFrame:
    """Normalize declared columns to match the live catalog, which uses INT for INTEGER."""
    type_name = upper("data_type")
    return declared.select(
        *[lower(name).alias(name) for name in TABLE],
        "column_name",
        when(type_name == "INTEGER", "INT").otherwise(type_name).alias("declared_type"),
    )
