"""Resolve each table's reconciliation keys and change detection method."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from casemirror.catalog.columns import get_manifest_columns
from casemirror.defaults import AUDITED_SCHEMA
from casemirror.sources.schemas import get_marked_keys


@dataclass(frozen=True)
class SourceLayout:
    """The table and column names a source uses for its change feed and for linking tables to a case.

    A child table's `parent_id` references the `parent_key` of `parent_table`, whose last-modified timestamp is
    `parent_time`. `audit_columns` maps the feed's columns to table_name, table_id, case_number and dte.
    """

    audited_schema: str = AUDITED_SCHEMA
    audit_table: str = "audits"
    audit_columns: Mapping[str, str] = field(default_factory=dict)
    id_column: str = "id"
    parent_table: str = "death_record"
    parent_key: str = "death_record_id"
    parent_time: str = "modified_at"
    parent_id: str = "death_record_id"
    case_number: str = "case_num"


def key_columns(schema: StructType, layout: SourceLayout) -> list[str]:
    """Return a table's reconciliation keys: its constraint columns, falling back to its parent id and/or case number.

    `infer_keys_from_catalog` previews this choice. Plain files have no constraint metadata, so the id is used instead.
    """
    constraint_keys = get_marked_keys(schema)
    choices = (
        [layout.id_column] if constraint_keys is None else constraint_keys,
        [layout.parent_id, layout.case_number],
    )
    for candidates in choices:
        if keys := [name for name in schema.names if name in candidates]:
            return keys
    raise ValueError(
        f"Cannot reconcile a table with columns {', '.join(schema.names)}: it has no key, "
        f"no {layout.parent_id} and no {layout.case_number}"
    )


def infer_keys_from_catalog(
    manifest: DataFrame, source_catalog: DataFrame, layout: SourceLayout
) -> DataFrame:
    """Infer the key columns and change detector of every table in the manifest from the source catalog."""
    column_name = col("column_name")
    has_constraint = col("constraint_name").isNotNull()
    is_fallback = column_name.isin(layout.parent_id, layout.case_number)

    def concat_column_names(condition: Column) -> Column:
        sorted_names = sort_array(
            collect_list(when(condition, struct("position", column_name)))
        )["column_name"]
        return when(bool_or(condition), array_join(sorted_names, ","))

    table_keys = (
        get_manifest_columns(manifest, source_catalog, "from_schema", "from_table")
        .groupBy("to_table", column_name)
        .agg(
            F.min("ordinal_position").alias("position"),
            bool_or(has_constraint).alias("is_key"),
        )
        .filter(col("is_key") | is_fallback)
        .groupBy("to_table")
        .agg(
            concat_column_names(col("is_key")).alias("constrained"),
            concat_column_names(is_fallback).alias("fallback"),
            bool_or(column_name == layout.parent_id).alias("has_parent"),
            bool_or(column_name == layout.case_number).alias("has_number"),
        )
    )

    def choose_by_detector(
        if_audited: Column | str,
        if_parent: str,
        if_case_number: str,
        default: str | None,
    ) -> Column:
        return (
            when(col("from_schema") == layout.audited_schema, if_audited)
            .when(col("has_parent"), if_parent)
            .when(col("has_number"), if_case_number)
            .otherwise(default)
        )

    key_source = (
        when(col("constrained").isNotNull(), "constraint")
        .when(col("fallback").isNotNull(), "fallback")
        .otherwise("none")
    )
    return manifest.join(table_keys, "to_table", "left").select(
        "to_table",
        key_source.alias("key_source"),
        coalesce("constrained", "fallback").alias("key_columns"),
        choose_by_detector("audit_id", "parent_time", "case_number", "none").alias(
            "change_detector"
        ),
        choose_by_detector(
            col("id_column"), layout.parent_id, layout.case_number, None
        ).alias("change_column"),
    )
