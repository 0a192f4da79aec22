"""Predefined catalog checks over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from casemirror.catalog.columns import (
    filter_catalog,
    describe_columns,
    schema_differences,
)
from casemirror.catalog.declared import declared_types
from casemirror.catalog.definitions import define_targets
from casemirror.catalog.drift import find_declaration_mismatches, run_drift_check
from casemirror.scratch import new_work_folder
from casemirror.sources.products import DERBY
from casemirror.sources.published import PublishedFolder
from casemirror.sources.tables import FolderTables


def describe_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's position, type and key flag."""
    return describe_columns(
        filter_catalog(FolderTables(spark, data_dir)["catalog_columns"], "source")
    )


def compare_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (column, type) pairs found only in the source or only in the target for each manifest table."""
    tables = FolderTables(spark, data_dir)
    catalog = tables["catalog_columns"]
    return schema_differences(
        tables["table_list"],
        filter_catalog(catalog, "source"),
        filter_catalog(catalog, "target"),
    )


def declared_schema_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declared column with its Spark type and maximum length."""
    return declared_types(
        filter_catalog(FolderTables(spark, data_dir)["catalog_columns"], "declared")
    )


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the schema drift check and return live source columns missing from the declarations."""
    catalog = FolderTables(spark, data_dir)["catalog_columns"]
    output = PublishedFolder(spark, new_work_folder(spark, "drift"))
    return run_drift_check(
        filter_catalog(catalog, "source"), filter_catalog(catalog, "declared"), output
    )


def declared_schema_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declared columns affected by a missing table, missing column or type change in the source."""
    catalog = FolderTables(spark, data_dir)["catalog_columns"]
    return find_declaration_mismatches(
        filter_catalog(catalog, "source"), filter_catalog(catalog, "declared")
    )


def define_targets_across_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each manifest table's columns to Apache Derby types and flag whether the table can be created in Derby."""
    tables = FolderTables(spark, data_dir)
    output = PublishedFolder(spark, new_work_folder(spark, "definitions"))
    catalog = filter_catalog(tables["catalog_columns"], "source")
    return define_targets(tables["table_list"], catalog, DERBY, output).columns
