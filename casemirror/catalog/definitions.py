"""Generate target definitions for manifest tables before replicating them to a different database product."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    collect_list,
    format_string,
    isnotnull,
    isnull,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from casemirror.catalog.columns import get_manifest_columns
from casemirror.scratch import materialize
from casemirror.session import run_concurrently
from casemirror.sources.products import Product
from casemirror.sources.published import PublishedFolder


class TargetDefinitions(NamedTuple):
    """Target column types, definitions of creatable tables, and the tables that cannot be created."""

    columns: DataFrame
    definitions: DataFrame
    not_creatable: DataFrame


def define_targets(
    manifest: DataFrame,
    source_catalog: DataFrame,
    product: Product,
    output: PublishedFolder,
) -> TargetDefinitions:
    """Publish `definitions` for tables that map losslessly to the target product, and `not_creatable` for the rest.

    Each definition lists the columns in source order and includes a `column_list` for a CREATE TABLE statement.
    Types match those the replication job uses for that product. This preview needs no target database.
    """
    source_columns = get_manifest_columns(
        manifest, source_catalog, "from_schema", "from_table"
    )
    mapped = source_columns.select(
        "to_table",
        "column_name",
        "ordinal_position",
        product.target_type().alias("target_type"),
    )
    is_creatable = bool_and(isnotnull("target_type")).over(
        Window.partitionBy("to_table")
    )
    columns = materialize(
        mapped.repartition("to_table").distinct().withColumn("creatable", is_creatable)
    )

    sorted_columns = sort_array(
        collect_list(struct("ordinal_position", "column_name", "target_type"))
    )
    tables = columns.groupBy("to_table", "creatable").agg(
        sorted_columns.alias("columns")
    )
    tables = manifest.select("to_table", "to_schema").join(tables, "to_table", "left")
    column_ddl = transform(
        "columns",
        lambda col: format_string(
            '"%s" %s', replace(col.column_name, lit('"'), lit('""')), col.target_type
        ),
    )
    unmapped = F.filter("columns", lambda col: col.target_type.isNull())["column_name"]
    reason = when(isnull("creatable"), "no_source_columns").otherwise("no_fitting_type")
    reports = {
        "definitions": tables.filter("creatable").withColumn(
            "column_list", array_join(column_ddl, ", ")
        ),
        "not_creatable": tables.filter("creatable IS NOT TRUE").withColumns(
            {"columns": unmapped, "reason": reason}
        ),
    }
    published = run_concurrently(
        output.spark,
        lambda name: output.publish(name, reports[name].drop("creatable")),
        reports,
    )
    return TargetDefinitions(columns, *published)
