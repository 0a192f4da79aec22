"""Tests for target table definitions across database products, with hand-computed expected results."""

import pytest

from casemirror.catalog.definitions import define_targets
from casemirror.sources.database import TYPE_COLUMNS
from casemirror.sources.products import DERBY, POSTGRESQL, PRODUCTS, SQL_SERVER
from casemirror.sources.published import PublishedFolder
from casemirror.sources.tables import literal_rows
from tests.support import to_multiset, rows, create_source_df

# Maps (source type, length, precision, scale) to the target types for (Derby, PostgreSQL, SQL Server).
TYPE_MAPPINGS = {
    ("NChar", 254, None, None): ("CHAR(254)", "BPCHAR(254)", "NCHAR(254)"),
    ("char", 255, None, None): ("VARCHAR(255)", "BPCHAR(255)", "NCHAR(255)"),
    ("varchar", 32_672, None, None): (
        "VARCHAR(32672)",
        "VARCHAR(32672)",
        "NVARCHAR(MAX)",
    ),
    ("nvarchar", 32_673, None, None): ("CLOB", "VARCHAR(32673)", "NVARCHAR(MAX)"),
    ("nvarchar", -1, None, None): ("CLOB", "TEXT", "NVARCHAR(MAX)"),
    ("numeric", None, 10, None): ("DECIMAL(10,0)", "NUMERIC(10,0)", "DECIMAL(10,0)"),
    ("decimal", None, 32, 2): (None, "NUMERIC(32,2)", "DECIMAL(32,2)"),
    ("decimal", None, 2, 3): (None, None, None),
    ("tinyint", None, 3, 0): ("SMALLINT", "INT2", "SMALLINT"),
    ("int ", None, 10, 0): (None, None, None),
}


def test_type_mapping_preserves_or_widens_types(spark):
    actual = literal_rows(spark, TYPE_MAPPINGS, TYPE_COLUMNS).select(
        [p.target_type() for p in (DERBY, POSTGRESQL, SQL_SERVER)]
    )
    assert rows(actual) == list(TYPE_MAPPINGS.values())


@pytest.mark.parametrize("product", PRODUCTS.values(), ids=PRODUCTS)
def test_native_types_map_to_themselves(product):
    assert all(
        product.types[product.catalog_type(native_type)] == native_type
        for native_type in product.types.values()
    )


def test_define_targets_preserves_column_order_and_reports_uncreatable_tables(
    spark, tmp_path
):
    manifest = [
        {
            "to_table": name,
            "to_schema": "m",
            "from_schema": "DBO",
            "from_table": name.upper(),
        }
        for name in "abc"
    ]
    columns = [
        ("a", 'the "note"', 2, "bit", None),
        ("a", "z", 1, "int", "pk"),
        ("a", "z", 1, "int", "fk"),
    ]
    columns += [("b", "id", 1, "int", None), ("b", "shape", 2, "geometry", None)]
    fields = (
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
        "constraint_name",
    )
    catalog = create_source_df(
        spark,
        "catalog_columns",
        *[dict(zip(fields, column), table_schema="dbo") for column in columns],
    )
    output = PublishedFolder(spark, str(tmp_path / "out"))
    actual = define_targets(
        create_source_df(spark, "table_list", *manifest), catalog, DERBY, output
    )
    assert rows(actual.definitions.drop("columns")) == [
        ("a", "m", '"z" INTEGER, "the ""note""" BOOLEAN')
    ]
    expected_not_creatable = [
        ("b", "m", ["shape"], "no_fitting_type"),
        ("c", "m", None, "no_source_columns"),
    ]
    assert to_multiset(actual.not_creatable) == to_multiset(expected_not_creatable)
