"""Tests for declared schemas: loading, schema drift detection and row validation."""

from pathlib import Path

import pytest

from casemirror.catalog.declared import (
    declared_catalog,
    declared_schema,
    load_declarations,
)
from casemirror.catalog.drift import run_drift_check
from casemirror.quality.validation import validate_results
from casemirror.sources.published import PublishedFolder
from casemirror.sources.tables import FolderTables
from tests.support import to_multiset, rows, create_source_df


def test_table_and_view_files_merge_into_typed_schemas(spark, tmp_path):
    (tmp_path / "tables.yaml").write_text(
        "Visits:\n  Id: INTEGER\n  No: BIT\n  Seen: DATETIME\n"
    )
    (tmp_path / "views.yaml").write_text(
        "Summary:\n  Age(years): decimal(10, 2)\n  Town: NVARCHAR(40)\n"
    )
    declarations = load_declarations(tmp_path / "tables.yaml", tmp_path / "views.yaml")

    visits_schema = declared_schema(spark, declarations["Visits"])
    assert (
        visits_schema.simpleString() == "struct<Id:int,No:boolean,Seen:timestamp_ntz>"
    )
    summary_schema = declared_schema(spark, declarations["Summary"])
    assert (
        summary_schema.simpleString() == "struct<Age(years):decimal(10,2),Town:string>"
    )
    assert summary_schema["Town"].metadata == {"max_length": 40}
    with pytest.raises(ValueError, match="Visits a second time"):
        load_declarations(tmp_path / "tables.yaml", tmp_path / "tables.yaml")
    with pytest.raises(ValueError, match="Photo VARBINARY"):
        declared_schema(spark, {"Photo": "VARBINARY(MAX)"})


def test_drift_report_is_written_only_for_added_columns(spark, tmp_path):
    def make_source_catalog(*column_names):
        base_record = {"table_schema": "DBO", "table_name": "t", "data_type": "date"}
        return create_source_df(
            spark,
            "catalog_columns",
            *[base_record | {"column_name": name} for name in column_names]
        )

    declared = declared_catalog(
        spark, {"T": {"a": "DATE", "b": "BIT", "gone": "BIT"}}, "dbo"
    )
    report = PublishedFolder(spark, str(tmp_path / "drift"))
    assert run_drift_check(make_source_catalog("b", "a"), declared, report).count() == 0
    assert not any(tmp_path.iterdir())
    assert rows(
        run_drift_check(make_source_catalog("a", "b", "c"), declared, report)
    ) == [("dbo", "t", "c", "date", None)]
    assert (
        spark.read.parquet(str(tmp_path / "drift" / "undeclared_columns")).count() == 1
    )
    run_drift_check(make_source_catalog("a"), declared, report)
    assert not any((tmp_path / "drift").iterdir())


def test_validation_stores_each_result_once_and_unchanged(spark, store, awkward_dir):
    tables = FolderTables(spark, awkward_dir)
    accepted, quarantine = validate_results(
        tables["tox_results"], tables["cases"], store
    )
    assert accepted.contents().rows and quarantine.contents().rows
    assert to_multiset(accepted.read()) + to_multiset(
        quarantine.read().drop("reasons")
    ) == to_multiset(tables["tox_results"])


def test_missing_column_fails_validation_before_writing(spark, store):
    with pytest.raises(ValueError, match="lacks these declared columns: units string"):
        validate_results(
            create_source_df(spark, "tox_results").drop("units"),
            create_source_df(spark, "cases"),
            store,
        )
    assert not Path(store.path).exists()
