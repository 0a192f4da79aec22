"""End-to-end tests of typical CLI workflows. Databases are embedded in-memory Derby instances."""

import json
import re
from pathlib import Path
from uuid import uuid4

import pytest

from casemirror.cli import EXIT_NEEDS_ATTENTION, main
from casemirror.defaults import CASE_TABLES, REFERENCE_TIME
from casemirror.replication.history import initialize_history
from casemirror.sources.database import Database
from casemirror.sources.store import TableStore
from casemirror.sources.tables import FolderTables
from tests.support import to_multiset, rows, create_source_df

pytestmark = pytest.mark.usefixtures("spark")

REPO_ROOT = Path(__file__).parents[1]


def run(*args):
    return main([str(arg) for arg in args])


def test_daily_jobs_run_on_replicated_tables(spark, awkward_dir, tmp_path, capsys):
    store = tmp_path / "store"
    manifest = tmp_path / "manifest.csv"
    manifest_lines = [f"dbo,{name},mirror,{name},true" for name in CASE_TABLES]
    manifest.write_text(
        "\n".join(
            ["from_schema,from_table,to_schema,to_table,replace_keys", *manifest_lines]
        )
    )
    assert run("manifest", "--store", store, manifest) == 0
    assert run("replicate", "--source", awkward_dir, "--store", store) == 0

    source_args = ("--source", f"store:{store}", "--schema", "mirror")
    assert (
        run(
            "extracts",
            *source_args,
            "--output",
            tmp_path / "extracts",
            "--years",
            "18",
            "19",
        )
        == 0
    )
    assert (
        run(
            "surveil",
            *source_args,
            "--output",
            tmp_path / "watch",
            "--date",
            "2022-09-01",
        )
        == 0
    )
    assert (
        any(tmp_path.glob("extracts/toxicology/*.csv"))
        and "KeywordCaseSnapshot_01092022" in capsys.readouterr().out
    )

    assert run("maintain", "--store", store) == 0
    [replaced_path] = capsys.readouterr().out.split()
    assert replaced_path.startswith(f"file:{store}/control.table_list/v000001-")

    manifest.write_text(
        "from_schema,from_table,to_schema,to_table,replace_table\ndbo,cases,mirror,cases,true"
    )
    assert run("manifest", "--store", store, manifest) == 0
    [entry] = (
        TableStore(spark, str(store)).table("table_list", "control").read().collect()
    )
    assert (entry.replace_table, entry.replace_keys, entry.to_rows) == (True, None, 70)


def test_replicate_between_databases_with_all_change_detectors(spark, tmp_path):
    urls = [f"jdbc:derby:memory:test{uuid4().hex};create=true" for _ in range(2)]
    source, target = (Database(spark, url) for url in urls)
    keys = {
        "dbo.Visits": '"Id" INT',
        "views.Notes": '"DeathRecord_ID" INT',
        "views.Summary": '"CaseNum" VARCHAR(9)',
    }
    for table, key in keys.items():
        first_key, second_key = (
            ("1", "2") if key.endswith("INT") else ("'22-1'", "'22-2'")
        )
        source.execute(f"CREATE TABLE {table} ({key}, note VARCHAR(9))")
        source.execute(
            f"INSERT INTO {table} VALUES ({first_key}, 'old'), ({second_key}, 'old')"
        )
    source.execute(
        'CREATE TABLE views.DeathRecord ("DeathRecord_ID" INT, "ModifiedDateTime" TIMESTAMP)'
    )
    source.execute(
        f"INSERT INTO views.DeathRecord VALUES (1, '{REFERENCE_TIME}'), (2, '2022-01-01 00:00:00')"
    )
    audit_columns = '"TableName" VARCHAR(9), "TableId" INT, "CaseNumber" VARCHAR(9), "dte" TIMESTAMP'
    for schema in ("dbo", "views"):
        source.execute(f"CREATE TABLE {schema}.Audits ({audit_columns})")
        source.execute(
            f"INSERT INTO {schema}.Audits VALUES ('Visits', 1, '22-1', '{REFERENCE_TIME}')"
        )

    store = tmp_path / "store"
    manifest = tmp_path / "manifest.csv"
    manifest_lines = [
        f"{schema},{name},{name},true"
        for schema, name in (table.split(".") for table in keys)
    ]
    manifest.write_text(
        "\n".join(["from_schema,from_table,to_table,replace_updated", *manifest_lines])
    )
    replicate_args = [
        "replicate",
        "--source",
        urls[0],
        "--target",
        urls[1],
        "--store",
        store,
        "--now",
        REFERENCE_TIME,
    ]
    replicate_args += [
        "--schemas",
        "dbo",
        "views",
        "--layout",
        REPO_ROOT / "examples/layout.json",
        "--tables-at-once",
        1,
    ]
    assert run("manifest", "--store", store, manifest) == run(*replicate_args) == 0
    for table in keys:
        source.execute(f"UPDATE {table} SET note = 'new'")
    assert run(*replicate_args) == 0

    assert (
        to_multiset(target["visits"])
        == to_multiset(target["notes"])
        == to_multiset([(1, "new"), (2, "old")])
    )
    assert to_multiset(target["summary"]) == to_multiset(
        [("22-1", "new"), ("22-2", "old")]
    )


def test_summarize_aggregates_inbox_audit_files(spark, tmp_path):
    audit = {
        "id": 1,
        "table_name": "Cases",
        "table_id": 3,
        "case_number": "22-1",
        "dte": REFERENCE_TIME,
    }
    create_source_df(spark, "audits", audit, audit).write.parquet(
        str(tmp_path / "inbox")
    )
    path_args = [
        arg
        for name in ("store", "inbox", "checkpoint")
        for arg in (f"--{name}", tmp_path / name)
    ]
    assert run("summarize", *path_args) == 0
    store = TableStore(spark, str(tmp_path / "store"))
    assert rows(store.table("hourly_changes", "audit").read()) == [
        ("cases", REFERENCE_TIME, 1, 0)
    ]
    assert rows(store.table("record_changes", "audit").read()) == [
        ("cases", 3, 1, 1, "22-1", REFERENCE_TIME)
    ]
    assert rows(store.table("edit_bursts", "audit").read()) == [
        ("22-1", REFERENCE_TIME, REFERENCE_TIME, 1)
    ]


def test_follow_replicates_changes_from_inbox_audit_files(spark, awkward_dir, tmp_path):
    create_source_df(
        spark, "audits", {"id": 1, "table_name": "cases", "table_id": 3}
    ).write.parquet(str(tmp_path / "inbox"))
    path_args = [
        arg
        for name in ("store", "inbox", "checkpoint")
        for arg in (f"--{name}", tmp_path / name)
    ]
    assert run("follow", "--source", awkward_dir, "--table", "Cases", *path_args) == 0
    assert [
        row.id
        for row in TableStore(spark, str(tmp_path / "store"))
        .table("cases")
        .read()
        .collect()
    ] == [3]


def test_extracts_requires_years_and_deliver_uses_recipient_prefixes(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(SystemExit):
        run("extracts", "--source", awkward_dir, "--output", tmp_path)
    recipient_config = {
        "folder": str(tmp_path / "out"),
        "prefixes": ["22"],
        "report_prefixes": {"incidents": ["19"]},
    }
    (tmp_path / "recipients.json").write_text(
        json.dumps({"research": recipient_config})
    )
    assert run("deliver", "--source", awkward_dir, tmp_path / "recipients.json") == 0
    incidents = spark.read.csv(
        str(tmp_path / "out" / "incidents"), header=True, multiLine=True, escape='"'
    )
    assert {row.case_num[:2] for row in incidents.collect()} == {"19"}


def test_history_table_is_initialized_and_updated(spark, awkward_dir, tmp_path):
    table_args = ("--table", "tox_results", "--writes", "tox_result_writes")
    assert (
        run("history", "--source", awkward_dir, "--store", tmp_path, *table_args) == 0
    )
    assert (
        TableStore(spark, str(tmp_path)).table("tox_results", "history").row_count()
        > 300
    )


def test_drift_sets_exit_status(sample_dir, tmp_path, capsys):
    schema_file = tmp_path / "tables.yaml"
    args = (
        "drift",
        "--source",
        sample_dir,
        "--declared",
        schema_file,
        "--output",
        tmp_path / "drift",
    )
    schema_file.write_text("death_causes:\n  id: BIGINT\n")
    assert (
        run(*args) == EXIT_NEEDS_ATTENTION
        and "onset_interval" in capsys.readouterr().out
    )
    schema_file.write_text("unknown_table:\n  id: BIGINT\n")
    assert run(*args) == 0


def test_named_query_writes_output(spark, awkward_dir, tmp_path):
    assert (
        run("query", "orphan_references", awkward_dir, "--output", tmp_path / "out")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 19


def test_deidentify_and_define_publish_outputs_and_maintain_lists_archives(
    awkward_dir, tmp_path, capsys
):
    store_args = ("--store", tmp_path / "store")
    output = tmp_path / "out"
    path_args = ("--source", awkward_dir, "--output", output)
    for suppressed_columns in (
        ["county"],
        ["county", "gender", "age_band", "death_year"],
    ):
        assert (
            run(
                "deidentify",
                *path_args,
                "--least-group",
                70,
                "--hide",
                *suppressed_columns,
            )
            == 0
        )
    assert capsys.readouterr().out.endswith(
        "70 cases released with 4 traits hidden\n0 cases withheld\n"
    )

    assert run("manifest", *store_args, REPO_ROOT / "examples/manifest.csv") == 0
    assert (
        run("define", *store_args, *path_args, "--product", "PostgreSQL")
        == EXIT_NEEDS_ATTENTION
    )
    assert "no_source_columns" in capsys.readouterr().out
    assert run("maintain", *store_args, "--outputs", output) == 0
    [archive_path] = capsys.readouterr().out.split()
    assert archive_path.startswith(f"file:{output}.archive/cases-")


def test_reproduce_builds_point_in_time_extract_from_history(
    spark, awkward_dir, tmp_path
):
    history = TableStore(spark, str(tmp_path)).table("tox_results", "history")
    initialize_history(FolderTables(spark, awkward_dir)["tox_results"], history)
    extract_args = (
        "--times",
        REFERENCE_TIME,
        "--years",
        "18",
        "19",
        "--output",
        tmp_path / "out",
    )
    assert (
        run("reproduce", "--source", awkward_dir, "--store", tmp_path, *extract_args)
        == 0
    )
    assert spark.read.csv(
        str(tmp_path / "out" / "toxicology_as_of"), header=True
    ).columns[:2] == ["as_of", "result_id"]


def test_reconcile_syncs_table_between_databases(spark, tmp_path, capsys):
    urls = [f"jdbc:derby:memory:test{uuid4().hex};create=true" for _ in range(2)]
    for url, ids in zip(urls, (spark.range(1, 5), spark.range(3)), strict=True):
        Database(spark, url).load(ids, "t")
    database_args = ("--source", urls[0], "--schema", "app", "--target", urls[1])
    assert (
        run(
            "reconcile",
            *database_args,
            "--store",
            tmp_path,
            "--table",
            "t",
            "--keys",
            "id",
        )
        == 0
    )
    assert capsys.readouterr().out == "1 rows deleted and 2 loaded\n"
