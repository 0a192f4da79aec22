"""Tests for table refresh strategies and the resulting copy log and manifest updates."""

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from casemirror.defaults import REFERENCE_TIME
from casemirror.plans.changes import (
    get_audited_ids,
    build_change_finder,
    get_latest_audits,
)
from casemirror.plans.keys import SourceLayout, key_columns
from casemirror.replication import refresh
from casemirror.replication.control import ControlTables
from casemirror.replication.lab_summary import refresh_summary, summarize_cases
from casemirror.replication.serving import serve_toxicology
from casemirror.session import run_concurrently
from casemirror.sources.published import PublishedFolder
from casemirror.sources.schemas import mark_keys
from casemirror.sources.tables import FolderTables, literal_rows
from casemirror.sources.targets import RowCountError, CommitMetadata
from tests.support import to_multiset, rows, create_source_df

SOURCE = [
    (1, "a"),
    (2, "new"),
    (3, "c\t"),
    (5, "e"),
    (5, "f"),
    (6, "g"),
    (None, "n"),
    (0, "z"),
]
TARGET = [(1, "a"), (2, "old"), (4, "d"), (5, "e"), (6, "g"), (6, "g"), (0, "z")]
SANITIZED = [(key, value.replace("\t", ";")) for key, value in SOURCE]


def create_key_value_df(spark, records):
    return literal_rows(spark, records, "id bigint, value string")


def ids(spark, *values):
    return literal_rows(spark, [(value,) for value in values], "id bigint")


@pytest.fixture
def source(spark):
    return create_key_value_df(spark, SOURCE)


@pytest.fixture
def target(spark, store):
    table = store.table("t")
    table.replace(create_key_value_df(spark, TARGET))
    return table


@pytest.mark.parametrize("pushed_ids", [1, 1_000])
def test_reload_keys_upserts_and_deletes_only_given_ids(
    spark, source, target, monkeypatch, pushed_ids
):
    monkeypatch.setattr("casemirror.operators.key_sets.PUSHED_IDS", pushed_ids)
    for _ in range(2):
        refresh.reload_keys(source, target, ids(spark, 2, 3, 4, 4))
        assert to_multiset(target.read()) == to_multiset(
            [(1, "a"), (2, "new"), (3, "c;"), (5, "e"), (6, "g"), (6, "g"), (0, "z")]
        )


def test_reconcile_fixes_row_counts_but_keeps_stale_values(source, target):
    commit = refresh.reconcile(source, target, ["id"])
    assert (commit.deleted, commit.loaded) == (4, 5)
    assert to_multiset(target.read()) == to_multiset(
        [(2, "old") if key == 2 else (key, value) for key, value in SANITIZED]
    )
    assert refresh.reconcile(source, target, ["id"]).contents == commit.contents


def test_repair_replaces_stale_values(source, target):
    assert refresh.repair(source, target, ["id"]).loaded == 6
    assert to_multiset(target.read()) == to_multiset(SANITIZED)


_RECORDS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([None, 0, 1]), st.sampled_from([None, "", "a\t", "a;"])),
    max_size=8,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(_RECORDS_STRATEGY, _RECORDS_STRATEGY)
def test_reconcile_matches_source_count_per_sanitized_key(
    spark, store, source_records, target_records
):
    target = store.table("t")
    refresh.rebuild(create_key_value_df(spark, target_records), target)
    commit = refresh.reconcile(
        create_key_value_df(spark, source_records), target, ["id", "value"]
    )
    assert to_multiset(target.read()) == Counter(
        (key, value and "a;") for key, value in source_records
    )
    assert (
        len(target_records) - commit.deleted + commit.loaded
        == commit.rows
        == len(source_records)
    )


def test_append_missing_is_idempotent(source, target):
    assert [refresh.append_missing(source, target, "id").loaded for _ in range(2)] == [
        2,
        0,
    ]
    assert to_multiset(target.read()) == to_multiset([*TARGET, (3, "c;"), (None, "n")])


def test_schema_changes_other_than_column_order_trigger_rebuild(source, store):
    variants = {
        "reordered": source.select("value", "id"),
        "narrower": source.drop("value"),
        "retyped": source.withColumn("id", col("id").cast("int")),
        "renamed": source.toDF("ID", "value"),
    }
    for name, df in variants.items():
        store.table(name).replace(df)
    rebuilt_tables = [
        name
        for name in (*variants, "missing")
        if refresh.rebuild_if_schema_changed(source, store.table(name))
    ]
    assert rebuilt_tables == ["narrower", "retyped", "renamed", "missing"]
    assert all(
        to_multiset(store.table(name).read()) == to_multiset(SANITIZED)
        for name in rebuilt_tables
    )
    assert store.table("reordered").latest().number == 1


def test_each_change_is_logged_once_and_updates_only_its_manifest_row(
    spark, store, source, target
):
    control = ControlTables(store)
    metadata = CommitMetadata(REFERENCE_TIME)
    manifest_rows = [
        {"to_table": "T", "from_rows": 1, "id_column": "id"},
        {"to_table": "other", "to_rows": 3},
    ]
    control.manifest.replace(create_source_df(spark, "table_list", *manifest_rows))

    refresh.reload_keys(source, target, ids(spark), metadata)
    refresh.purge(target, ids(spark, 6), metadata)
    refresh.purge(target, ids(spark, 6), metadata)
    refresh.rebuild(source, target, metadata)
    for _ in range(2):
        control.record({"t": target}, {"t": 8}, REFERENCE_TIME)

    assert rows(control.log.read()) == [
        ("t", count, REFERENCE_TIME) for count in (0, -2, -5, 8)
    ]
    manifest_rows[0] |= {
        "from_rows": 8,
        "to_rows": 8,
        "last_update_datetime": REFERENCE_TIME,
    }
    assert to_multiset(control.manifest.read()) == to_multiset(
        create_source_df(spark, "table_list", *manifest_rows)
    )


def test_concurrent_jobs_on_different_targets_share_log_and_manifest(spark, store):
    def load_table(size):
        target = store.table(f"t{size}")
        refresh.rebuild(spark.range(size), target, CommitMetadata(REFERENCE_TIME))
        ControlTables(store).record({f"t{size}": target}, {}, REFERENCE_TIME)

    control = ControlTables(store)
    expected = to_multiset([(f"t{size}", size, REFERENCE_TIME) for size in range(5)])
    control.list_tables(
        create_source_df(
            spark, "table_list", *[{"to_table": f"t{size}"} for size in range(5)]
        )
    )
    run_concurrently(spark, load_table, range(5))
    assert to_multiset(control.log.read()) == expected
    assert (
        to_multiset(
            control.manifest.read().select(
                "to_table", "to_rows", "last_update_datetime"
            )
        )
        == expected
    )


def test_change_finder_is_selected_by_schema_and_columns(spark):
    cutoff = datetime(2022, 1, 2)
    before_cutoff = datetime(2022, 1, 1)
    audits = [
        {"id": 1, "table_name": "T", "table_id": 7, "dte": cutoff},
        {
            "id": 2,
            "table_name": "t",
            "table_id": 8,
            "case_number": "old",
            "dte": before_cutoff,
        },
        {"id": 3, "table_id": 9, "case_number": "22-1", "dte": cutoff},
    ]
    tables = {
        "audits": create_source_df(spark, "audits", *audits),
        "death_record": literal_rows(
            spark,
            [(1, cutoff), (2, None)],
            "death_record_id int, modified_at timestamp_ntz",
        ),
    }

    def get_changed_keys(schema, *columns):
        changed_keys_df = build_change_finder(
            tables, columns, SourceLayout(), schema, "t", "key"
        )(cutoff)
        return [row.asDict() for row in changed_keys_df.collect()]

    assert get_changed_keys("dbo", "key", "death_record_id") == [{"key": 7}]
    assert get_changed_keys("views", "key", "death_record_id", "case_num") == [
        {"death_record_id": 1}
    ]
    assert get_changed_keys("views", "key", "case_num") == [{"case_num": "22-1"}]
    for invalid_args in (("views", "key"), ("dbo", "case_num")):
        with pytest.raises(ValueError, match="Cannot follow the changes"):
            get_changed_keys(*invalid_args)


def test_audit_row_limit_is_applied_before_table_filter(spark):
    audits = [
        {"id": n, "table_name": name, "table_id": n, "dte": REFERENCE_TIME}
        for n, name in enumerate("ttuu")
    ]
    latest_audits_df = get_latest_audits(
        create_source_df(spark, "audits", *audits, *audits), rows=3
    )
    assert rows(get_audited_ids(latest_audits_df, "t", REFERENCE_TIME)) == [(1,)]


def test_view_key_columns_fall_back_to_parent_id_and_case_number(spark):
    view_df = literal_rows(
        spark, [], "case_num string, note string, death_record_id int"
    )
    assert key_columns(view_df.schema, SourceLayout()) == [
        "case_num",
        "death_record_id",
    ]
    with_id_df = view_df.withColumn("id", lit(1))
    assert key_columns(with_id_df.schema, SourceLayout()) == ["id"]
    assert key_columns(mark_keys(with_id_df, []).schema, SourceLayout()) == [
        "case_num",
        "death_record_id",
    ]
    with pytest.raises(ValueError, match="Cannot reconcile"):
        key_columns(view_df.select("note").schema, SourceLayout())


def test_lab_summary_refresh_handles_reassigned_result_and_is_idempotent(spark, store):
    def create_results_df(*case_ids):
        records = [
            {"id": n, "case_id": case_id, "is_deleted": False}
            for n, case_id in enumerate(case_ids)
        ]
        return create_source_df(spark, "tox_results", *records)

    replica_df = create_results_df(10, 30)
    source_df = create_results_df(20, 30, 30)
    summary = store.table("summary")
    summary.replace(summarize_cases(replica_df, refreshed=False))
    for _ in range(2):
        refresh_summary(summary, source_df, replica_df, ids(spark, 0))
        assert to_multiset(summary.read()) == to_multiset(
            [(20, 1, 0, None, True), (30, 1, 0, None, False)]
        )


def test_served_extract_is_overwritten_unless_row_counts_differ(
    spark, store, awkward_dir, tmp_path
):
    source = FolderTables(spark, awkward_dir)
    output = PublishedFolder(spark, str(tmp_path / "out"))
    initial_rows = to_multiset(serve_toxicology(source, store, ["18", "19"], output))
    assert (
        initial_rows
        and to_multiset(serve_toxicology(source, store, ["18", "19"], output))
        == initial_rows
    )

    source.row_count = lambda name: source[name].count() + (name == "cases")
    with pytest.raises(RowCountError, match="row counts of cases differ"):
        serve_toxicology(source, store, ["18"], output)
    assert (
        to_multiset(spark.read.parquet(str(tmp_path / "out" / "toxicology")))
        == initial_rows
    )
