"""Tests for stored tables, file formats and the shared folder. The malformed text is synthetic."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, udf, when

from casemirror.operators.key_sets import key_set
from casemirror.replication.columnar import ensure_columnar
from casemirror.replication.refresh import append_missing
from casemirror.scratch import materialize, scratch_folder, get_shared_folder
from casemirror.sources.formats import detect_format, write_files
from casemirror.sources.store import StoredSchema, write_split
from casemirror.sources.tables import FolderTables, literal_rows
from casemirror.sources.targets import RowCountError, CommitMetadata
from casemirror.sources.upkeep import compact, find_unused_folders
from tests.support import to_multiset, rows, settings

SCHEMA = "id bigint, note string"

EDGE_CASE_TEXTS = [
    "a\rb",
    "a\r\nb",
    "\n",
    " x ",
    '"',
    'a\\"b',
    "\\",
    "a,b",
    "\t",
    "#x",
    "007",
    "NaN",
    "é👍 ",
    "x" * 90_000,
]


def create_notes_df(spark, *records):
    return literal_rows(spark, records, SCHEMA).coalesce(1)


def inject_write_failure(df):
    """Add a `note` column that raises an error at id 13, causing any write to fail."""
    return df.withColumn(
        "note", when(col("id") == 13, raise_error(lit("disk on fire"))).otherwise("new")
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast keys", "shuffled keys"])
def either_join(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def get_data_files(table):
    return {Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()}


def test_table_create_drop_and_case_insensitive_lookup(spark, store):
    table = store.table("Cases", "Mirror")
    table.drop()
    assert not table.exists()
    table.create(create_notes_df(spark).schema)
    assert store.table("CASES", "mirror").read().dtypes == [
        ("id", "bigint"),
        ("note", "string"),
    ]
    assert not store.table("cases", "other").exists()

    table.append(create_notes_df(spark, (1, "a")))
    table.create(create_notes_df(spark).schema)
    assert table.read().count() == 1
    table.create(create_notes_df(spark).schema, overwrite=True)
    assert table.read().count() == 0
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_names_do_not_allow_path_traversal(spark, store):
    names = ["../../escape", "a/b", "_hidden", "Âge (years)"]
    for name in names:
        store.table(name, "..").replace(create_notes_df(spark, (1, name)))
    assert len(list(Path(store.path).iterdir())) == len(names)
    source = StoredSchema(store, "..")
    assert {name: rows(df) for name, df in source.items()} == {
        name.lower(): [(1, name)] for name in names
    }


@pytest.mark.parametrize("change", ["replace", "append", "merge"])
def test_failed_write_leaves_table_unchanged_and_writable(spark, store, change):
    table = store.table("t")
    failing_df = inject_write_failure(spark.range(0, 14, 1, 7))
    table.replace(create_notes_df(spark, (1, "old")))
    with key_set(failing_df.select("id")) as keys, pytest.raises(
        Exception, match="disk on fire"
    ):
        getattr(table, change)(*([keys] if change == "merge" else []), failing_df)
    assert rows(table.read()) == [(1, "old")]
    table.append(create_notes_df(spark, (2, "later")))
    assert to_multiset(table.read()) == to_multiset([(1, "old"), (2, "later")])


def test_task_retries_do_not_affect_rows_or_counts(spark, store):
    @udf("bigint")
    def fail_on_first_attempt(row_id):
        if row_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return row_id

    table = store.table("t")
    flaky_df = spark.range(0, 1_000, 1, 2).select(
        fail_on_first_attempt("id").alias("id")
    )
    assert table.replace(flaky_df).rows == 1_000
    with key_set(spark.range(10)) as keys:
        commit = table.merge(keys, flaky_df)
    assert (commit.deleted, commit.loaded, commit.rows) == (10, 1_000, 1_990)
    assert to_multiset(table.read()) == to_multiset(
        spark.range(10, 1_000)
    ) + to_multiset(spark.range(1_000))


def test_read_since_skips_files_below_watermark(spark, store):
    table = store.table("t")
    table.create(create_notes_df(spark).schema)
    for watermark in (3, 5, 9):
        table.append(
            create_notes_df(spark, (watermark, "a")),
            CommitMetadata(progress={"highest": watermark}),
        )
    actual = {
        min_id: sorted(row.id for row in table.read_since("highest", min_id).collect())
        for min_id in (3, 4, 9, 10)
    }
    assert actual == {3: [3, 5, 9], 4: [5, 9], 9: [9], 10: []}


def test_row_count_mismatch_aborts_commit(spark, store):
    table = store.table("t")
    with pytest.raises(RowCountError):
        table.replace(create_notes_df(spark, (1, "a")), expected_rows=2)
    assert not table.exists()


def test_concurrent_write_conflict_fails_without_data_loss(spark, store, monkeypatch):
    table = store.table("t")
    table.replace(create_notes_df(spark, (1, "a")))
    original_write = table._write

    def write_with_concurrent_append(*args, **kwargs):
        written = original_write(*args, **kwargs)
        store.table("t").append(create_notes_df(spark, (2, "faster")))
        return written

    monkeypatch.setattr(table, "_write", write_with_concurrent_append)
    with pytest.raises(FileExistsError):
        table.append(create_notes_df(spark, (3, "slower")))
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "faster")])


@pytest.mark.usefixtures("either_join")
def test_merge_deletes_apply_only_to_earlier_rows_and_survive_compaction(spark, store):
    table = store.table("t")
    table.replace(create_notes_df(spark, (1, "a"), (2, "b")))
    table.append(create_notes_df(spark, (3, "c"), (3, "c"), (None, "n"), (4, "d")))
    pre_merge_df = table.read()

    with key_set(
        create_notes_df(spark, (3, ""), (None, ""), (5, "")).select("id")
    ) as keys:
        commit = table.merge(keys, create_notes_df(spark, (5, "e")))
    table.append(create_notes_df(spark, (3, "again")))

    expected = to_multiset([(1, "a"), (2, "b"), (3, "again"), (4, "d"), (5, "e")])
    assert (commit.deleted, commit.loaded, commit.rows) == (3, 1, 4)
    assert (
        to_multiset(table.read()) == expected
        and pre_merge_df.count() == 6
        and find_unused_folders(table) == []
    )
    assert not compact(table, max_folders=50)
    assert (
        compact(table, max_folders=50, if_merged=True)
        and len(table.contents().layers) == 1
    )
    assert (
        to_multiset(table.read()) == expected and len(find_unused_folders(table)) == 5
    )


def test_merge_of_scattered_keys_writes_only_keys_and_new_rows(spark, store):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.path).rglob("*.parquet")
        )

    table = store.table("t")
    changed_ids_df = spark.range(0, 40_000, 50)
    table.replace(spark.range(0, 40_000, 1, 40).withColumn("note", lit("old")))
    base_files = get_data_files(table)
    with key_set(changed_ids_df) as keys:
        table.merge(keys, changed_ids_df.withColumn("note", lit("new")))
    assert len(base_files) == 40 and base_files < get_data_files(table)
    assert count_rows_on_disk() == 40_000 + 800 + 800
    assert dict(rows(table.read().groupBy("note").count())) == {
        "old": 39_200,
        "new": 800,
    }


@pytest.mark.usefixtures("either_join")
def test_repeated_merges_on_different_keys_do_not_rewrite_base_layer(spark, store):
    table, expected = store.table("t"), [
        (row_id, "abc"[row_id % 3]) for row_id in range(9)
    ]
    expected += [(row_id, "z") for row_id in range(100, 140)]
    [base_layer] = table.replace(
        create_notes_df(spark, *expected), merge_column="id"
    ).contents.layers
    for key_index, record in [
        (0, (1, "a")),
        (1, (9, "a")),
        (0, (9, "c")),
        (0, (4, "a")),
        (1, (1, "c")),
        (0, (4, "d")),
    ]:
        with key_set(
            create_notes_df(spark, record).select(("id", "note")[key_index])
        ) as keys:
            table.merge(keys, create_notes_df(spark, record))
        expected = [
            *(row for row in expected if row[key_index] != record[key_index]),
            record,
        ]
    contents = store.table("t").contents()
    assert contents.layers[0] == base_layer and len(contents.deletions) == 6
    assert to_multiset(store.table("t").read()) == to_multiset(
        expected
    ) and contents.rows == len(expected)


def test_latest_version_file_is_self_contained(spark, store):
    table = store.table("t")
    contents = table.replace(create_notes_df(spark, (1, "a"))).contents
    for i in range(8):
        table.append(contents, CommitMetadata(progress={f"target {i}": i}))
    for version_file in sorted(Path(store.path).glob("t/_versions/*.json"))[:-1]:
        version_file.write_text("")
    assert (
        store.table("t").latest() == table.latest()
        and len(table.latest().progress) == 8
    )
    assert store.table("t").contents().layers == contents.layers * 9


def test_merge_preserves_partition_columns(spark, store, tmp_path):
    create_notes_df(spark, (1, "a"), (2, "a"), (3, "b")).write.partitionBy(
        "note"
    ).parquet(str(tmp_path / "parts"))
    table = store.table("t")
    table.adopt(str(tmp_path / "parts"))
    with key_set(spark.range(1, 2)) as keys:
        table.merge(keys)
    assert to_multiset(table.read()) == to_multiset([(2, "a"), (3, "b")])


def test_append_resolves_by_name_limits_file_rows_and_enforces_schema(spark, store):
    table = store.table("t")
    df = spark.range(0, 25_000, 1, 1).withColumn("note", lit("x"))
    table.create(df.select("note", "id").schema)
    table.append(df, batch_rows=10_000)
    assert sorted(
        pq.read_metadata(file).num_rows for file in get_data_files(table)
    ) == [5_000, 10_000, 10_000]
    assert rows(table.read().agg(F.sum("id"), F.max("note"))) == [
        (sum(range(25_000)), "x")
    ]
    for mismatched_df in (
        df.drop("note"),
        df.withColumn("more", lit(1)),
        df.withColumn("id", lit("1")),
    ):
        with pytest.raises(ValueError, match="columns"):
            table.append(mismatched_df)


def test_empty_append_adds_no_data_files(spark, store):
    table = store.table("t")
    table.replace(create_notes_df(spark, (1, "a")))
    files_before = set(Path(store.path).rglob("*.parquet"))
    assert append_missing(create_notes_df(spark, (1, "b")), table, "id").loaded == 0
    assert set(Path(store.path).rglob("*.parquet")) == files_before
    assert table.append(table.read().filter("id > 1")).loaded == 0
    assert get_data_files(table) == files_before


def test_progress_persists_across_commits(spark, store):
    table = store.table("t")
    table.replace(
        create_notes_df(spark, (1, "a")), CommitMetadata(progress={"feed": 7})
    )
    table.append(
        create_notes_df(spark, (2, "b")), CommitMetadata(progress={"other": 1})
    )
    table.replace(table.read())
    assert table.latest().progress == {"feed": 7, "other": 1}
    assert len(table.contents().layers) == 1 and table.read().count() == 2


def test_compacts_only_fragmented_tables(spark, store):
    table = store.table("t")
    table.create(create_notes_df(spark).schema)
    for row_id in range(3):
        table.append(create_notes_df(spark, (row_id, "a")))
    assert not compact(table, max_folders=3)
    assert compact(table, max_folders=2)
    assert len(get_data_files(table)) == 1 and len(find_unused_folders(table)) == 3
    assert to_multiset(table.read()) == to_multiset(
        [(row_id, "a") for row_id in range(3)]
    )


@pytest.mark.parametrize("least", [0, 2, 9])
def test_write_split_routes_each_row_to_exactly_one_table(spark, store, least):
    tables = (store.table("high"), store.table("low"))
    records = [(1, "a"), (2, "b"), (2, "b"), (None, "n")]
    parts = write_split(create_notes_df(spark, *records), col("id") >= least, *tables)
    assert not any(table.exists() for table in tables)
    high_commit, low_commit = (
        table.replace(part) for table, part in zip(tables, parts, strict=True)
    )

    matching_rows = to_multiset(
        [record for record in records if record[0] and record[0] >= least]
    )
    assert [to_multiset(table.read()) for table in tables] == [
        matching_rows,
        to_multiset(records) - matching_rows,
    ]
    assert (high_commit.rows, low_commit.rows) == (
        matching_rows.total(),
        4 - matching_rows.total(),
    )
    assert all(
        len(table.contents().layers) == 1 and len(table.folder.names()) == 2
        for table in tables
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_parquet_conversion_preserves_text_and_is_idempotent(
    spark, store, tmp_path, file_format
):
    records = [*enumerate([*EDGE_CASE_TEXTS, None, ""]), (None, None)]
    write_files(create_notes_df(spark, *records), str(tmp_path / "files"), file_format)
    table = store.table("t")
    table.adopt(str(tmp_path / "files"), create_notes_df(spark).schema)

    assert ensure_columnar(table) == (file_format != "parquet")
    converted_version = table.latest()
    assert not ensure_columnar(table) and table.latest() == converted_version
    assert {file.suffix for file in get_data_files(table)} == {".parquet"}
    assert to_multiset(table.read()) == to_multiset(
        [(i, note or None) for i, note in records] if file_format == "csv" else records
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_preserve_microsecond_precision(spark, store, file_format):
    timestamps_df = literal_rows(
        spark, [(datetime(2022, 3, 13, 2, 30, 0, 123456),)], "time timestamp_ntz"
    )
    store.table("t").replace(timestamps_df, file_format=file_format)
    assert rows(store.table("t").read()) == rows(timestamps_df)


def test_detects_format_of_extensionless_file_from_leading_bytes(spark, tmp_path):
    for name, content in {
        "csv": b"id,note\n",
        "json": b'{"id": 1}\n',
        "parquet": b"PAR1....",
    }.items():
        (tmp_path / name).write_bytes(content)
        assert detect_format(spark, [str(tmp_path / name)]) == name


def test_rejects_csv_that_does_not_match_schema(spark, store, tmp_path):
    table = store.table("t")
    (tmp_path / "swapped.csv").write_text("note,id\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        table.adopt(str(tmp_path / "swapped.csv"), create_notes_df(spark).schema)

    (tmp_path / "mistyped.csv").write_text("id,note\n1,a\nseven,b\n")
    table.adopt(str(tmp_path / "mistyped.csv"), create_notes_df(spark).schema)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ensure_columnar(table)
    assert table.contents().file_format == "csv"


def test_folder_table_lookup_is_case_insensitive(spark, awkward_dir):
    tables = FolderTables(spark, awkward_dir)
    assert tables["CASES"].count() == tables.row_count("cases") == 70
    with pytest.raises(KeyError, match="No table 'nothing'"):
        tables["nothing"]


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with scratch_folder(spark) as scratch:
        assert materialize(spark.range(3), scratch).count() == 3
        folder = Path(urlparse(scratch).path)
        assert folder.parent == Path(urlparse(get_shared_folder(spark)).path)
    assert folder.parent.exists() and not folder.exists()


def test_cluster_requires_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
