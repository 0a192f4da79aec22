"""Tests that a stored table matches an in-memory list after any sequence of appends, merges and compactions."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from casemirror.operators.key_sets import key_set
from casemirror.replication import refresh
from casemirror.sources.formats import read_files
from casemirror.sources.tables import literal_rows
from tests.support import NO_BROADCAST_CONF, to_multiset, rows, settings

SCHEMA = "id long, part int, note string"
COLUMN_NAMES = ["id", "part", "note"]
KEY_CHOICES = [["id"], ["id"], ["id", "part"], ["note"]]


@pytest.fixture(autouse=True, params=[{}, NO_BROADCAST_CONF], ids=["small", "large"])
def table_size(spark, request):
    with settings(spark, request.param):
        yield


def generate_random_rows(rng, count):
    ids = [None, *range(40), *[7] * 20]
    notes = [None, "", *"abcdefghijklmnopqrstuvwxyzA"]
    return [
        (rng.choice(ids), rng.choice([None, 0, 1]), rng.choice(notes))
        for _ in range(count)
    ]


def get_key(row, key_columns):
    return tuple(row[COLUMN_NAMES.index(name)] for name in key_columns)


def test_reloading_key_after_consecutive_deletes_creates_no_duplicates(spark, store):
    table = store.table("t")
    source = literal_rows(spark, [(n, n, str(n)) for n in range(5)], SCHEMA)
    table.replace(source)
    refresh.purge(table, spark.range(1))
    refresh.reload_keys(source, table, spark.range(2))
    refresh.purge(table, source.filter("id = 4").select("note"))
    assert (
        to_multiset(table.read()) == to_multiset(source.filter("id < 4"))
        and table.row_count() == 4
    )


def test_adjacent_layers_with_same_key_do_not_duplicate_later_rows(spark, store):
    table = store.table("t")
    source = literal_rows(spark, [(n, n, str(n)) for n in range(5)], SCHEMA)
    table.replace(source)
    refresh.reload_keys(source, table, spark.range(2))
    contents = refresh.purge(table, source.filter("id = 4").select("note")).contents
    with_duplicate_layer = replace(
        contents, layers=contents.layers[:2] + contents.layers[1:]
    )
    assert to_multiset(with_duplicate_layer.read(spark)) == to_multiset(
        source.filter("id < 4")
    )


def test_deletion_layers_store_only_keys_of_deleted_rows(spark, store):
    table = store.table("t")
    table.replace(spark.range(100), merge_column="id")
    refresh.reload_keys(spark.range(5_000), table, spark.range(98, 5_000))
    deletions = refresh.reconcile(
        spark.range(1, 9_000), table, ["id"]
    ).contents.deletions
    deleted_keys = [
        sorted(rows(read_files(spark, [layer.path], "parquet", None)))
        for layer in deletions
    ]
    assert deleted_keys == [[(98,), (99,)], [(0,)]]
    assert (
        to_multiset(table.read()) == to_multiset(spark.range(1, 9_000))
        and table.row_count() == 8_999
    )


def test_random_changes_match_in_memory_rows_and_counts(spark, store):
    rng, table = random.Random(3), store.table("t")
    expected_rows = generate_random_rows(rng, 200)
    table.replace(literal_rows(spark, expected_rows, SCHEMA), merge_column="id")
    for _ in range(2):
        for _ in range(6):
            key_columns, new_rows = rng.choice(KEY_CHOICES), generate_random_rows(
                rng, rng.choice([0, 30])
            )
            key_rows = generate_random_rows(rng, rng.choice([0, 4, 4, 4]))
            keys_to_delete = {get_key(row, key_columns) for row in key_rows}
            retained_rows = [
                row
                for row in expected_rows
                if get_key(row, key_columns) not in keys_to_delete
            ]
            with key_set(
                literal_rows(spark, key_rows, SCHEMA).select(key_columns)
            ) as keys:
                change = table.merge(keys, literal_rows(spark, new_rows, SCHEMA))
            assert (change.deleted, change.rows) == (
                len(expected_rows) - len(retained_rows),
                len(retained_rows) + len(new_rows),
            )
            expected_rows = retained_rows + new_rows
        assert to_multiset(table.read()) == Counter(expected_rows)
        assert table.fold().rows == len(expected_rows)


@pytest.mark.parametrize(
    "held", [(0, 8), (2, 12)], ids=["lacking rows", "lacking and surplus rows"]
)
def test_concurrent_reconciliation_creates_no_duplicates(
    spark, store, monkeypatch, held
):
    table, source = store.table("t"), spark.range(10)
    table.replace(spark.range(*held))
    original_merge = table.merge

    def merge_after_concurrent_reconcile(*args):
        refresh.reconcile(source, store.table("t"), ["id"])
        return original_merge(*args)

    monkeypatch.setattr(table, "merge", merge_after_concurrent_reconcile)
    change = refresh.reconcile(source, table, ["id"])
    assert to_multiset(table.read()) == to_multiset(source) and (
        change.deleted,
        change.loaded,
        change.rows,
    ) == (2, 2, 10)
