"""Tests for table version history (SCD Type 2) using hand-written records."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, raise_error

from casemirror.defaults import REFERENCE_TIME
from casemirror.replication.history import (
    WRITES,
    record_writes,
    rows_as_of,
    initialize_history,
)
from casemirror.replication.serving import toxicology_as_of
from casemirror.sources.tables import literal_rows
from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    to_multiset,
    rows,
    settings,
    create_source_tables,
)

REMOVED = object()


def at(minutes):
    return REFERENCE_TIME + timedelta(minutes=minutes)


@pytest.fixture
def history(spark, store):
    initialize_history(
        literal_rows(spark, [(1, "a\t"), (2, "b")], "id bigint, note string"),
        store.table("history"),
    )
    return store.table("history")


@pytest.fixture
def writes(spark):
    """ID 1 has a no-op update, two updates in one minute, two deletes and a reinsert. ID 4 never exists."""
    changes = [
        (1, 1, "a;"),
        (1, 2, None),
        (1, 2, ""),
        (1, 3, REMOVED),
        (4, 3, REMOVED),
        (3, 3, None),
    ]
    changes += [(1, 4, REMOVED), (1, 5, ""), (3, 6, None)]
    records = [
        (write_id, key, at(minute), note is REMOVED, None if note is REMOVED else note)
        for write_id, (key, minute, note) in enumerate(changes)
    ]
    schema = "write_id bigint, id bigint, written_at timestamp_ntz, removed boolean, note string"
    return literal_rows(spark, records, schema)


@pytest.mark.parametrize(
    "loads", [[(0, 9)], [(0, 3), (2, 9)]], ids=["one load", "overlapping loads"]
)
def test_versions_are_independent_of_write_batching(spark, history, writes, loads):
    with settings(
        spark, NO_COALESCE_CONF | NO_BROADCAST_CONF if len(loads) == 1 else {}
    ):
        for first_id, last_id in loads:
            record_writes(
                history, writes.filter(col("write_id").between(first_id, last_id))
            )
    assert to_multiset(history.read().drop(*WRITES)) == to_multiset(
        [
            (1, 1, None, at(2), "a;"),
            (1, 2, at(2), at(2), None),
            (1, 3, at(2), at(3), ""),
            (1, 4, at(5), None, ""),
            (2, 1, None, None, "b"),
            (3, 1, at(3), None, None),
        ]
    )
    assert to_multiset(rows_as_of(history.read(), at(2))) == to_multiset(
        [(1, ""), (2, "b")]
    )
    assert to_multiset(rows_as_of(history.read(), at(4))) == to_multiset(
        [(2, "b"), (3, None)]
    )


def test_record_writes_is_atomic_and_idempotent(history, writes):
    with pytest.raises(Exception, match="source lost"):
        record_writes(
            history,
            writes.withColumn("note", raise_error("source lost").cast("string")),
        )
    assert history.read().count() == 2
    record_writes(history, writes)
    last_commit = history.latest()
    record_writes(history, writes)
    assert history.latest() == last_commit


def test_as_of_extract_includes_later_moved_or_deleted_results_and_uses_highest_valid_version(
    spark, store
):
    base_result = {"case_id": 1, "is_deleted": False}
    changes = [
        (1, 10, {"case_id": 2}),
        (2, 10, {"removed": True}),
        (3, 20, {"units": "late"}),
        (3, 5, {"units": "g"}),
    ]
    tables = create_source_tables(
        spark,
        cases=[{"id": 1, "case_num": "21-2"}, {"id": 2, "case_num": "21-1"}],
        tox_results=[
            base_result | {"id": key, "analyte": analyte}
            for key, analyte in [(1, "b"), (2, "a"), (3, None)]
        ],
        tox_result_writes=[
            base_result
            | {
                "write_id": write_id,
                "id": key,
                "written_at": at(minute),
                "removed": False,
            }
            | overrides
            for write_id, (key, minute, overrides) in enumerate(changes)
        ],
    )
    history = store.table("history")
    initialize_history(tables.pop("tox_results"), history)
    record_writes(history, tables.pop("tox_result_writes"))
    extract_df = toxicology_as_of(history, tables, [at(10), at(0), at(0)], ["21"])
    assert rows(extract_df.select("as_of", "result_id", "version", "case_num")) == [
        *[(at(0), key, 1, "21-2") for key in (3, 2, 1)],
        (at(10), 1, 2, "21-1"),
        (at(10), 3, 3, "21-2"),
    ]
