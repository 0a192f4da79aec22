"""Tests that bucketed tables return the correct rows and avoid shuffling or rewriting the bucketed data."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from casemirror.defaults import REFERENCE_TIME
from casemirror.operators.key_sets import key_set
from casemirror.replication import refresh
from casemirror.replication.control import ControlTables
from casemirror.replication.job import Replication
from casemirror.sources.schemas import mark_keys, get_marked_keys
from casemirror.sources.tables import literal_rows
from casemirror.sources.upkeep import compact, compact_if_needed, find_unused_folders
from casemirror.streaming.batches import Schedule, read_inbox
from casemirror.streaming.copies import AUDIT_COLUMNS, follow_audits
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    counting_jobs,
    get_final_plan,
    rows,
    settings,
    count_shuffled_rows,
    get_downstream_operators,
    create_source_df,
)

BUCKETED_SCAN = "FileScan parquet spark_catalog"


@pytest.fixture(autouse=True)
def large_tables(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


def results(spark, *range_args):
    id_col = col("id")
    return spark.range(*range_args).select(
        id_col.cast("int"), when(id_col % 2 == 0, id_col % 7).alias("range (id)")
    )


def is_shuffled(df):
    [operators] = get_downstream_operators(get_final_plan(df), BUCKETED_SCAN)
    return any("Exchange" in operator for operator in operators)


def test_merges_by_id_and_composite_key_write_only_deltas_without_shuffling_buckets(
    spark, store
):
    table = store.table("t")
    refresh.rebuild(mark_keys(results(spark, 4_000), ["id"]), table, merge_column="id")
    changed_keys_df = spark.range(0, 4_000, 50).union(spark.range(2**40, 2**40 + 1))
    refresh.reload_keys(results(spark, 0, 4_000, 100), table, changed_keys_df)
    with counting_jobs(spark) as job_ids:
        table.read()
    composite_keys_df = literal_rows(
        spark, [(None, 1), (3, 3), (2, 2), (None, 4)], "`range (id)` long, id int"
    )
    change = refresh.purge(table, composite_keys_df)

    expected_df = results(spark, 4_000).filter("id % 100 != 50 AND id NOT IN (1, 2)")
    assert to_multiset(table.read()) == to_multiset(expected_df) and (
        change.deleted,
        change.rows,
    ) == (2, 3_958)
    assert (
        not job_ids
        and not is_shuffled(table.read())
        and get_marked_keys(table.read().schema) == ["id"]
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.path).rglob("*.parquet")
        )
        == 4_000 + 80 + 40 + 2
    )
    assert (
        find_unused_folders(table) == []
        and spark.catalog.listTables(pattern="casemirror*") == []
    )


def test_null_and_hot_keys_are_stored_unbucketed_and_can_be_deleted(spark, store):
    id_col = col("id")
    key_col = when(id_col % 3 == 0, "hot").when(id_col % 100 > 0, id_col.cast("string"))
    table = store.table("t")
    df = spark.range(0, 9_000, 1, 16).select(key_col.alias("key"))
    base_layer, skew_layer = table.replace(df, merge_column="key").contents.layers
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(store.path).rglob("*.parquet")
    ]
    assert (
        (base_layer.buckets, skew_layer.buckets) == (8, 0)
        and max(row_counts) < 9_000 / 6
        and to_multiset(table.read()) == to_multiset(df)
    )

    assert (
        refresh.purge(
            table, literal_rows(spark, [["hot"], [None], ["1"]], "key string")
        ).deleted
        == 3_061
    )
    assert to_multiset(table.read()) == to_multiset(
        df.filter("key NOT IN ('hot', '1')")
    ) and not is_shuffled(table.read())


def test_composite_keys_with_hot_value_are_not_shuffled_to_its_bucket(spark, store):
    id_col = col("id")
    df = spark.range(0, 9_000, 1, 16).select(
        when(id_col % 3 > 0, id_col).otherwise(0).alias("case_id"), id_col
    )
    table = store.table("t")
    is_deleted = col("case_id") < 3
    table.replace(df, merge_column="case_id")
    assert refresh.purge(table, df.filter(is_deleted)).deleted == 3_002
    assert to_multiset(table.read()) == to_multiset(
        df.filter(~is_deleted)
    ) and not is_shuffled(table.read())

    unbucketed_row_and_key_count = 3_000 + 3_002
    assert count_shuffled_rows(table.read()) < unbucketed_row_and_key_count + 50


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_small_key_set_lookup_prunes_buckets(spark, store, kind):
    table = store.table("t")
    df = spark.range(4_000).select(col("id").cast(kind))
    table.replace(df, merge_column="id")
    with key_set(df.filter("id IN (5, 3000)")) as keys:
        counts_df = table.read().groupBy("id").count().filter(keys.scan_filter)
        assert re.search(
            "SelectedBucketsCount: [12] out of 8", get_final_plan(counts_df)
        )
        assert (
            keys.held_in(table.read()).count()
            == keys.matching(table.read()).count()
            == 2
        )


def test_compaction_buckets_table_by_merge_column(spark, store):
    table = store.table("t")
    table.replace(results(spark, 1_000))
    refresh.purge(table, spark.range(10))
    assert compact(table, max_folders=1) and table.contents().merge_column == "id"
    refresh.purge(table, spark.range(20))
    assert to_multiset(table.read()) == to_multiset(
        results(spark, 20, 1_000)
    ) and not is_shuffled(table.read())


def test_compact_if_needed_runs_only_when_every_read_would_shuffle(spark, store):
    table = store.table("t")
    df = spark.range(1_000).withColumn("other", -col("id"))
    assert not compact_if_needed(table, 40)
    table.replace(df)
    refresh.purge(table, spark.range(10))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert not compact_if_needed(table, 40)
    assert not compact_if_needed(table, None) and compact_if_needed(table, 40)

    refresh.purge(table, spark.range(20))
    with counting_jobs(spark) as job_ids:
        assert not compact_if_needed(table, 40)
    refresh.purge(table, df.filter("id < 30").select("other"))
    assert (
        compact_if_needed(table, 40)
        and table.contents().merge_column == "other"
        and not job_ids
    )
    assert to_multiset(table.read()) == to_multiset(df.filter("id >= 30"))


def test_table_with_only_hot_keys_is_not_repeatedly_compacted(spark, store):
    table = store.table("t")
    table.replace(
        spark.range(900).select((col("id") % 3).alias("id")), merge_column="id"
    )
    assert refresh.purge(
        table, spark.range(1)
    ).deleted == 300 and not compact_if_needed(table, 40)


def test_replication_buckets_merge_targets_and_compacts_above_folder_limit(
    spark, store
):
    control = ControlTables(store)
    source = {"a": spark.range(500)}
    source_config = {"from_schema": "dbo", "from_table": "a"}
    target_configs = [
        {"to_table": "keyed", "replace_keys": True},
        {"to_table": "small", "replace_table": True},
    ]
    control.list_tables(
        create_source_df(
            spark, "table_list", *[source_config | config for config in target_configs]
        )
    )
    job = Replication(
        {"dbo": source}, store, control, clock=lambda: REFERENCE_TIME, max_folders=3
    )
    bucket_counts = []
    for start_id in range(3):
        source["a"] = spark.range(start_id, 500 + start_id)
        job.run()
        bucket_counts.append(
            [layer.buckets for layer in store.table("keyed").contents().layers]
        )
    assert (
        bucket_counts == [[8], [8, 0, 0], [8]]
        and store.table("small").contents().merge_column is None
    )
    assert to_multiset(store.table("keyed").read()) == to_multiset(source["a"])
    assert to_multiset(
        control.log.read().filter("table_name = 'keyed'").select("copy_rows")
    ) == {(500,): 1, (-1,): 2, (1,): 2}


def test_long_running_stream_bounds_folder_count_and_version_file_size(
    spark, store, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for audit_id in range(9):
        audit_df = create_source_df(
            spark, "audits", {"id": audit_id, "table_name": "a", "table_id": audit_id}
        )
        pq.write_table(audit_df.toArrow(), tmp_path / "inbox" / f"{audit_id}.parquet")
    target = store.table("a")
    log = ControlTables(store).log
    old_df, new_df = (
        spark.range(500).withColumn("note", lit(note)) for note in ("old", "new")
    )
    target.replace(old_df)
    audit_stream = read_inbox(
        spark, str(tmp_path / "inbox"), AUDIT_COLUMNS, batch_bytes=1
    )
    schedule = Schedule(str(tmp_path / "progress"), max_folders=4)
    follow_audits(
        audit_stream, schedule, source={"a": new_df}, table="a", target=target, log=log
    ).awaitTermination()

    assert dict(rows(target.read().groupBy("note").count())) == {"old": 491, "new": 9}
    assert not is_shuffled(target.read())
    assert to_multiset(log.read().select("copy_rows")) == {(-1,): 9, (1,): 9}
    assert (
        max(
            len(version.contents.layers)
            for table in (target, log.table)
            for version in table.changes_after(0)
        )
        == 5
    )
    assert (
        max(file.stat().st_size for file in Path(store.path).glob("*/_versions/*.json"))
        < 2_000
    )
