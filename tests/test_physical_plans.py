"""Tests for the physical plan properties that scalability depends on."""

import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lit,
    nullif,
    sha1,
    spark_partition_id,
    when,
)

from casemirror.operators import joins
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.key_sets import key_set
from casemirror.operators.slots import pivot_slots
from casemirror.registry import read_expected_sql, find_queries
from casemirror.session import fits_broadcast
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    counting_jobs,
    get_final_plan,
    rows,
    settings,
    count_shuffled_rows,
)

NO_AQE_OR_BROADCAST_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1m"}
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

REPORT_PACKAGES = (
    "extracts",
    "surveillance",
    "plans",
    "catalog",
    "quality",
    "monitoring",
    "analytics",
)
WRITE_QUERY_PREFIXES = (
    "publish_",
    "keyword_surveillance_run",
    "validate_lab_results",
    "schema_drift_check",
)
REPORTS = {
    name: query
    for name, query in find_queries().items()
    if query.__module__.split(".")[1] in REPORT_PACKAGES
    and not name.startswith(WRITE_QUERY_PREFIXES)
}

HOT_KEY_JOINS = {
    "grouped side": lambda skewed_df, keys_df: joins.join_on_keys(
        skewed_df, keys_df.groupBy("key").count(), ["key"], "left"
    ),
    "then grouped": lambda skewed_df, keys_df: skewed_df.join(keys_df, "key")
    .groupBy("key")
    .agg(F.max("payload")),
    "keep": joins.keep_matching,
    "drop": lambda skewed_df, keys_df: joins.drop_matching(
        skewed_df, keys_df.where("key > 0")
    ),
    "children": lambda skewed_df, keys_df: joins.join_children(
        keys_df, skewed_df, "key"
    ),
}


@pytest.mark.parametrize("shape", HOT_KEY_JOINS)
def test_aqe_splits_skewed_join_partition(spark, shape):
    id_col = col("id")
    key = when(id_col % 3 == 0, 0).otherwise(id_col)
    skewed_df = spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), sha1(id_col.cast("string")).alias("payload")
    )
    keys_df = spark.range(0, 30_000, 1, 8).select((id_col % 20_000).alias("key"))
    with settings(spark, NO_BROADCAST_CONF | SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(HOT_KEY_JOINS[shape](skewed_df, keys_df))


def get_max_partition_fraction(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_hot_key_without_aqe(spark, hot_key):
    id_col = col("id")
    df = spark.range(30_000).withColumn(
        "key", when(id_col % 3 == 0, hot_key).otherwise(id_col).cast("int")
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = joins.lookup(df, spark.range(30_000), "key", found="id")
        assert get_max_partition_fraction(joined_df) < 0.12
        assert rows(
            joined_df.agg(F.count("*"), count_if(col("key").eqNullSafe(col("found"))))
        ) == [(30_000, 30_000)]


def test_chained_lookups_share_one_planning_job_and_avoid_skew(spark):
    id_col, join_keys = col("id"), ("a", "b", "c")
    skewed_columns = {
        key: when(id_col % 3 == index, index).otherwise(id_col)
        for index, key in enumerate(join_keys)
    }
    joined_df = df = spark.range(30_000).withColumns(skewed_columns)
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        with counting_jobs(spark) as single_lookup_jobs:
            joins.lookup(df, spark.range(30_000), "a", found="id")
        with counting_jobs(spark) as chained_lookup_jobs:
            hot_keys = HotKeys(df, *join_keys)
            lookup_results = []
            for key in join_keys:
                joined_df = joins.lookup(
                    joined_df,
                    spark.range(30_000),
                    key,
                    hot=hot_keys,
                    **{f"found_{key}": "id"},
                )
                lookup_results.append(joined_df)
        assert len(chained_lookup_jobs) == len(single_lookup_jobs) == 1
        assert all(
            get_max_partition_fraction(result_df) < 0.12 for result_df in lookup_results
        )


def test_hot_key_detection_scales_with_task_count(spark):
    id_col = col("id")
    key = when(id_col % 2 == 0, -(id_col % 6_000)).otherwise(id_col)
    df = spark.range(0, 600_000, 1, 8).withColumn("key", key)
    loads = HotKeys(df, "key", tasks=6_000).loads("key")
    assert len(loads) == 3_000 and all(0.8 < load < 1.2 for load in loads.values())
    assert HotKeys(df.limit(0), "key").loads("key") == {}


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("county_flows", 1),
        ("extract_cases", 1),
        ("extract_certificates", 2),
        ("leading_causes", 1),
        ("cause_slots", 0),
    ],
)
def test_hot_keys_are_profiled_once_per_table_without_joins(
    spark, awkward_dir, monkeypatch, name, tables
):
    profiles, original_loads = set(), HotKeys.loads
    monkeypatch.setattr(
        HotKeys,
        "loads",
        lambda profile, key: profiles.add(profile) or original_loads(profile, key),
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            REPORTS[name](spark, awkward_dir),
            awkward_dir,
            read_expected_sql(REPORTS[name]),
        )
    assert len(profiles) == tables
    assert not any(
        "Join" in profile.table._jdf.queryExecution().optimizedPlan().toString()
        for profile in profiles
    )


def test_pivot_is_lazy_shuffles_input_once_and_distributes_hot_key(spark):
    id_col = col("id")
    key = when(id_col % 3 == 0, -1).otherwise(floor(id_col / 6))
    value = when(id_col % 5 > 0, id_col)
    lines_df = spark.range(0, 60_000, 1, 8).withColumns({"k": key, "v": value})
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        with counting_jobs(spark) as jobs:
            pivot_df = pivot_slots(lines_df, "k", "id", "v", list("abcd"))
        assert (
            not jobs
            and get_max_partition_fraction(pivot_df) < 0.12
            and get_max_partition_fraction(pivot_df.where("k = -1")) < 0.25
        )
        assert (
            len(
                re.findall(
                    r"partial_collect_list\(struct\(order", get_final_plan(pivot_df)
                )
            )
            == 1
        )


def test_pivot_planning_is_fast_with_many_shuffle_partitions(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "20000"}):
        pivot_df = REPORTS["cause_slots"](spark, sample_dir)
        start = time.monotonic()
        pivot_df._jdf.queryExecution().executedPlan()
    assert time.monotonic() - start < 10


def test_reading_merged_table_distributes_duplicate_rows_across_partitions(
    spark, store
):
    table, id_col = store.table("t"), col("id")
    table.replace(
        spark.range(0, 30_000, 1, 1).select(
            when(id_col % 3 == 0, 0).otherwise(id_col).alias("key")
        )
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF), key_set(
        spark.range(1, 3).toDF("key")
    ) as keys:
        assert table.merge(keys).rows == table.read().count() == 29_998
        assert get_max_partition_fraction(table.read()) < 0.12


@pytest.mark.parametrize(
    ("key_type", "row_type"), [("int", "bigint"), ("string", "string")]
)
def test_non_broadcast_key_set_prefilters_rows_before_shuffle(
    spark, key_type, row_type
):
    key = nullif(col("id"), lit(0))
    df = spark.range(30_000).select(key.cast(row_type).alias("key"), "id")
    with settings(spark, NO_AQE_OR_BROADCAST_CONF), key_set(
        spark.range(0, 30_000, 15).select(key.cast(key_type).alias("key"))
    ) as keys:
        assert sorted(row.id for row in keys.matching(df).collect()) == list(
            range(0, 30_000, 15)
        )
        assert count_shuffled_rows(keys.matching(df)) < 10_000


@pytest.mark.parametrize(
    ("key", "count"),
    [("id", 20_000), ("nullif(id, 0)", 20_000), ("lpad(id, 900, '0')", 2_000)],
)
def test_key_set_is_not_broadcast_when_only_on_disk_size_fits_threshold(
    spark, key, count
):
    df = spark.range(2 * count).select(expr(key).alias("key"), "id")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), key_set(
        df.where("id % 2 = 0").select("key")
    ) as keys:
        assert fits_broadcast(keys.rows)
        matched_df = keys.matching(df)
        key_counts_df = keys.held_in(df)
        for result_df in (matched_df, key_counts_df):
            assert all(
                "_word" in line
                for line in get_final_plan(result_df).splitlines()
                if "BroadcastHashJoin" in line
            )
        assert sorted(row.id for row in matched_df.collect()) == list(
            range(0, 2 * count, 2)
        )
        assert [row_count for _, row_count in key_counts_df.collect()] == [1] * count


def test_hot_key_causes_no_skew_when_key_set_is_small_only_on_disk(spark):
    df = spark.range(0, 300_000, 1, 24).select(
        when(col("id") % 3 == 0, col("id")).otherwise(0).alias("key")
    )
    with settings(
        spark, NO_AQE_OR_BROADCAST_CONF | LOW_BROADCAST_THRESHOLD_CONF
    ), key_set(spark.range(0, 300_000, 6).toDF("key")) as keys:
        assert fits_broadcast(keys.rows)
        assert get_max_partition_fraction(keys.matching(df)) < 0.25
        assert count_shuffled_rows(keys.held_in(df)) < 200_000


def is_shuffled_before_join(plan, table):
    """Return whether any scan of the table feeds a shuffle before reaching a join."""
    nodes = [
        (re.search(r"[A-Za-z*]", line).start(), line)
        for line in plan.splitlines()
        if re.search("[A-Z]", line)
    ]
    for index, (depth, line) in enumerate(nodes):
        if "FileScan" in line and f"/{table}.parquet" in line:
            for parent_depth, parent in reversed(nodes[:index]):
                if parent_depth < depth and "Join" in parent:
                    break
                if parent_depth < depth and "Exchange hashpartitioning" in parent:
                    return True
                depth = min(depth, parent_depth)
    return False


@pytest.mark.parametrize("name", ["extract_certificates", "keyword_case_snapshot"])
def test_person_names_too_large_to_broadcast_are_filtered_before_shuffle(
    spark, sample_dir, name
):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "8k",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(spark, conf):
        assert is_shuffled_before_join(
            get_final_plan(REPORTS["extract_cases"](spark, sample_dir)), "person_names"
        )
        assert not is_shuffled_before_join(
            get_final_plan(REPORTS[name](spark, sample_dir)), "person_names"
        )


def test_causes_are_filtered_to_selected_certificates_before_pivot(spark, sample_dir):
    plan = (
        REPORTS["extract_certificates"](spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert re.search(
        r"collect_list.*\n(.*Project.*\n)*.*Join LeftSemi(.*\n)+.*StartsWith\(case_num",
        plan,
    )


def test_opening_tables_does_not_modify_session_conf(spark, sample_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    REPORTS["extract_incidents"](session, sample_dir)
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("name", REPORTS)
def test_reports_require_no_broadcast_cross_join_or_python_udf(
    spark, awkward_dir, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = (
            REPORTS[name](spark, awkward_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert not re.search("Broadcast|Cartesian|EvalPython|InPandas", plan)


def test_toxicology_extract_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(REPORTS["extract_toxicology"](spark, sample_dir))
    assert (
        "StringStartsWith(case_num,21)" in plan
        and "Not(EqualTo(is_deleted,true))" in plan
    )
    assert (
        "ReadSchema: struct<id:bigint,case_num:string>" in plan and "notes" not in plan
    )


@pytest.mark.parametrize("name", ["latest_lab_results", "leading_causes"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit .*Partial", get_final_plan(REPORTS[name](spark, sample_dir))
    )
