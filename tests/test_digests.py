"""Tests for digest-based key count comparison, checked against exact per-key counts."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from casemirror.operators.digests import (
    ROW_COUNT_COLUMN,
    first_integer_key,
    to_key_counts,
    find_count_mismatches_by_digest,
)
from casemirror.operators.key_sets import KeySet
from casemirror.replication import refresh
from casemirror.sources.tables import literal_rows
from tests.support import to_multiset, get_final_plan, count_shuffled_rows


@pytest.mark.parametrize("id_column", [None, "a.1"])
@pytest.mark.parametrize("buckets", [1, 50, 2**16])
def test_digest_comparison_finds_keys_whose_exact_counts_differ(
    spark, buckets, id_column
):
    rng = random.Random(buckets)
    keys = [(a, b) for a in (None, 0, *range(2**40, 2**40 + 100)) for b in (None, 0, 1)]
    source = [(*key, rng.randint(1, 3)) for key in keys * 2]
    target = [row for row in source if rng.random() < 0.98] + [
        (None, 0, 1),
        *[(7, 7, 2**38)] * 100,
    ]
    source += [(0, None, 1), (-(2**63), 0, 1), (2**63 - 1, 0, 1), (-7, 7, 1)]
    source_counts, target_counts = (
        sum((Counter({row[:2]: row[2]}) for row in data), Counter())
        for data in (source, target)
    )
    source_df, target_df = (
        literal_rows(spark, data, f"`a.1` long, b long, {ROW_COUNT_COLUMN} long")
        for data in (source, target)
    )
    mismatches = find_count_mismatches_by_digest(
        source_df,
        target_df.withColumn("b", target_df["b"].cast("int")),
        buckets,
        id_column,
    )
    assert to_multiset(mismatches) == to_multiset(
        [
            (*key, target_counts[key])
            for key in source_counts + target_counts
            if source_counts[key] != target_counts[key]
        ]
    )


def test_only_digests_and_mismatched_buckets_are_shuffled(spark):
    source, target = (
        to_key_counts(spark.range(start, 100_000, 1, 4), ["id"]) for start in (0, 1)
    )
    digest_rows = 2 * 4 * 100
    assert (
        count_shuffled_rows(
            find_count_mismatches_by_digest(source, source, buckets=100)
        )
        == digest_rows
    )
    assert (
        digest_rows
        < count_shuffled_rows(
            find_count_mismatches_by_digest(source, target, buckets=100)
        )
        < digest_rows + 2 * 1_200
    )


@pytest.mark.parametrize(
    "first_lost", [0, 900_000, 1_980_000], ids=["oldest", "batch", "newest"]
)
def test_id_ranges_limit_shuffle_when_contiguous_missing_ids_affect_every_bucket(
    spark, first_lost
):
    ids_df = spark.range(0, 2_000_000, 1, 4)
    dfs = ids_df, ids_df.filter(~col("id").between(first_lost, first_lost + 19_999))
    source, target = (
        to_key_counts(df.withColumn("id", col("id") * 1_000), ["id"]) for df in dfs
    )
    digest_rows = count_shuffled_rows(
        find_count_mismatches_by_digest(source, source, 100, "id")
    )
    mismatches = find_count_mismatches_by_digest(source, target, 100, "id")
    assert (
        count_shuffled_rows(mismatches) < digest_rows + 21_000 < 200_000
        and mismatches.count() == 20_000
    )


def test_bucket_and_range_digests_reuse_exchange(spark):
    source, target = (
        to_key_counts(spark.range(end).selectExpr("'a' AS a", "id"), ["a", "id"])
        for end in (90, 100)
    )
    assert (
        first_integer_key(source) == "id"
        and first_integer_key(source.drop("id")) is None
    )
    assert "ReusedExchange" in get_final_plan(
        find_count_mismatches_by_digest(source, target, id_column="id")
    )


def test_reconcile_does_not_recount_target(spark, store, monkeypatch):
    monkeypatch.delattr(KeySet, "held_in")
    target = store.table("t")
    target.replace(spark.range(5).union(spark.range(2)))
    change = refresh.reconcile(spark.range(1, 7), target, ["id"])
    assert (change.deleted, change.loaded, change.rows) == (4, 3, 6) and to_multiset(
        target.read()
    ) == to_multiset(spark.range(1, 7))
