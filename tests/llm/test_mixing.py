"""Test source mixing against a pure-Python reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from casemirror.llm.mixing import mix_sources, prose_quality
from casemirror.llm.queries import source_mix
from casemirror.sources.tables import literal_rows
from tests.llm.support import documents, write_documents
from tests.support import to_multiset, rows, settings

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def compute_expected_targets(sizes):
    """Allocate target sizes by weight, redistributing the excess until no target exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sampled_sizes_approximate_capped_targets_regardless_of_partitioning(
    spark, tmp_path
):
    counts = {
        "hot": 600,
        "B": 200,
        "a": 3,
        "é": 90,
        "￮": 60,
        "😀": 150,
        "": 40,
        None: 120,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    records = [
        (n, "word joined\t" * (1 + n % 20), None, source)
        for n, source in enumerate(sources)
    ]
    data_dir = write_documents(
        tmp_path, [*records, (-1, None, None, "wordless"), (-2, " \x0b\n", None, "a")]
    )
    mixed_df = source_mix(spark, data_dir)
    result_rows = mixed_df.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    assert [dtype for _, dtype in mixed_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()

    for row in result_rows:
        assert row.size == (1 + row.doc_id % 20 if row.doc_id >= 0 else 0)
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert (
        len(result_rows) == len(records) + 2
        and targets["a"] == sampled_sizes["a"] == 3 * sizes["a"]
    )
    for row in result_rows:
        epochs = targets[row.source] // max(1, sizes[row.source])
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies in (epochs, min(3, epochs + 1))
            and abs(sampled_sizes[row.source] - row.target) <= 10
        )
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assert to_multiset(source_mix(spark, data_dir)) == to_multiset(result_rows)


def test_sampling_favours_higher_quality_documents(spark):
    df = spark.range(4_000).selectExpr(
        "id AS doc_id", "'s' AS source", "IF(id % 2 = 0, 9.0D, 1.0D) AS merit"
    )
    weights_df = literal_rows(spark, [("s", 1)], "source string, weight int")
    mixed_df = mix_sources(df, weights_df, size=lit(1), quality=col("merit"), share=0.1)
    copies_by_quality = dict(rows(mixed_df.groupBy("merit").sum("copies")))
    assert (
        copies_by_quality[9.0] + copies_by_quality[1.0] == 400
        and 335 <= copies_by_quality[9.0] <= 380
    )


def test_sampling_matches_filling_each_budget_in_sort_key_order(spark):
    columns = (
        "id doc_id",
        "string(id % 3 = 0) source",
        "1 + id % 17 words",
        "1 + id % 5 merit",
        "xxhash64(0, id) bits",
    )
    df = spark.range(900).selectExpr(*columns)
    budget_fractions = {"true": 0.75, "false": 0.25}
    records, expected = df.collect(), {}
    for source, fraction in budget_fractions.items():
        source_records = [record for record in records if record.source == source]
        epochs, remaining = divmod(
            fraction * sum(record.words for record in records),
            sum(record.words for record in source_records),
        )
        for record in sorted(
            source_records,
            key=lambda record: -math.log(record.bits % 2**64 / 2**64) / record.merit,
        ):
            expected[record.doc_id] = epochs + (record.words / 2 < remaining)
            remaining -= record.words
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        weights_df = literal_rows(
            spark, budget_fractions.items(), "source string, weight double"
        )
        mixed_df = mix_sources(df, weights_df, size=col("words"), quality=col("merit"))
        assert dict(rows(mixed_df.select("doc_id", "copies"))) == expected and set(
            expected.values()
        ) == {0, 1, 2, 3}


def test_markup_lowers_quality_score(spark):
    texts_df = literal_rows(
        spark,
        [("plain words.",), ("a | b | c | d | e | ",), ("",), (None,)],
        "text string",
    )
    assert [
        quality for (quality,) in rows(texts_df.select(prose_quality("text")))
    ] == pytest.approx([1, 1 / 6, 1, 1])


def test_duplicate_rows_get_same_copy_count_and_extra_columns_are_preserved(
    spark, tmp_path
):
    records = [(1, "a b", None, "s")] * 3 + [
        (None, "c", None, "s"),
        (2, "word " * 300_000, None, "unlisted"),
    ]
    weights_df = literal_rows(
        spark, [("s", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_df = mix_sources(documents(spark, tmp_path, records), weights_df)
    expected = [(1, 2, 3, "extra")] * 3 + [
        (None, 1, 3, "extra"),
        (2, 300_000, 0, "extra"),
    ]
    assert to_multiset(
        mixed_df.select("doc_id", "size", "copies", "key")
    ) == to_multiset(expected)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert source_mix(spark, write_documents(tmp_path, [])).isEmpty()
