"""Tests for counting stale rows: target rows with no identical row in the source."""

from pyspark.sql.functions import udf

from casemirror.quality.copies import count_stale_rows


def test_shared_source_is_scanned_once_for_all_targets(spark):
    rows_read = spark.sparkContext.accumulator(0)
    source_df = spark.range(10).select(
        udf(lambda n: rows_read.add(1) or n, "bigint")("id").alias("id")
    )
    pairs = [
        (source_df, spark.range(5, 12)),
        (spark.range(3), spark.range(5)),
        (source_df, spark.range(9, 11).union(spark.range(9, 11))),
        (spark.range(0), spark.range(0)),
        (source_df, spark.range(0)),
    ]
    assert count_stale_rows(pairs) == [(7, 2), (5, 2), (4, 2), (0, 0), (0, 0)]
    assert rows_read.value == 10
