"""Tests that estimates stay within their stated error bounds, even when the input exceeds sketch capacity."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from casemirror.analytics.laboratory import QUANTILES
from casemirror.analytics.queries import approx_concentration_quantiles
from casemirror.defaults import REFERENCE_TIME
from casemirror.functions.times import wall_clock
from casemirror.monitoring.estimates import (
    find_frequent_case_numbers,
    estimate_changed_case_counts,
)
from casemirror.monitoring.queries import approx_busiest_cases, approx_changed_cases
from casemirror.quality.copies import estimate_agreement
from casemirror.quality.queries import approx_copy_agreement
from tests.support import sanitize_record, connect_duckdb, read_records, rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitter_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert len(dict(estimates)) == len(estimates)
    assert {
        case_number
        for case_number, count in exact_counts.items()
        if count * 1000 >= total
    } <= dict(estimates).keys()
    for case_number, estimate in estimates:
        assert exact_counts[case_number] * 2000 >= total and abs(
            estimate - exact_counts[case_number]
        ) <= math.ceil(total / 2000)


def test_changed_case_counts(spark, folder):
    query = """
        SELECT lower(table_name) AS t, date_trunc('month', dte)::DATE AS m, count(DISTINCT case_number)
        FROM audits WHERE dte IS NOT NULL AND case_number IS NOT NULL GROUP BY GROUPING SETS ((t, m), (t))
    """
    exact_counts = {
        (table, month): count
        for table, month, count in connect_duckdb(folder).sql(query).fetchall()
    }
    actual = rows(approx_changed_cases(spark, folder))
    assert len(actual) == len(exact_counts)
    assert all(
        abs(estimate - exact_counts[t, m]) <= max(2, 0.05 * exact_counts[t, m])
        for t, m, estimate in actual
    )


def test_busiest_cases(spark, folder):
    query = "SELECT case_number, count(*) FROM audits WHERE case_number IS NOT NULL GROUP BY 1"
    assert_heavy_hitter_estimates(
        rows(approx_busiest_cases(spark, folder)),
        dict(connect_duckdb(folder).sql(query).fetchall()),
    )


def test_audit_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    position = col("id") % 100_000
    case_number = (
        when(position < 100, "0.1%")
        .when(position < 149, "0.049%")
        .when(position < 33_000, "hot")
    )
    audits = spark.range(0, 1_000_000, 1, 16).select(
        lit("t").alias("table_name"),
        wall_clock(REFERENCE_TIME).alias("dte"),
        case_number.otherwise(col("id").cast("string")).alias("case_number"),
    )
    exact_counts = dict(rows(audits.groupBy("case_number").count()))
    assert_heavy_hitter_estimates(
        rows(find_frequent_case_numbers(audits)), exact_counts
    )
    estimates = [
        row.approx_cases for row in estimate_changed_case_counts(audits).collect()
    ]
    assert estimates == pytest.approx([len(exact_counts)] * 2, rel=0.05)


def test_concentration_quantiles(spark, folder):
    query = """
        SELECT lower(trim(analyte, ' ')), specimen, units, list(try_cast(result_text AS DOUBLE))
        FROM tox_results
        WHERE NOT is_deleted AND analyte IS NOT NULL AND isfinite(try_cast(result_text AS DOUBLE))
          AND regexp_full_match(trim(result_text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        GROUP BY ALL
    """
    values_by_group = {
        row[:3]: row[3] for row in connect_duckdb(folder).sql(query).fetchall()
    }
    actual = approx_concentration_quantiles(spark, folder).collect()
    assert len(actual) == len(values_by_group)
    for row in actual:
        values = values_by_group[row.analyte, row.specimen, row.units]
        assert row.results == len(values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= math.ceil(
                (quantile + 0.005) * len(values)
            )
            assert sum(value <= row[name] for value in values) >= math.floor(
                (quantile - 0.005) * len(values)
            )


def test_copy_agreement(spark, folder):
    def filter_by_year(records, year):
        return [
            tuple(r.values())
            for r in records
            if (r["entered_date"] and r["entered_date"].year) == year
        ]

    source = [sanitize_record(r) for r in read_records(folder, "tox_results")]
    target = read_records(folder, "tox_results_copy")
    actual = rows(approx_copy_agreement(spark, folder))
    assert (sum(row[1] for row in actual), sum(row[2] for row in actual)) == (
        len(source),
        len(target),
    )
    for year, source_count, target_count, agreement in actual:
        source_rows = filter_by_year(source, year)
        target_rows = filter_by_year(target, year)
        assert (source_count, target_count) == (len(source_rows), len(target_rows))
        assert agreement == pytest.approx(
            len({*source_rows} & {*target_rows}) / len({*source_rows, *target_rows}),
            abs=0.02,
        )


def test_agreement_when_row_count_exceeds_sketch_capacity(spark):
    def make_group_df(kind, start, stop, num_partitions):
        return spark.range(start, stop, 1, num_partitions).withColumn("kind", lit(kind))

    source = (
        make_group_df("equal", 0, 300_000, 7)
        .union(make_group_df("half", 0, 300_000, 3))
        .union(make_group_df("lost", 0, 9, 1))
    )
    target = (
        make_group_df("equal", 0, 300_000, 2)
        .union(make_group_df("equal", 0, 99, 1))
        .union(make_group_df("half", 100_000, 400_000, 5))
    )
    actual = {
        row.group: row.agreement
        for row in estimate_agreement(source, target, col("kind")).collect()
    }
    assert actual == {"equal": 1.0, "half": pytest.approx(0.5, abs=0.02), "lost": 0.0}
