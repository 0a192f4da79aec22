"""Compare every query that has an exact expected result against its DuckDB reference SQL."""

import pytest

from casemirror.registry import read_expected_sql, find_queries
from casemirror.session import run_concurrently
from tests.awkward import generate_edge_case_records
from tests.support import assert_documented_columns, assert_matches_sql, write_tables

QUERIES_WITH_SQL = {
    name: query for name, query in find_queries().items() if read_expected_sql(query)
}

LOOKBACK_QUERY_NAMES = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if "lookback" in read_expected_sql(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    def validate_query(data_dir):
        result_df = QUERIES_WITH_SQL[name](spark, data_dir)
        assert_documented_columns(result_df, name)
        return assert_matches_sql(
            result_df, data_dir, read_expected_sql(QUERIES_WITH_SQL[name])
        )

    sample_count, edge_case_count, _ = run_concurrently(
        spark, validate_query, [sample_dir, awkward_dir, empty_dir]
    )
    assert sample_count > 0 and edge_case_count > 0


@pytest.mark.parametrize(
    "name", sorted(find_queries().keys() - QUERIES_WITH_SQL.keys())
)
def test_query_without_reference_sql_has_documented_columns(spark, name, empty_dir):
    assert_documented_columns(find_queries()[name](spark, empty_dir), name)


@pytest.mark.parametrize("name", LOOKBACK_QUERY_NAMES)
def test_query_matches_reference_sql_without_prior_loads(spark, tmp_path, name):
    records = generate_edge_case_records(seed=2)
    records["copy_log"] = [
        entry for entry in records["copy_log"] if entry["copy_rows"] <= 0
    ]
    data_dir = write_tables(tmp_path, **records)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        data_dir,
        read_expected_sql(QUERIES_WITH_SQL[name]),
    )
