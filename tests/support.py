"""Test helpers for building small tables, comparing results with DuckDB and inspecting Spark execution."""

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
FLAG = pa.bool_()
DATE = pa.date32()
TIME = pa.timestamp("us")
TEXT_ARRAY = pa.list_(TEXT)

# Spark settings that give small tables the same physical plans as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _schema(*column_groups):
    return pa.schema(
        [(name, dtype) for names, dtype in column_groups for name in names.split()]
    )


_LAB_RESULTS_SCHEMA = _schema(
    ("id case_id", ID),
    ("entered_date", DATE),
    ("entered_time", INT),
    ("test_name analyte result_text units specimen qualitative_result", TEXT),
    ("range_id", ID),
    ("range_text notes", TEXT),
    ("is_deleted", FLAG),
)
SCHEMAS = {
    "cases": _schema(
        ("id", ID),
        ("case_num c_case_num", TEXT),
        ("entered_date", DATE),
        ("modified_at", TIME),
        ("manner_id sub_manner_id certificate_id name_id", ID),
        ("birth_date death_date", DATE),
        ("age_years", INT),
        ("gender_id ethnicity_id homeless_id", ID),
        ("race_codes", TEXT_ARRAY),
        ("home_address_id", ID),
        ("incident_place", TEXT),
        ("incident_address_id", ID),
        ("death_place", TEXT),
        ("death_org_id death_address_id", ID),
        ("exam_date", DATE),
        ("pathologist_id assistant_id", ID),
        ("synopsis narrative_det scene_description", TEXT),
    ),
    "person_names": _schema(
        ("id", ID),
        ("first_name middle_name last_name complete_name", TEXT),
        ("categories", TEXT_ARRAY),
    ),
    "addresses": _schema(
        ("id", ID), ("addr city county state_code zip_code latitude longitude", TEXT)
    ),
    "death_certificates": _schema(
        ("id signed_by_id", ID),
        ("date_completed", TIME),
        ("cause_of_hold_id", ID),
        ("cause_hold_other", TEXT),
        ("heroin_related_id", ID),
        ("drug_related", FLAG),
        ("other_cause how_injury", TEXT),
    ),
    "death_causes": _schema(
        ("id certificate_id", ID), ("death_cause onset_interval", TEXT)
    ),
    "tox_results": _LAB_RESULTS_SCHEMA,
    "tox_results_copy": _LAB_RESULTS_SCHEMA,
    "tox_result_writes": pa.unify_schemas(
        [
            _schema(
                ("write_id", ID), ("written_at audit_dte", TIME), ("removed", FLAG)
            ),
            _LAB_RESULTS_SCHEMA,
        ]
    ),
    "scene_reports": _schema(
        ("id case_id", ID), ("report_date", DATE), ("narrative", TEXT)
    ),
    "code_items": _schema(
        ("id", ID), ("list_name code description", TEXT), ("is_deleted", FLAG)
    ),
    "audits": _schema(
        ("id", ID),
        ("table_name", TEXT),
        ("table_id", ID),
        ("case_number", TEXT),
        ("dte", TIME),
    ),
    "table_list": _schema(
        ("to_table to_schema from_schema from_table", TEXT),
        ("from_rows to_rows", ID),
        ("replace_table replace_keys replace_updated", FLAG),
        ("id_column", TEXT),
        ("last_update_datetime copy_start_datetime", TIME),
    ),
    "copy_log": _schema(
        ("table_name", TEXT), ("copy_rows", ID), ("copy_datetime", TIME)
    ),
    "catalog_columns": _schema(
        ("table_catalog table_schema table_name column_name", TEXT),
        ("ordinal_position", INT),
        ("data_type", TEXT),
        ("character_maximum_length numeric_precision numeric_scale", INT),
        ("constraint_name", TEXT),
    ),
}


def create_source_df(spark, table_name, *records):
    """Create a DataFrame with the full schema of a source table. Columns missing from a record are null."""
    schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), SCHEMAS[table_name]), schema
    )


def create_source_tables(spark, **records):
    """Create a DataFrame for every source table, empty unless records are given."""
    return {
        name: create_source_df(spark, name, *records.get(name, [])) for name in SCHEMAS
    }


def write_tables(folder, **records):
    """Write all source tables to a folder, empty unless records are given, and return its path."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(records.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_records(folder, table_name):
    """Read a Parquet table from a folder as a list of dicts."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def rows(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(records):
    """Return the rows of a DataFrame or list as a multiset, with floats rounded to ten significant digits."""
    records = rows(records) if hasattr(records, "collect") else records
    return Counter(
        tuple(_normalize_value(value) for value in record) for record in records
    )


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.10g}") if isinstance(value, float) else value


def connect_duckdb(folder):
    """Open a DuckDB connection with the folder's source tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_matches_sql(df, folder, sql):
    """Assert that a DataFrame has the columns and rows of a DuckDB query over the folder, and return the row count."""
    duckdb_result = connect_duckdb(folder).sql(sql)
    assert df.columns == list(duckdb_result.columns)
    actual = to_multiset(df)
    expected = to_multiset(duckdb_result.fetchall())
    assert (
        actual == expected
    ), f"In {folder}, lacking {list(expected - actual)[:3]} and surplus {list(actual - expected)[:3]}"
    return actual.total()


def assert_documented_columns(df, query_name):
    """Assert that a query's result has exactly the columns and types documented in docs/results.md."""
    docs_text = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
        encoding="utf-8"
    )
    documented_schema = re.search(
        rf"^\| `{query_name}` \| (.*) \|$", docs_text, re.MULTILINE
    ).group(1)
    assert (
        ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        == documented_schema
    )


def sanitize_record(record):
    """Return a copy of the record with unsafe characters in its strings replaced by semicolons, in plain Python."""
    replacements = str.maketrans("\r\n\t’", ";;;;")
    return {
        name: value.translate(replacements) if isinstance(value, str) else value
        for name, value in record.items()
    }


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_downstream_operators(plan, scan):
    """For each plan line containing `scan`, return the lines of its downstream operators."""
    ancestors, downstream = {}, []
    for line in plan.splitlines():
        if match := re.search(r"[A-Za-z*]", line):
            ancestors = {
                depth: operator
                for depth, operator in ancestors.items()
                if depth < match.start()
            }
            downstream += [list(ancestors.values())] if scan in line else []
            ancestors[match.start()] = line
    return downstream


def count_shuffled_rows(df):
    """Execute the DataFrame with AQE disabled and return the total number of shuffle records written."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        total += (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
