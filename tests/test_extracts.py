"""Tests for extract ordering, publishing, and user-supplied SQL."""

import csv
from itertools import count

import pytest
from pyspark.sql.functions import assert_true, col, udf

from casemirror.defaults import CASE_YEARS
from casemirror.extracts.publish import (
    REPORTS,
    Recipient,
    publication_summary,
    publish_extracts,
    publish_to_recipients,
)
from casemirror.extracts.queries import (
    publish_case_extracts,
    publish_recipient_extracts,
    query_cause_lines,
)
from casemirror.files import Folder
from casemirror.registry import find_queries
from casemirror.sources.published import PublishedFolder
from casemirror.sources.sql import run_query
from casemirror.sources.tables import FolderTables
from tests.support import assert_documented_columns, to_multiset, rows, write_tables

SORT_KEYS = {
    "extract_cases": ["case_num"],
    "extract_incidents": ["case_num"],
    "extract_certificates": ["case_num"],
    "certificate_details": ["case_num"],
    "extract_death_locations": ["case_num"],
    "extract_toxicology": ["case_num", "analyte"],
    "keyword_case_snapshot": ["case_num"],
    "describe_source_columns": ["table_schema", "table_name", "ordinal_position"],
    "out_of_sync_tables": ["to_table"],
}


def compute_expected_summary(name, report_df):
    records = rows(report_df)
    blank_count = sum(value in (None, "") for record in records for value in record)
    return (
        name,
        len(report_df.columns),
        len(records),
        len({record[0] for record in records}),
        blank_count,
    )


@pytest.mark.parametrize("name", SORT_KEYS)
def test_rows_are_sorted_with_nulls_first(spark, awkward_dir, name):
    result_rows = find_queries()[name](spark, awkward_dir).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in SORT_KEYS[name]]
        for row in result_rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_cause_lines_are_sorted_by_unselected_case_number(spark, tmp_path):
    cases = [
        {"id": 1, "case_num": "19-1", "certificate_id": 1},
        {"id": 2, "case_num": "18-1", "certificate_id": 2},
    ]
    causes = [
        {"id": cause_id, "certificate_id": cert_id}
        for cause_id, cert_id in ((9, 2), (1, 1), (3, 2))
    ]
    result_df = query_cause_lines(
        spark, write_tables(tmp_path, cases=cases, death_causes=causes)
    )
    assert [row.cause_id for row in result_df.collect()] == [3, 9, 1]


def read_raw_records(folder):
    """Read the headers and records of every CSV data file under a folder without using Spark."""
    headers, records = set(), []
    for file in sorted(path for path in folder.rglob("[!._]*") if path.is_file()):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *file_records = csv.reader(csv_file)
        headers = headers | {tuple(header)}
        records = records + file_records
    return headers, records


def test_publish_overwrites_previous_output_and_round_trips(
    spark, awkward_dir, tmp_path
):
    source = FolderTables(spark, awkward_dir)
    output_dir = tmp_path / "out [1]"
    publish_extracts(source, ["17", "18"], str(output_dir))
    published = publish_extracts(source, CASE_YEARS, str(output_dir))

    reports = {
        name: build_report(source, CASE_YEARS) for name, build_report in REPORTS.items()
    }
    assert_documented_columns(publication_summary(published), "publish_case_extracts")
    assert to_multiset(publication_summary(published)) == to_multiset(
        [compute_expected_summary(*item) for item in reports.items()]
    )
    for name, report_df in reports.items():
        expected = rows(report_df)
        assert to_multiset(published[name]) == to_multiset(
            [[None if value == "" else value for value in row] for row in expected]
        )
        headers, records = read_raw_records(output_dir / name)
        assert headers == {
            tuple(
                column.replace("probable_od", "Probable OD")
                for column in report_df.columns
            )
        }
        assert [record[0] for record in records] == [row[0] for row in expected]


def test_publish_keeps_previous_output_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    output = PublishedFolder(spark, str(tmp_path / "out"), "csv")
    output.publish("ids", spark.range(1))
    with pytest.raises(Exception, match="source lost"):
        output.publish(
            "ids",
            spark.range(9).filter(assert_true(col("id") < 8, "source lost").isNull()),
        )
    assert read_raw_records(tmp_path / "out")[1] == [["0"]]
    output.publish("ids", spark.range(1, 2))
    assert [
        read_raw_records(tmp_path / name)[1] for name in ("out", "out.archive")
    ] == [[["1"]], [["0"]]]


def test_recipient_extracts_apply_per_report_year_filters(spark, tmp_path):
    cases = [
        {"id": n, "case_num": case_num}
        for n, case_num in enumerate(["20-1", "20-1", "21-1", "22-1", " 20-2"])
    ]
    tox_results = [{"id": n, "case_id": n, "is_deleted": False} for n in range(5)]
    summary_df = publish_recipient_extracts(
        spark, write_tables(tmp_path, cases=cases, tox_results=tox_results)
    )
    assert_documented_columns(summary_df, "publish_recipient_extracts")
    assert to_multiset(summary_df) == to_multiset(
        (recipient, report, year, row_count, 1, row_count * blank_columns)
        for recipient in ("surveillance", "research")
        for report, blank_columns in zip(REPORTS, (14, 6, 15, 7, 9), strict=True)
        for year, row_count in (("20", 2), ("21", 1))
        if (recipient, report, year) != ("research", "toxicology", "21")
    )
    with pytest.raises(ValueError, match="no report toxins"):
        Recipient("out", ["20"], {"toxins": ["19"]})


def test_report_is_computed_once_and_each_recipient_output_is_filtered_and_sorted(
    spark, tmp_path
):
    cases = [{"id": n, "case_num": f"{18 + n % 3}-{n * 7 % 90:02d}"} for n in range(90)]
    tox_results = [
        {"id": n, "case_id": n, "is_deleted": False, "units": "mg"} for n in range(90)
    ]
    source = dict(
        FolderTables(
            spark, write_tables(tmp_path, cases=cases, tox_results=tox_results)
        )
    )
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda units: rows_read.add(1) or units)
    source["tox_results"] = source["tox_results"].withColumn(
        "units", count_reads_udf("units")
    )

    recipient_years = {
        "a": ("18", "19"),
        "b": ("19", "20"),
        "c": ("18", "19", "20"),
        "d": (),
    }
    publish_to_recipients(
        source,
        {
            name: Recipient(str(tmp_path / name), years)
            for name, years in recipient_years.items()
        },
    )
    # Sorting scans the input a second time to sample range partition boundaries.
    assert rows_read.value <= 2 * len(tox_results)
    for name, years in recipient_years.items():
        expected = sorted(
            case["case_num"] for case in cases if case["case_num"].startswith(years)
        )
        for report in REPORTS:
            assert [
                record[0] for record in read_raw_records(tmp_path / name / report)[1]
            ] == expected


def test_empty_reports_are_published(spark, empty_dir):
    expected = [
        (name, column_count, 0, 0, 0)
        for name, column_count in zip(REPORTS, (15, 7, 16, 8, 10), strict=True)
    ]
    assert to_multiset(publish_case_extracts(spark, empty_dir)) == to_multiset(expected)


def test_run_query_binds_parameters_and_preserves_session_temp_views(spark):
    # Synthetic SQL injection payload.
    payload = "' OR 1 = 1 --"
    spark.range(1).createOrReplaceTempView("numbers")
    sql = "WITH big AS (SELECT * FROM numbers WHERE id > :least) SELECT id, :note, '{x}' FROM big ORDER BY id DESC;"
    result_df = run_query(
        spark, sql, {"numbers": spark.range(4)}, {"least": 1, "note": payload}
    )
    assert rows(result_df) == [(3, payload, "{x}"), (2, payload, "{x}")]
    assert spark.table("numbers").count() == 1
    spark.catalog.dropTempView("numbers")


@pytest.mark.parametrize("moves_before_the_stop", [1, 2])
def test_recover_completes_publish_interrupted_between_moves(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    output = PublishedFolder(spark, str(tmp_path / "out"))
    original_move = Folder.move
    move_counter = count()
    output.publish("report", spark.range(1))

    def move_or_fail(folder, *names):
        if next(move_counter) == moves_before_the_stop:
            raise OSError("stopped")
        original_move(folder, *names)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", move_or_fail)
        output.publish("report", spark.range(2))
    output.recover()
    assert output.read("report").count() == 2
    assert [spark.read.parquet(path).count() for path in output.archived()] == [1]
