"""Tests for surveillance snapshots and new-case flags. The notes are synthetic."""

from datetime import date

from casemirror.sources.snapshots import SnapshotSeries
from casemirror.sources.tables import literal_rows
from casemirror.surveillance.keywords import (
    SNAPSHOT_COLUMNS,
    SNAPSHOT_PREFIX,
    flag_new_rows,
    run_surveillance,
)
from tests.support import to_multiset, rows, create_source_tables


def test_flag_new_rows_preserves_row_count(spark):
    def create_cases_df(*case_numbers):
        return literal_rows(
            spark, [(case_num,) for case_num in case_numbers], "case_num string"
        )

    flagged_df = flag_new_rows(
        create_cases_df("A", "B", "B", None), create_cases_df("A", "A", "C", None)
    )
    assert to_multiset(flagged_df) == to_multiset(
        [("A", None), ("B", 1), ("B", 1), (None, None)]
    )


def test_latest_before_skips_incomplete_and_invalid_snapshots(spark, tmp_path):
    series = SnapshotSeries(spark, str(tmp_path), "Watch")
    for day in (date(2021, 1, 31), date(2021, 2, 1), date(2021, 4, 1)):
        series.save(day, spark.range(1))
    no_success_marker_writer = spark.range(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_success_marker_writer.parquet(str(tmp_path / "Watch_15032021"))
    for name in ("Watch_31022021", "Watch_1032021", "Other_20032021", "notes.txt"):
        (tmp_path / name).mkdir()
    (tmp_path / "Watch_16032021").write_text("a stray file")

    assert series.latest_before(date(2021, 4, 1)) == date(2021, 2, 1)
    assert series.latest_before(date(2021, 1, 31)) is None


def test_case_is_flagged_new_again_when_absent_from_previous_snapshot(spark, tmp_path):
    def run_for_day(day, note):
        tables = create_source_tables(
            spark,
            cases=[
                {
                    "id": 1,
                    "c_case_num": "C21-1",
                    "certificate_id": 1,
                    "race_codes": ["A", None],
                }
            ],
            death_certificates=[{"id": 1, "cause_hold_other": note}],
        )
        return rows(
            run_surveillance(
                tables, ["heat"], str(tmp_path / "watch"), date(2021, 7, day)
            )
        )[0][2:]

    assert run_for_day(1, "Heat?") == (None, 2, 2, 1)
    assert run_for_day(2, "Heat?") == (f"{SNAPSHOT_PREFIX}_01072021", 2, 0, 0)
    assert run_for_day(2, "cleared") == (f"{SNAPSHOT_PREFIX}_01072021", 0, 0, 0)
    assert run_for_day(3, "overheated") == (f"{SNAPSHOT_PREFIX}_02072021", 2, 2, 1)

    snapshots = [
        spark.read.parquet(str(folder))
        for folder in sorted((tmp_path / "watch").iterdir())
    ]
    assert [snapshot.count() for snapshot in snapshots] == [2, 0, 2]
    assert {tuple(snapshot.columns) for snapshot in snapshots} == {SNAPSHOT_COLUMNS}
