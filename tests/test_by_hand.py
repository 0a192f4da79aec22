"""Edge-case tests for checks and analyses, with hand-computed expected results. All notes and names are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from casemirror.registry import find_queries
from tests.support import to_multiset, rows, write_tables

# For a load at 12:30:41, the refresh lookback of twelve hour boundaries gives a cutoff of 01:00:00.
COPY_LOG = [
    {
        "table_name": "TOX_results",
        "copy_rows": 5,
        "copy_datetime": datetime(2022, 8, 12, 12, 30, 41),
    }
]
CUTOFF = datetime(2022, 8, 12, 1)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)

OVERDOSE_CASES = [{"id": 1, "drug_related": True}]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query over the given records and return its rows."""
    return lambda name, **records: rows(
        find_queries()[name](spark, write_tables(tmp_path, **records))
    )


def make_records(columns, *values):
    return [dict(zip(columns.split(), row, strict=False)) for row in values]


def test_changes_are_counted_per_case_number_and_after_completion(run):
    cases = make_records(
        "id case_num certificate_id",
        (1, "22-1", 1),
        (2, "22-1", 2),
        (3, "22-1 ", 1),
        (4, None, 1),
    )
    audits = make_records(
        "id case_number table_name dte",
        (1, "22-1", "cases", CUTOFF),
        *[(2, "22-1", "CASES", CUTOFF + TICK)] * 2,
        (3, "22-1", None, None),
        (4, None, "cases", CUTOFF + HOUR),
    )
    certificates = make_records("id date_completed", (1, CUTOFF), (2, None))
    assert sorted(
        run(
            "case_change_summary",
            cases=cases,
            audits=audits,
            death_certificates=certificates,
        )
    ) == [
        (1, "22-1", 3, 1, CUTOFF, CUTOFF + TICK, 1),
        (2, "22-1", 3, 1, CUTOFF, CUTOFF + TICK, 0),
        (3, "22-1 ", 0, 0, None, None, 0),
        (4, None, 0, 0, None, None, 0),
    ]


LATE_AUDITS = make_records(
    "id table_name dte",
    (1, "cases", datetime(2022, 8, 12, 12, 30)),
    *[(2, "Addresses", CUTOFF)] * 2,
    (2**50, "addresses", CUTOFF - HOUR / 4),
    (2**51, None, datetime(2022, 8, 12, 12, 30)),
    (2**52, "cases", None),
)


def test_audit_at_cutoff_is_late_but_within_lookback(run):
    expected = [
        ("cases", 1, 0, 0, 0.0),
        ("addresses", 2, 2, 1, 11.75),
        (None, 1, 0, 0, 0.0),
    ]
    assert to_multiset(run("late_audit_rows", audits=LATE_AUDITS)) == to_multiset(
        expected
    )


def test_worst_case_missed_audits_are_counted_per_lookback(run):
    actual = {
        hours: metrics
        for hours, *metrics in run("audits_missed_by_lookback", audits=LATE_AUDITS)
    }
    assert [actual[hours] for hours in (6, 12, 24)] == [
        [4, 2, 0.5],
        [4, 1, 0.25],
        [4, 0, 0.0],
    ]


def test_value_drift_counts_all_row_pairs_and_distinct_ids(run):
    source = make_records(
        "id analyte units",
        (1, "a\t", "g"),
        (2, "b", None),
        (3, "c", "g"),
        (4, "unpaired"),
    )
    target = make_records(
        "id analyte units",
        (1, "a;", "g"),
        *[(2, None, "g")] * 2,
        (2, "b"),
        (3, "C", "g"),
        (None, "x"),
        (9, "x"),
    )
    actual = {
        name: metrics
        for name, *metrics in run(
            "copy_value_drift", tox_results=source, tox_results_copy=target
        )
    }
    assert (actual.pop("analyte"), actual.pop("units")) == (
        [5, 3, 2, 0, 2],
        [5, 2, 0, 2, 1],
    )
    assert list(actual.values()) == [[5, 0, 0, 0, 0]] * 11


def test_unaudited_differences_exclude_rows_audited_at_or_after_cutoff(run):
    source = make_records(
        "id notes",
        (1, "missing"),
        (3, "new"),
        (4, None),
        (5, "audited"),
        (6, "sound\n"),
    )
    target = make_records(
        "id notes",
        (2, "gone"),
        (3, "old"),
        (3, "old"),
        (4, ""),
        (6, "sound;"),
        (None, "no id"),
    )
    audits = make_records(
        "id table_name table_id dte",
        (1, "TOX_RESULTS", 1, CUTOFF - TICK),
        (2, "cases", 2, CUTOFF),
        (3, "tox_results", 4, None),
        (4, "tox_results", 5, CUTOFF),
    )
    actual = run(
        "unaudited_differences",
        tox_results=source,
        tox_results_copy=target,
        audits=audits,
        copy_log=COPY_LOG,
    )
    expected = [
        (1, "missing", CUTOFF - TICK),
        (2, "surplus", None),
        (3, "repeated", None),
        (4, "stale", None),
    ]
    assert sorted(actual) == expected


def test_analyte_trends_compare_with_previous_calendar_quarter(run):
    death_dates = (
        date(2021, 1, 1),
        date(2021, 3, 31),
        date(2021, 4, 1),
        date(2021, 10, 1),
        None,
        date(2021, 2, 1),
    )
    results = [
        (0, " Heroin ", "1e0"),
        (0, "heroin", " POSITIVE"),
        (1, "heroin", "0"),
        (1, "ethanol", "1e999"),
    ]
    results += [(2, "heroin", ".5"), (3, "heroin", "5."), (4, "heroin", "1")]
    results = [(n, *result, False) for n, result in enumerate(results)] + [
        (9, 5, "heroin", "1", None)
    ]
    actual = run(
        "analyte_trends",
        cases=make_records("id death_date", *enumerate(death_dates)),
        tox_results=make_records("id case_id analyte result_text is_deleted", *results),
    )
    assert sorted(actual) == [
        ("heroin", date(2021, 1, 1), 1, 2, 0.5, 0, True),
        ("heroin", date(2021, 4, 1), 1, 1, 1.0, 1, False),
        ("heroin", date(2021, 10, 1), 1, 1, 1.0, 0, False),
    ]


def test_demographics_group_missing_values_as_unknown(run):
    death_date = date(2021, 5, 5)
    cases = make_records(
        "id death_date age_years gender_id race_codes certificate_id",
        (1, death_date, 17, 1, ["A", "A", "A2", "B"], 1),
        (2, death_date, 18, 99, ["?", None]),
        (3, death_date, 121, None, ["B"]),
        (4, None, 30, 1, ["A"], 1),
    )
    code_rows = (
        (1, "U", "Unknown"),
        (2, "A", "Asian"),
        (3, "A2", "Asian"),
        (4, "B", "Black"),
    )
    items = make_records("id code description", *code_rows)
    actual = run(
        "deaths_by_demographics",
        cases=cases,
        code_items=items,
        death_certificates=OVERDOSE_CASES,
    )
    expected = [
        (dimension, "Unknown", 3, 1) for dimension in ("gender", "ethnicity", "housing")
    ]
    expected += [
        ("age", "0-17", 1, 1),
        ("age", "18-34", 1, 0),
        ("age", "Unknown", 1, 0),
    ]
    expected += [
        ("race", "Asian", 1, 1),
        ("race", "Black", 2, 1),
        ("race", "Unknown", 1, 0),
    ]
    assert to_multiset(actual) == to_multiset([(2021, *row) for row in expected])


def test_orphan_references_are_distinguished_from_nulls_and_id_zero(run):
    results = make_records(
        "id case_id range_id is_deleted",
        (1, 0, 1, True),
        (2, 7, 0),
        (3, 7, None),
        (4, None, None),
    )
    tables = {
        "tox_results": results,
        "cases": [{"id": 0}],
        "code_items": [{"id": 1, "is_deleted": True}],
    }
    actual = {name: metrics for name, *metrics in run("orphan_references", **tables)}
    assert (actual["tox_results.case_id"], actual["tox_results.range_id"]) == (
        [4, 1, 2, 1],
        [4, 2, 1, 1],
    )
    assert (
        actual["cases.name_id"],
        actual["death_causes.certificate_id"],
        len(actual),
    ) == ([1, 1, 0, 0], [0] * 4, 19)


def test_text_profile_counts_code_points_and_unsafe_characters(run):
    streets = [None, "", "a", "a", "a ", "\r\n’", "👍" * 255, "x" * 256]
    actual = {
        row[:2]: row[2:]
        for row in run(
            "text_column_profile",
            addresses=make_records("id addr", *enumerate(streets)),
        )
    }
    assert actual["addresses", "addr"] == (8, 1, 1, 6, 256, 1, 1, 3)
    assert actual["addresses", "city"] == (8, 8, 0, 0, None, 0, 0, 0)
    assert actual["cases", "case_num"] == (0, 0, 0, 0, None, 0, 0, 0)


def test_keys_and_detectors_are_resolved_from_schema_columns_and_constraints(run):
    manifest_rows = [
        (name, "dbo" if name == "a" else "DBO", name, "id") for name in "abcd"
    ]
    columns = [
        ("a", "z", 1, "pk"),
        ("a", "z", 1, "fk"),
        ("a", "y", 2, "fk"),
        ("a", "case_num", 3),
    ]
    columns += [
        ("B", "death_record_id", 2),
        ("b", "case_num", 2),
        ("c", "case_num", 1),
        ("d", "Case_Num", 1),
    ]
    catalog = make_records(
        "table_catalog table_schema data_type table_name column_name ordinal_position constraint_name",
        *[("source", "dbo", "int", *column) for column in columns],
        ("target", "dbo", "int", "d", "id", 1, "pk"),
    )
    manifest = make_records("to_table from_schema from_table id_column", *manifest_rows)
    assert sorted(
        run("resolve_table_keys", table_list=manifest, catalog_columns=catalog)
    ) == [
        ("a", "constraint", "z,y", "audit_id", "id"),
        ("b", "fallback", "case_num,death_record_id", "parent_time", "death_record_id"),
        ("c", "fallback", "case_num", "case_number", "case_num"),
        ("d", "none", None, "none", None),
    ]


def test_each_detector_flags_cases_changed_at_or_after_cutoff(run):
    cases = make_records(
        "id case_num modified_at",
        (1, "a", CUTOFF),
        (2, "a", CUTOFF - TICK),
        (3, None, CUTOFF),
        (4, "b"),
    )
    audits = make_records(
        "id case_number dte",
        (1, "a", CUTOFF),
        (2, "b", CUTOFF - TICK),
        (3, None, CUTOFF),
    )
    actual = run("changed_cases", cases=cases, audits=audits, copy_log=COPY_LOG)
    assert sorted(actual) == [
        (1, "a", True, True),
        (2, "a", False, True),
        (3, None, True, False),
    ]


def test_overdose_case_file_keeps_duplicate_causes_and_deduplicates_drugs(run):
    actual = run(
        "overdose_case_file",
        cases=make_records(
            "id certificate_id gender_id incident_address_id",
            (1, 1, 1, 1),
            (2, 2, 9, 9),
            (3, 3),
        ),
        death_certificates=make_records(
            "id drug_related", (1, True), (2, True), (3, None)
        ),
        death_causes=make_records(
            "id certificate_id death_cause",
            (9, 1, "b"),
            (2, 1, None),
            (3, 1, ""),
            (1, 1, "b"),
        ),
        tox_results=make_records(
            "id case_id analyte result_text is_deleted",
            *[
                (n, 1, analyte, "2", False)
                for n, analyte in enumerate(["Éther", " Zinc", "zinc"])
            ],
            (8, 2, "zinc", "<0.01", False),
            (9, 2, "zinc", "2", True),
        ),
        code_items=[{"id": 1, "description": "F"}],
        addresses=[{"id": 1, "zip_code": "00123"}],
    )
    assert sorted(actual) == [
        (1, None, None, None, "F", None, None, "00123", "b |  | b", "zinc | éther", 2),
        (2, *[None] * 9, 0),
    ]


def test_date_checks_use_completed_years_and_ignore_nulls(run):
    leap_day = date(2000, 2, 29)
    death_date = date(2021, 2, 28)
    one_day = timedelta(days=1)
    cases = make_records(
        "id birth_date death_date age_years entered_date exam_date certificate_id",
        (1, leap_day, death_date, 20, death_date, death_date, 1),
        (2, leap_day, death_date, 21, death_date - one_day, death_date - one_day, 2),
        (3, death_date + one_day, death_date, 5),
        (4, leap_day, None, 999, death_date),
    )
    certificates = make_records(
        "id date_completed",
        (1, datetime(2021, 2, 28)),
        (2, datetime(2021, 2, 28) - TICK),
    )
    actual = run("case_date_checks", cases=cases, death_certificates=certificates)
    failed_checks = [
        "age_mismatch",
        "certified_before_death",
        "entered_before_death",
        "examined_before_death",
    ]
    assert sorted(actual) == [
        *[(2, check, None) for check in failed_checks],
        (3, "born_after_death", None),
    ]


def test_copy_is_interrupted_when_no_load_follows_last_delete(run):
    manifest = make_records(
        "to_table from_rows to_rows", ("a", 7, 7), ("b", 5, 3), ("c", 5, None)
    )
    log = make_records(
        "table_name copy_rows copy_datetime",
        *[("A", 5, CUTOFF - HOUR)] * 2,
        *[("a", count, CUTOFF) for count in (-3, 0)],
        *[("b", 5, CUTOFF - HOUR), ("b", -1, CUTOFF)],
    )
    assert sorted(run("copy_health_report", table_list=manifest, copy_log=log)) == [
        ("a", 0, False, 7, True, False),
        ("b", 2, True, 4, False, True),
        ("c", None, False, 0, False, False),
    ]


def test_latest_lab_result_is_selected_by_date_then_id(run):
    entered_date = date(2022, 1, 2)
    results = make_records(
        "id is_deleted case_id analyte result_text entered_date specimen",
        (1, False, 1, " Ethanol", "second", entered_date),
        (2, False, 1, "ETHANOL", "first", entered_date),
        (3, False, 1, "ethanol", "undated"),
        (4, None, 1, "ethanol", "unflagged", entered_date),
        (5, False, 1, "ethanol", "alone", None, "Blood"),
    )
    expected = [
        (None, 2, entered_date, "first", None, "second", 3),
        ("Blood", 5, None, "alone", None, None, 1),
    ]
    assert to_multiset(run("latest_lab_results", tox_results=results)) == to_multiset(
        [(1, "ethanol", *row) for row in expected]
    )


def test_blood_levels_use_max_numeric_value_in_expected_units(run):
    levels = [
        ("Fentanyl ", " 9 ", "ng/mL"),
        ("fentanyl", "1e1", "µg/L"),
        ("fentanyl", "99", "mg/L"),
    ]
    levels += [("cocaine", "<5", "ng/mL"), ("ethanol", "-0.5", "g/100mL")]
    blood_rows = [(False, 1, "Heart BLOOD", *level) for level in levels]
    results = make_records(
        "is_deleted case_id specimen analyte result_text units",
        *blood_rows,
        (False, 2, "Urine"),
    )
    assert run("blood_level_matrix", tox_results=results) == [
        (1, 5, 10.0, None, None, None, None, -0.5)
    ]


def test_leading_causes_skip_blank_lines_and_compute_share_of_all_deaths(run):
    cause_lines = [
        (0, 0, " "),
        *((n + 1, n, f"Cause {n:02d}") for n in range(11)),
        (99, 10, "a later line"),
    ]
    cases = [
        (case_id, certificate_id, date(2020, 1, 1))
        for case_id, certificate_id in enumerate([*range(11), 10, 77])
    ]
    actual = run(
        "leading_causes",
        cases=make_records("id certificate_id death_date", *cases, (50, 3)),
        death_causes=make_records("id certificate_id death_cause", *cause_lines),
    )
    top_causes = [
        ("cause 10", 2, 2 / 12),
        *((f"cause {n:02d}", 1, 1 / 12) for n in range(9)),
    ]
    assert to_multiset(actual) == to_multiset(
        [(2020, None, rank, *cause) for rank, cause in enumerate(top_causes, start=1)]
    )


def test_turnaround_excludes_negative_days_and_interpolates_percentiles(run):
    completion_times = [datetime(2020, 1, day, 23) for day in (10, 12, 20, 9)] + [None]
    cases = make_records(
        "id certificate_id entered_date", *[(n, n, date(2020, 1, 10)) for n in range(6)]
    )
    certificates = make_records("id date_completed", *enumerate(completion_times))
    actual = run("certificate_turnaround", cases=cases, death_certificates=certificates)
    assert to_multiset(actual) == to_multiset(
        [(None, 2020, None, 5, 1, 3, 2.0, 8.4, 10)]
    )


def test_county_flows_normalize_names_and_treat_blank_as_null(run):
    columns = "id certificate_id home_address_id incident_address_id death_address_id"
    cases = make_records(columns, (1, 1, 1, 3, 2), (2, None, 2, 99, 1), (3, 1))
    addresses = make_records("id county", (1, " ÉLM"), (2, "élm "), (3, " "))
    actual = run(
        "county_flows",
        cases=cases,
        addresses=addresses,
        death_certificates=OVERDOSE_CASES,
    )
    assert to_multiset(actual) == to_multiset(
        [("élm", None, "élm", 2, 1), (None, None, None, 1, 1)]
    )


def test_rolling_twelve_month_overdose_window_spans_empty_months(run):
    deaths = [
        (1, date(2020, 1, 31)),
        (1, date(2020, 12, 1)),
        (None, date(2020, 12, 31)),
        (None, date(2021, 1, 1)),
    ]
    cases = make_records(
        "id certificate_id death_date",
        *[(case_id, *death) for case_id, death in enumerate(deaths)],
    )
    assert sorted(
        run("monthly_overdose_deaths", cases=cases, death_certificates=OVERDOSE_CASES)
    ) == [
        ("unknown", date(2020, 1, 1), 1, 1, 0, 1.0, 1),
        ("unknown", date(2020, 12, 1), 2, 1, 1, 1.0, 2),
        ("unknown", date(2021, 1, 1), 1, 0, 1, None, 1),
    ]


def test_duplicate_case_numbers_are_normalized_and_exclude_blanks(run):
    entered_date = date(2020, 1, 1)
    case_rows = [
        (1, " c20-1", None, 7, entered_date),
        (2, None, "C20-1", 7),
        (3, "", "C20-1"),
        (4, " "),
        (5, "20-2"),
    ]
    cases = make_records(
        "id case_num c_case_num certificate_id entered_date", *case_rows
    )
    assert run("repeated_case_numbers", cases=cases) == [
        ("C20-1", 2, 1, 2, 1, entered_date, entered_date)
    ]


def test_copy_log_history_counts_duplicates_and_allows_negative_running_total(run):
    entries = [
        ("A", 5, CUTOFF),
        ("a", 5, CUTOFF),
        ("a", 0, CUTOFF),
        ("a", -12, CUTOFF + 48 * HOUR),
    ]
    assert sorted(
        run(
            "copy_log_history",
            copy_log=make_records("table_name copy_rows copy_datetime", *entries),
        )
    ) == [
        ("a", date(2022, 8, 12), 3, 1, 10, 0, 10),
        ("a", date(2022, 8, 14), 0, 0, 0, 12, -2),
    ]


def test_only_non_empty_loads_advance_watermark(run):
    loaded_at = datetime(2022, 9, 1, 4, 45)
    log = make_records(
        "table_name copy_rows copy_datetime",
        ("A", 1, loaded_at),
        *[("a", n, loaded_at + HOUR) for n in (0, -1)],
    )
    assert sorted(
        run(
            "copy_watermarks",
            copy_log=log,
            table_list=make_records("to_table", "a", "b"),
        )
    ) == [
        ("a", loaded_at, datetime(2022, 8, 31, 17), 1.25, 2, "09/01/2022 04:45:00"),
        ("b", None, None, None, None, None),
    ]


CATALOG_COLUMNS = "table_catalog table_schema table_name column_name data_type character_maximum_length"


def test_column_type_mismatch_is_reported_for_source_and_target(run):
    source = [
        ("source", "DBO", "t", "id", "int"),
        ("source", "dbo", "T", "note", "nvarchar", -1),
    ]
    target = [
        ("target", "m", "copy", "id", "INT"),
        ("target", "m", "copy", "note", "nvarchar", 50),
    ]
    manifest = make_records(
        "to_table to_schema from_schema from_table",
        ("Copy", "m", "dbo", "t"),
        ("unnamed",),
    )
    actual = run(
        "compare_table_schemas",
        table_list=manifest,
        catalog_columns=make_records(CATALOG_COLUMNS, *source, *target),
    )
    assert sorted(actual) == [
        ("Copy", "note", "NVARCHAR(50)", "target"),
        ("Copy", "note", "NVARCHAR(MAX)", "source"),
    ]


def test_schema_gaps_report_missing_tables_missing_columns_and_type_changes(run):
    declared = [
        ("t", "id", "Integer"),
        ("t", "Note", "BIT"),
        ("t", "note", "NVARCHAR(9)"),
        ("gone", "id", "INTEGER"),
    ]
    source = [("T", "id", "int"), ("T", "note", "nvarchar", 50), ("T", "new", "bit")]
    catalog = [
        *(("declared", "dbo", *column) for column in declared),
        *(("source", "DBO", *column) for column in source),
    ]
    assert sorted(
        run(
            "declared_schema_gaps",
            catalog_columns=make_records(CATALOG_COLUMNS, *catalog),
        )
    ) == [
        ("dbo", "gone", "id", "table_missing", "INT", None),
        ("dbo", "t", "Note", "column_missing", "BIT", None),
        ("dbo", "t", "note", "retyped", "NVARCHAR(9)", "NVARCHAR(50)"),
    ]


TRACKED_TABLES = make_records(
    "to_table from_schema from_table",
    ("Tox_Results", "dbo", "t"),
    ("never loaded", "dbo", "t"),
)


def test_changed_ids_use_inclusive_cutoff_and_deduplicate_audits(run):
    changes = [
        (1, "T", 0, CUTOFF),
        *[(2, "t", 0, CUTOFF + HOUR)] * 2,
        (3, "t", 1, CUTOFF - TICK),
    ]
    audits = make_records(
        "id table_name table_id dte", *changes, (4, "t", None, CUTOFF), (5, "t", 2)
    )
    actual = run(
        "changed_ids_per_table",
        table_list=TRACKED_TABLES,
        copy_log=COPY_LOG,
        audits=audits,
    )
    assert actual == [("Tox_Results", 0, 2, CUTOFF + HOUR)]


def test_audit_cap_drops_ids_when_other_tables_fill_the_limit(run):
    base_rows = [(1, "t", 7, CUTOFF), (2, "t", 8, CUTOFF), (3, None, 9, CUTOFF + HOUR)]
    audits = make_records(
        "id table_name table_id dte",
        *base_rows,
        *[(10 + n, "other", n, CUTOFF) for n in range(499)] * 2,
    )
    actual = sorted(
        run(
            "audit_cap_losses",
            table_list=TRACKED_TABLES,
            copy_log=COPY_LOG,
            audits=audits,
        )
    )
    assert actual == [
        ("Tox_Results", 500, 2, 1, 1),
        ("Tox_Results", 5_000, 2, 2, 0),
        ("Tox_Results", 50_000, 2, 2, 0),
    ]


def test_treating_null_as_zero_hides_key_count_differences(run):
    source = make_records("case_id range_id", (1, None), (2, 2))
    target = make_records("case_id range_id", (1, 0), (2, 2), (2, 2))
    assert to_multiset(
        run("key_count_differences", tox_results=source, tox_results_copy=target)
    ) == to_multiset(
        [
            ("null_safe", 1, None, 1, 0, "missing"),
            ("null_safe", 1, 0, 0, 1, "surplus"),
            ("null_safe", 2, 2, 1, 2, "count"),
            ("null_as_zero", 2, 2, 1, 2, "count"),
        ]
    )


def test_row_differences_preserve_duplicates(run):
    source = make_records("id notes", (1, "a\r\n"), (2, None))
    target = make_records("id notes", *[(1, "a;;"), (2, "")] * 2)
    actual = run("copy_row_differences", tox_results=source, tox_results_copy=target)
    assert to_multiset([(*row[:2], row[-2]) for row in actual]) == {
        ("source", 2, None): 1,
        ("target", 2, ""): 2,
    }
