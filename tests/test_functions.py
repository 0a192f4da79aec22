"""Tests for column expressions on hand-picked values. All malformed text is synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from casemirror.functions import lab, sql_types, text, times
from casemirror.functions.columns import row_hash
from casemirror.sources.schemas import mark_keys, get_marked_keys
from casemirror.sources.tables import literal_rows
from tests.support import rows


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each input (a value or tuple) to its expected result."""

    def assert_results(expression, input_types, expected):
        schema = ", ".join(
            f"c{index} {data_type}"
            for index, data_type in enumerate(input_types.split())
        )
        df = literal_rows(
            spark,
            [key if isinstance(key, tuple) else (key,) for key in expected],
            schema,
        )
        results = [
            row[0] for row in df.select(expression(*map(col, df.columns))).collect()
        ]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_results


def test_sanitized_replaces_only_unsafe_characters(check):
    check(
        text.sanitized,
        "string",
        {"a\r\nb\tc’d'e": "a;;b;c;d'e", "": "", None: None, " é‘👍\x0b ": " é‘👍\x0b "},
    )
    check(text.unsafe_character_count, "string", {"a\r\n’": 3, ";": 0, None: None})


def test_sanitize_text_preserves_special_column_names_arrays_and_key_metadata(spark):
    df = literal_rows(
        spark,
        [("a\tb", ["c\td"], 1)],
        "`Age.(years) ``x` string, codes array<string>, id int",
    )
    sanitized_df = text.sanitize_text(mark_keys(df, ["Age.(years) `x", "id"]))
    assert rows(sanitized_df) == [("a;b", ["c\td"], 1)]
    assert sanitized_df.columns == df.columns
    assert get_marked_keys(sanitized_df.schema) == ["Age.(years) `x", "id"]


def test_contains_all_matches_literal_terms_ignoring_order_and_case(check):
    expected = {
        "COVID vaccine": True,
        "vacant lot, recovered": True,
        "covid": False,
        None: False,
    }
    check(lambda note: text.contains_all(note, ["cov", "VAC"]), "string", expected)
    check(
        lambda note: text.contains_all(note, ["5%", "a.c"]),
        "string",
        {"a.c 5%": True, "abc 50": False},
    )


def test_starts_with_any_matches_literal_prefixes_without_trimming(check):
    expected = {"18-1": True, " 18-1": False, "1_": True, "17": False, None: None}
    check(
        lambda case_num: text.starts_with_any(case_num, ["18", "1_"]),
        "string",
        expected,
    )
    check(
        lambda case_num: text.starts_with_any(case_num, []), "string", {"18-1": False}
    )


def test_distinct_words_extracts_ascii_letter_tokens(check):
    check(
        text.distinct_words,
        "string",
        {"The café, THE 2nd-hand Kelvin": ["the", "caf", "hand", "elvin"], "": []},
    )


def test_numeric_or_null_parses_only_finite_plain_numbers(check):
    valid_inputs = {
        "0.08": 0.08,
        " 1e3 ": 1000.0,
        "+.5": 0.5,
        "-7.": -7.0,
        "007": 7.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "Positive",
        "<0.01",
        "NaN",
        "inf",
        "",
        "$5",
        "1,000",
        "1d",
        "1e999",
        "1\n",
        "\t1",
        ".",
        "-",
        "1e",
        None,
    ]
    check(lab.numeric_or_null, "string", valid_inputs | dict.fromkeys(invalid_inputs))


def test_qualitative_result_prefers_explicit_value(check):
    expected = {
        ("High", "1e3"): "High",
        ("", "Positive"): "",
        (None, " $5"): " $5",
        (None, "1"): None,
        (None, ""): "",
    }
    check(lab.qualitative_result, "string string", expected)


def test_type_signatures(check):
    expected = {
        ("nvarchar", 255, None, None): "NVARCHAR(255)",
        ("nvarchar", -1, None, None): "NVARCHAR(MAX)",
        ("int", None, 10, 0): "INT",
        ("decimal", None, 10, 2): "DECIMAL(10,2)",
        ("decimal", None, 10, 0): "DECIMAL",
        ("decimal", None, None, 2): "DECIMAL(,2)",
    }
    check(sql_types.type_signature, "string int int int", expected)


def test_hour_boundaries_counts_crossings_not_elapsed_hours(check):
    before = datetime(2022, 1, 1, 10, 59, 59)
    boundary = datetime(2022, 1, 1, 11)
    expected = {
        (before, boundary): 1,
        (boundary, before): -1,
        (boundary, boundary + timedelta(minutes=59)): 0,
        (None, boundary): None,
    }
    check(times.hour_boundaries, "timestamp_ntz timestamp_ntz", expected)


def test_lookback_cutoff_is_eleven_hours_before_last_load_hour(check):
    check(
        times.lookback_cutoff,
        "timestamp_ntz",
        {datetime(2022, 8, 12, 12, 30): datetime(2022, 8, 12, 1), None: None},
    )


def test_timestamps_in_dst_gap_are_not_shifted(check):
    gap_time = datetime(2022, 3, 13, 2, 30, 5)
    check(times.hour_start, "timestamp_ntz", {gap_time: datetime(2022, 3, 13, 2)})
    check(
        times.format_stamp,
        "timestamp_ntz",
        {gap_time: "03/13/2022 02:30:05", None: None},
    )
    check(
        times.elapsed,
        "timestamp_ntz timestamp_ntz",
        {(datetime(2022, 3, 13), datetime(2022, 3, 14, 0, 30)): 24.5},
    )


def test_row_hash_distinguishes_null_positions(spark):
    records = [
        ("a", None, []),
        (None, "a", []),
        ("a", "", []),
        ("a", None, None),
        ("a", None, [None]),
    ]
    df = literal_rows(spark, records, "x string, y string, z array<string>")
    assert len(set(rows(df.select(row_hash(df.schema))))) == len(records)
