"""Tests for the de-identified extract for external researchers, with hand-computed expected results."""

from datetime import date

import pytest

from casemirror.extracts.deidentified import publish_deidentified
from casemirror.sources.published import PublishedFolder
from tests.support import to_multiset, create_source_tables

# Year of death, age, gender and address. Each line but the last is a pair that matches at the next suppression level.
PEOPLE = [
    *[(2020, 18, 1, 1), (2020, 34, 1, 2)],
    *[(2020, 20, 1, 3), (2020, 20, 1, None)],
    *[(2020, 999, 1, 1), (2020, None, 2, 1)],
    *[(2020, 17, 1, 1), (2020, 75, 1, 1)],
    (2021, 18, 1, 1),
]


@pytest.fixture
def source(spark):
    columns = "death_date", "age_years", "gender_id", "home_address_id"
    return create_source_tables(
        spark,
        cases=[
            dict(zip(columns, (date(year, 1, 1), *rest)), id=n)
            for n, (year, *rest) in enumerate(PEOPLE)
        ],
        addresses=[
            {"id": n, "county": county}
            for n, county in enumerate(["Ash", " ASH ", "Elm"], start=1)
        ],
        code_items=[{"id": 1, "description": "Female"}, {"id": 2, "description": ""}],
    )


def test_quasi_identifiers_are_suppressed_in_order_until_min_group_size_is_met(
    spark, source, tmp_path
):
    release = publish_deidentified(
        source, PublishedFolder(spark, str(tmp_path / "out")), least_group=2
    )
    expected = [
        ("2020", "18-34", "Female", "ash", 0),
        ("2020", "18-34", "Female", None, 1),
        ("2020", "Unknown", None, None, 2),
        ("2020", None, None, None, 3),
    ]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out" / "cases"))
    ) == to_multiset([(*row, None, None) for row in expected * 2])
    assert (release.released, release.withheld) == ([2, 2, 2, 2], 1)


def test_new_suppression_order_replaces_output_and_unknown_column_is_rejected(
    spark, source, tmp_path
):
    output = PublishedFolder(spark, str(tmp_path / "out"))
    assert publish_deidentified(source, output, [], least_group=1).released == [9]
    release = publish_deidentified(
        source, output, ["death_year", "county"], least_group=3
    )
    assert (
        to_multiset(release.rows)
        == {(None, "18-34", "Female", "ash", 1, None, None): 3}
        and release.withheld == 6
    )
    with pytest.raises(ValueError, match="Name each trait"):
        publish_deidentified(source, output, ["zip_code"])
