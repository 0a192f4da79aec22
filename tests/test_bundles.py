"""Tests for packing text columns into a single column for shuffles."""

import re

import pytest

from casemirror.defaults import CASE_YEARS
from casemirror.extracts.publish import REPORTS
from casemirror.operators.bundles import PackedColumns
from casemirror.sources.tables import FolderTables, literal_rows
from tests.support import NO_BROADCAST_CONF, to_multiset, rows, settings


def test_pack_unpack_round_trip_preserves_values_and_order(spark):
    texts = [
        None,
        "",
        " ",
        "null",
        '{"0": "\\n"}',
        "\r\n\t\0",
        "’\U0001f600",
        "long " * 50_000,
    ]
    records = [
        (n, text, texts[n - 1], (None, True, False)[n % 3])
        for n, text in enumerate(texts)
    ]
    df = literal_rows(spark, records[::-1], "id int, a string, b string, c boolean")
    with settings(spark, NO_BROADCAST_CONF):
        packed = PackedColumns(df, "a", "b", "c")
    assert len(packed.rows.columns) == 2
    assert rows(packed.unpack(packed.rows.orderBy("id"))) == records


@pytest.mark.parametrize(
    ("report", "most_columns"),
    [("toxicology", 6), ("death_locations", 5), ("certificates", 4)],
)
def test_large_report_sort_shuffles_few_columns_and_preserves_rows(
    spark, awkward_dir, capsys, report, most_columns
):
    tables = FolderTables(spark, awkward_dir)
    expected = rows(REPORTS[report](tables, CASE_YEARS))
    with settings(spark, NO_BROADCAST_CONF):
        report_df = REPORTS[report](tables, CASE_YEARS)
        report_df.explain("formatted")
        actual = rows(report_df)
    shuffle_match = re.search(
        r"Input \[([0-9]+)\].*\nArguments: rangepartitioning", capsys.readouterr().out
    )
    assert int(shuffle_match.group(1)) <= most_columns
    assert to_multiset(actual) == to_multiset(expected) and [
        row[0] for row in actual
    ] == [row[0] for row in expected]
