"""Tests for threshold and date boundary conditions in the analytics queries."""

from datetime import date, datetime, timedelta

from casemirror.analytics.laboratory import frequent_combinations
from casemirror.analytics.overdoses import hotspots, weekly_alerts
from casemirror.analytics.workload import daily_backlog
from tests.support import to_multiset, rows, create_source_df, create_source_tables

OVERDOSE_CASE = {"id": 1, "drug_related": True}


def test_drug_combination_requires_one_percent_support_among_cases_with_findings(spark):
    baskets = ["abc"] * 7 + ["ad"] * 6 + ["d"] * 687
    findings = [
        (case_id, analyte)
        for case_id, basket in enumerate(baskets)
        for analyte in basket
    ]
    results = [
        {"case_id": case_id, "analyte": name, "result_text": "1", "is_deleted": False}
        for case_id, name in findings
    ]
    itemsets_df = frequent_combinations(
        spark.range(9_000), create_source_df(spark, "tox_results", *results, *results)
    )
    assert to_multiset(itemsets_df) == to_multiset(
        [
            (name, name.count("|") + 1, 7, 0.01)
            for name in ("a | b", "a | c", "b | c", "a | b | c")
        ]
    )


def test_alert_requires_strictly_more_than_twice_the_eight_week_baseline(spark):
    monday = date(2021, 12, 27)
    deaths_by_week = {0: 12, 8: 3, 9: 3}
    sundays = [
        monday + timedelta(weeks=week, days=6)
        for week, count in deaths_by_week.items()
        for _ in range(count)
    ]
    cases = [{"certificate_id": 1, "death_date": day} for day in sundays]
    actual = sorted(
        rows(
            weekly_alerts(
                create_source_tables(
                    spark, cases=cases, death_certificates=[OVERDOSE_CASE]
                )
            )
        )
    )
    assert [row[1] for row in actual] == [
        monday + timedelta(weeks=week) for week in deaths_by_week
    ]
    assert [row[2:] for row in actual] == [
        (12, 0.0, True),
        (3, 1.5, False),
        (3, 0.375, True),
    ]


def test_grid_cell_lower_bounds_are_inclusive(spark):
    points = [("0.29", "-144.005"), ("0.28", "-144"), ("0.31", "-144")]
    tables = create_source_tables(
        spark,
        cases=[{"certificate_id": 1, "incident_address_id": n} for n in range(3)],
        addresses=[
            {"id": n, "latitude": lat, "longitude": lon}
            for n, (lat, lon) in enumerate(points)
        ],
        death_certificates=[OVERDOSE_CASE],
    )
    assert to_multiset(hotspots(tables)) == to_multiset(
        [(29, -14401, 1, 2), (28, -14400, 1, 2), (31, -14400, 1, 1)]
    )


def test_case_is_open_from_entry_date_until_day_before_completion(spark):
    intervals = [
        (1, datetime(2022, 1, 11, 23)),
        (12, None),
        (11, datetime(2022, 1, 11)),
        (13, datetime(2022, 1, 2)),
    ]
    tables = create_source_tables(
        spark,
        cases=[
            {"certificate_id": n, "entered_date": date(2022, 1, day)}
            for n, (day, _) in enumerate(intervals)
        ],
        death_certificates=[
            {"id": n, "date_completed": completed}
            for n, (_, completed) in enumerate(intervals)
        ],
    )
    backlog_df = daily_backlog(tables, date(2022, 1, 10), date(2022, 1, 13)).orderBy(
        "backlog_date"
    )
    assert [row[2:] for row in rows(backlog_df)] == [
        (1, 9.0),
        (0, None),
        (1, 0.0),
        (1, 1.0),
    ]
