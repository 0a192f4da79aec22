"""Tests for reports built from a normalised source. All people, places and notes are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casemirror.cli import main
from casemirror.extracts import reports
from casemirror.extracts.flatten import SOURCE_COLUMNS
from casemirror.sources.store import StoredSchema, TableStore
from casemirror.surveillance.keywords import find_matches, build_snapshot
from tests.support import DATE, FLAG, INT, SCHEMAS, TEXT, to_multiset, rows

DAY = date(2021, 3, 4)

# Case 1 has all related records. Case 2 only shares case 1's decedent. Case 3 has dangling foreign keys.
RECORDS = {
    "Cases": [
        {
            "Id": 1,
            "CaseNum": "21-1",
            "DecedentId": 10,
            "IncidentId": 20,
            "DeathLocationId": 30,
            "AutopsyId": 40,
        }
        | {
            "NarrativeId": 50,
            "DeathCertificateId": 60,
            "IdentificationAttemptId": 70,
            "LastUpdatedDate": DAY,
        },
        {"Id": 2, "CaseNum": "21-2", "DecedentId": 10},
        {
            "Id": 3,
            "CaseNum": "21-3",
            "DecedentId": 1,
            "IncidentId": 1,
            "DeathLocationId": 1,
            "NarrativeId": 1,
        },
    ],
    "Decedents": [{"Id": 10, "DeathDate": DAY, "GenderId": 1, "AddressId": 80}],
    "Decedents_Items": [{"Id": 10, "Id2": item_id} for item_id in (2, 2, 3, 99, None)],
    "Incidents": [{"Id": 20, "IncidentPlace": "Park", "AddressId": 81}],
    "DeathLocations": [{"Id": 30, "DeathPlace": "Ward", "DeathPlaceOrganizationId": 1}],
    "Autopsies": [{"Id": 40, "PathologistId": 71}],
    "Narratives": [{"Id": 50, "NarrSceneDescription": "On a bench"}],
    "NamesData": [
        {"Id": 70, "LastName": "Vek"},
        {"Id": 71, "CompleteName": "Ena Pelk"},
    ],
    "People": [
        {"NameDataId": 71, "PersonCategoryId": category_id}
        for category_id in (5, 5, 6, None)
    ],
    "PersonCategories": [{"Id": 5, "nme": "Pathologist"}, {"Id": 6, "nme": "Fellow"}],
    "Addresses": [{"Id": 80, "City": "Ash"}, {"Id": 81, "City": "Elm"}],
    "DeathCertificates": [{"Id": 60, "SignedById": 71, "CauseHoldOther": "Heat?"}],
    "DeathCertificateCauses": [
        {"Id": 1, "DeathCertificateId": 60, "DeathCause": "Heat stroke"}
    ],
    "ToxResults": [{"Id": 1, "CaseId": 1, "Result": "0.5", "Deleted": False}],
    "Items": [
        {"Id": n, "ListOfItems": 7, "Description": name}
        for n, name in enumerate("FAB", start=1)
    ],
    "ListOfItems": [{"Id": 7, "nme": "Demographics"}],
    "Organizations": [{"Id": 1, "nme": "Elm Hospital"}],
}


def infer_column_type(column):
    if column.endswith(("Id", "Id2", "Time", "Years", "Items")):
        return INT
    if column in ("Deleted", "DrugRelated"):
        return FLAG
    return DATE if "Date" in column else TEXT


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write RECORDS to Parquet, run the flatten command and return the resulting case tables."""
    source_dir = tmp_path_factory.mktemp("normalised")
    store_dir = tmp_path_factory.mktemp("flat")
    for table, columns in SOURCE_COLUMNS.items():
        schema = pa.schema(
            [(column, infer_column_type(column)) for column in columns.values()]
        )
        pq.write_table(
            pa.Table.from_pylist(RECORDS[table], schema),
            source_dir / f"{table}.parquet",
        )
    assert (
        main(
            [
                "flatten",
                "--source",
                str(source_dir),
                "--store",
                str(store_dir),
                "--to-schema",
                "flat",
            ]
        )
        == 0
    )
    return StoredSchema(TableStore(spark, str(store_dir)), "flat")


def test_flattened_tables_have_expected_columns_and_row_counts(tables):
    assert all(
        set(df.columns) == set(SCHEMAS[name].names) for name, df in tables.items()
    )
    assert [
        tables[name].count() for name in ("cases", "person_names", "code_items")
    ] == [3, 2, 4]


def test_shared_records_join_to_each_case_and_unmatched_keys_yield_nulls(tables):
    cases_df = reports.case_report(tables, ["21"]).select(
        "name_last", "case_narrative", "gender", "race", "city"
    )
    assert rows(cases_df) == [
        ("Vek", "On a bench", "F", "A, B", "Ash"),
        (None, None, "F", "A, B", "Ash"),
        (None,) * 5,
    ]
    incidents_df = reports.incident_report(tables, ["21"]).select(
        "event_place_type", "event_city"
    )
    assert rows(incidents_df) == [("Park", "Elm"), (None, None), (None, None)]
    assert rows(
        reports.toxicology_report(tables, ["21"]).select("case_num", "quant_result")
    ) == [("21-1", 0.5)]


def test_organisation_ids_do_not_collide_with_item_ids(tables):
    hospitals_df = reports.death_location_report(tables, ["21"]).select("hospital")
    assert rows(hospitals_df) == [("Elm Hospital",), (None,), (None,)]


def test_certificate_report_has_one_row_per_signer_staff_record(tables):
    result_df = reports.certificate_report(tables, ["21-1"]).select(
        "cause_a", "pathologist", "signed_by_category"
    )
    roles = ("Pathologist", "Pathologist", "Fellow", None)
    assert to_multiset(result_df) == to_multiset(
        [("Heat stroke", "Ena Pelk", role) for role in roles]
    )


def test_snapshot_has_one_row_per_race_link(tables):
    races_df = build_snapshot(find_matches(tables, ["heat"]), tables, None).select(
        "race"
    )
    assert to_multiset(races_df) == to_multiset(
        [("A",), ("A",), ("B",), (None,), (None,)]
    )
