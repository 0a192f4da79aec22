"""Build the seven case tables from a fully normalised source.

The source system stores each case's decedent, incident, location, autopsy and narrative in separate tables, and
races and staff roles in link tables. Denormalising once avoids repeating those joins in every extract and analysis.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
)

from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import lookup
from casemirror.operators.stacking import union_by_name
from casemirror.session import run_concurrently
from casemirror.sources.store import StoredSchema, TableStore
from casemirror.sources.tables import Tables

# Columns to read from each source table, as {target name: source name}.
SOURCE_COLUMNS: Mapping[str, Mapping[str, str]] = {
    "Cases": {
        "id": "Id",
        "case_num": "CaseNum",
        "c_case_num": "CCaseNum",
        "entered_date": "EnteredDate",
        "modified_at": "LastUpdatedDate",
        "manner_id": "MannerOfDeathId",
        "sub_manner_id": "SubMannerOfDeathId",
        "certificate_id": "DeathCertificateId",
        "name_id": "IdentificationAttemptId",
        "decedent_id": "DecedentId",
        "incident_id": "IncidentId",
        "location_id": "DeathLocationId",
        "autopsy_id": "AutopsyId",
        "narrative_id": "NarrativeId",
    },
    "Decedents": {
        "id": "Id",
        "birth_date": "BirthDate",
        "death_date": "DeathDate",
        "age_years": "AgeYears",
        "gender_id": "GenderId",
        "ethnicity_id": "EthnicityId",
        "homeless_id": "HomelessId",
        "home_address_id": "AddressId",
    },
    "Decedents_Items": {"id": "Id", "item_id": "Id2"},
    "Incidents": {
        "id": "Id",
        "incident_place": "IncidentPlace",
        "incident_address_id": "AddressId",
    },
    "DeathLocations": {
        "id": "Id",
        "death_place": "DeathPlace",
        "death_org_id": "DeathPlaceOrganizationId",
        "death_address_id": "DeathAddressId",
    },
    "Autopsies": {
        "id": "Id",
        "exam_date": "ExamDate",
        "pathologist_id": "PathologistId",
        "assistant_id": "PathologistAssistantId",
    },
    "Narratives": {
        "id": "Id",
        "synopsis": "Synopsis",
        "narrative_det": "NarrativeDet",
        "scene_description": "NarrSceneDescription",
    },
    "NamesData": {
        "id": "Id",
        "first_name": "FirstName",
        "middle_name": "MiddleName",
        "last_name": "LastName",
        "complete_name": "CompleteName",
    },
    "People": {"name_id": "NameDataId", "category_id": "PersonCategoryId"},
    "PersonCategories": {"id": "Id", "category": "nme"},
    "Addresses": {
        "id": "Id",
        "addr": "Addr",
        "city": "City",
        "county": "County",
        "state_code": "stte",
        "zip_code": "ZipCode",
        "latitude": "Lat",
        "longitude": "Long",
    },
    "DeathCertificates": {
        "id": "Id",
        "signed_by_id": "SignedById",
        "date_completed": "DateCompleted",
        "cause_of_hold_id": "CauseOfHoldId",
        "cause_hold_other": "CauseHoldOther",
        "heroin_related_id": "CauseHeroinRelatedId",
        "drug_related": "DrugRelated",
        "other_cause": "OtherCause",
        "how_injury": "HowInjury",
    },
    "DeathCertificateCauses": {
        "id": "Id",
        "certificate_id": "DeathCertificateId",
        "death_cause": "DeathCause",
        "onset_interval": "Interval",
    },
    "ToxResults": {
        "id": "Id",
        "case_id": "CaseId",
        "entered_date": "EnteredDate",
        "entered_time": "EnteredTime",
        "test_name": "Test",
        "analyte": "Analyte",
        "result_text": "Result",
        "units": "UnitsOfMeasure",
        "specimen": "Specimen",
        "qualitative_result": "QualitativeResult",
        "range_id": "QuantResultRangeId",
        "range_text": "Range",
        "notes": "Notes",
        "is_deleted": "Deleted",
    },
    "Items": {
        "id": "Id",
        "list_id": "ListOfItems",
        "description": "Description",
        "is_deleted": "Deleted",
    },
    "ListOfItems": {"id": "Id", "list_name": "nme"},
    "Organizations": {"id": "Id", "description": "nme", "is_deleted": "Deleted"},
}

# Organisations share `code_items` with pick-list items, so their IDs are offset to avoid collisions.
ORGANIZATION_ID_OFFSET = 2**60


def flatten_records(source: Tables) -> dict[str, DataFrame]:
    """Return the case tables keyed by name. Missing related records produce nulls and never drop the case."""
    source_tables = {
        table: source[table.lower()]
        .select(*column_mapping.values())
        .toDF(*column_mapping)
        for table, column_mapping in SOURCE_COLUMNS.items()
    }
    return {
        "cases": _build_cases(source_tables),
        "person_names": _build_person_names(source_tables),
        "addresses": source_tables["Addresses"],
        "death_certificates": source_tables["DeathCertificates"],
        "death_causes": source_tables["DeathCertificateCauses"],
        "tox_results": source_tables["ToxResults"],
        "code_items": _build_code_items(source_tables),
    }


def store_flattened(source: Tables, store: TableStore, schema: str) -> StoredSchema:
    """Write the case tables concurrently to a store schema and return that schema as a source."""
    tables = flatten_records(source)
    run_concurrently(
        store.spark,
        lambda name: store.table(name, schema).replace(tables[name]),
        tables,
    )
    return StoredSchema(store, schema)


def _build_cases(source_tables: Tables) -> DataFrame:
    """Join cases to their related tables. Narratives are joined last so the long text is shuffled only once."""
    # Item IDs are unique across lists, so they can be used as codes.
    races_df = _collect_linked_values(
        source_tables["Decedents_Items"],
        "id",
        col("item_id").cast("string"),
        "race_codes",
    )
    related_tables = {
        "decedent_id": source_tables["Decedents"].join(races_df, "id", "left"),
        "incident_id": source_tables["Incidents"],
        "location_id": _offset_organization_id(
            source_tables["DeathLocations"], "death_org_id"
        ),
        "autopsy_id": source_tables["Autopsies"],
        "narrative_id": source_tables["Narratives"],
    }
    cases_df = source_tables["Cases"].withColumn(
        "modified_at", col("modified_at").cast("timestamp_ntz")
    )
    hot_keys = HotKeys(cases_df, *related_tables)
    for join_key, related_df in related_tables.items():
        cases_df = lookup(
            cases_df, related_df, join_key, *related_df.drop("id").columns, hot=hot_keys
        ).drop(join_key)
    return cases_df


def _build_person_names(source_tables: Tables) -> DataFrame:
    """Join each name to an array of roles, with one entry per staff record."""
    staff_df = lookup(
        source_tables["People"],
        source_tables["PersonCategories"],
        "category_id",
        "category",
    )
    return source_tables["NamesData"].join(
        _collect_linked_values(staff_df, "name_id", col("category"), "categories"),
        "id",
        "left",
    )


def _collect_linked_values(
    links_df: DataFrame, parent_key: str, value: Column, output_column: str
) -> DataFrame:
    """Collect a sorted array of values per parent `id`, keeping duplicates. Only per-value counts are shuffled."""
    return (
        links_df.dropna(subset=parent_key)
        .groupBy(col(parent_key).alias("id"), value.alias("value"))
        .count()
        .groupBy("id")
        .agg(
            sort_array(
                flatten(collect_list(array_repeat("value", col("count").cast("int"))))
            ).alias(output_column)
        )
    )


def _build_code_items(source_tables: Tables) -> DataFrame:
    items_df = lookup(
        source_tables["Items"], source_tables["ListOfItems"], "list_id", "list_name"
    ).select(
        "id",
        "list_name",
        col("id").cast("string").alias("code"),
        "description",
        "is_deleted",
    )
    return union_by_name(
        [
            items_df,
            _offset_organization_id(source_tables["Organizations"], "id").withColumn(
                "list_name", lit("Organization")
            ),
        ]
    )


def _offset_organization_id(df: DataFrame, id_column: str) -> DataFrame:
    return df.withColumn(id_column, col(id_column) + ORGANIZATION_ID_OFFSET)
