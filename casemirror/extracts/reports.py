"""The five case extracts.

Each extract includes the cases whose case number starts with one of `prefixes`. Null or unmatched foreign
keys produce null columns and never drop a case. Rows are sorted by case number and then by ids omitted from
the output, which lets the sort distribute a heavily skewed case number across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    explode_outer,
)

from casemirror.functions.lab import numeric_or_null, qualitative_result
from casemirror.functions.text import starts_with_any
from casemirror.operators.bundles import PackedColumns
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import decode, lookup, filter_referenced_rows, skew_join
from casemirror.operators.slots import join_slots, pivot_slots
from casemirror.operators.stacking import union_by_name
from casemirror.records import filter_active_results, with_races
from casemirror.scratch import materialize, scratch_folder
from casemirror.session import fits_broadcast
from casemirror.sources.tables import Tables

CAUSE_SLOTS = ("cause_a", "cause_b", "cause_c", "cause_d")

TOXICOLOGY_ORDER = ("case_num", "analyte", "id")

# Text columns of a lab result that are not used as join or sort keys.
RESULT_TEXTS = (
    "test_name",
    "specimen",
    "units",
    "qualitative_result",
    "range_text",
    "result_text",
)

CERTIFICATE_DETAILS = (
    "cause_other",
    "pending_reason",
    "injury_description",
    "heroin_related",
    "manner",
    "sub_manner",
    "probable_od",
    "pathologist",
    "assistant",
    "signed_by",
    "signed_by_category",
)


def case_report(tables: Tables, prefixes: Sequence[str]) -> DataFrame:
    """Return one row per case with the decedent's name, scene narrative, demographics and home address.

    The narrative is by far the widest column, so it is joined after all lookups.
    """
    filtered = _filter_cases_by_prefix(tables, prefixes)
    names = tables["person_names"]
    codes = tables["code_items"]
    cases = filtered.drop("scene_description")
    hot_keys = HotKeys(cases, "home_address_id", "name_id", "race_codes")
    addresses = _addresses(tables)
    df = lookup(
        cases,
        names,
        "name_id",
        hot=hot_keys,
        name_last="last_name",
        name_first="first_name",
    )
    df = lookup(df, addresses.rows, "home_address_id", *addresses.columns, hot=hot_keys)
    df = decode(
        with_races(df, hot_keys, codes),
        codes,
        gender="gender_id",
        ethnicity="ethnicity_id",
    )
    df = df.join(
        filtered.select("id", "case_num", "scene_description"), ["id", "case_num"]
    )
    return addresses.unpack(df.orderBy("case_num", "id")).select(
        "case_num",
        "name_last",
        "name_first",
        col("scene_description").alias("case_narrative"),
        "death_date",
        "birth_date",
        "age_years",
        "gender",
        array_join("races", ", ").alias("race"),
        "ethnicity",
        "address",
        "city",
        "county",
        "state_code",
        "zip_code",
    )


def incident_report(tables: Tables, prefixes: Sequence[str]) -> DataFrame:
    """Return one row per case with the housing status and the incident's place type and address."""
    addresses = _addresses(tables)
    df = lookup(
        _filter_cases_by_prefix(tables, prefixes),
        addresses.rows,
        "incident_address_id",
        *addresses.columns
    )
    df = decode(df, tables["code_items"], housing_status="homeless_id")
    return addresses.unpack(df.orderBy("case_num", "id")).select(
        "case_num",
        "housing_status",
        col("incident_place").alias("event_place_type"),
        col("address").alias("event_addr"),
        col("city").alias("event_city"),
        col("zip_code").alias("event_zip"),
        col("county").alias("event_county"),
    )


def death_location_report(tables: Tables, prefixes: Sequence[str]) -> DataFrame:
    """Return one row per case with the place of death, hospital and address."""
    addresses = _addresses(tables)
    df = lookup(
        _filter_cases_by_prefix(tables, prefixes),
        addresses.rows,
        "death_address_id",
        *addresses.columns
    )
    df = decode(df, tables["code_items"], hospital="death_org_id")
    return addresses.unpack(df.orderBy("case_num", "id")).select(
        "case_num",
        "death_place",
        "hospital",
        "address",
        "city",
        "zip_code",
        "county",
        "state_code",
    )


def pivot_causes(death_causes: DataFrame) -> DataFrame:
    """Pivot each certificate's cause lines into slots A to D, adding rows when there are more than four."""
    return pivot_slots(death_causes, "certificate_id", "id", "death_cause", CAUSE_SLOTS)


def certificate_detail_report(tables: Tables, prefixes: Sequence[str]) -> DataFrame:
    """Return the certificate report without cause slots, including `certificate_id` as the join key for causes."""
    df = _decode_certificate(
        _with_certificate(_certificate_hot_keys(tables, prefixes), tables), tables
    )
    return df.orderBy("case_num", "id").select(
        "case_num", "certificate_id", *CERTIFICATE_DETAILS
    )


def certificate_report(tables: Tables, prefixes: Sequence[str]) -> DataFrame:
    """Return each case's pivoted causes, manner of death, hold reason, pathologists and signer.

    Each case has one row per combination of pivoted cause row and signer role, and always at least one row.
    """
    hot_keys = _certificate_hot_keys(tables, prefixes)
    causes = tables["death_causes"]
    df = join_slots(
        _with_certificate(hot_keys, tables),
        causes,
        "certificate_id",
        "id",
        "death_cause",
        CAUSE_SLOTS,
        hot_keys,
    )
    packed = PackedColumns(
        _decode_certificate(df, tables),
        *CAUSE_SLOTS,
        *CERTIFICATE_DETAILS,
        origin=causes
    )
    df = packed.unpack(packed.rows.orderBy("case_num", "id", "slot_row"))
    return df.select("case_num", *CAUSE_SLOTS, *CERTIFICATE_DETAILS)


def toxicology_report(tables: Tables, prefixes: Sequence[str]) -> DataFrame:
    """Return one row per active lab result, with its text parsed into quantitative and qualitative values."""
    results = PackedColumns(tables["tox_results"], *RESULT_TEXTS)
    df = enrich_active_results(results.rows, tables, prefixes)
    return results.unpack(df.orderBy(*TOXICOLOGY_ORDER)).select(*toxicology_columns())


def enrich_active_results(
    results: DataFrame,
    tables: Tables,
    prefixes: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the matching cases' active results, joined with the columns that `toxicology_columns` requires."""
    case_numbers = _filter_cases_by_prefix(tables, prefixes).select(
        col("id").alias("case_id"), "case_num"
    )
    df = skew_join(
        filter_active_results(results), case_numbers, ["case_id"], by="id", hot=hot_keys
    )
    return decode(df, tables["code_items"], range_description="range_id")


def toxicology_columns() -> tuple[Column | str, ...]:
    """Return the output columns of the toxicology report."""
    return (
        "case_num",
        "entered_date",
        "test_name",
        "analyte",
        col("result_text").alias("screen_result"),
        numeric_or_null(col("result_text")).alias("quant_result"),
        "specimen",
        qualitative_result(col("qualitative_result"), col("result_text")).alias(
            "qualitative_result"
        ),
        coalesce("range_description", "range_text").alias("quant_range"),
        "units",
    )


def _filter_cases_by_prefix(tables: Tables, prefixes: Sequence[str]) -> DataFrame:
    return tables["cases"].filter(starts_with_any(col("case_num"), prefixes))


def _addresses(tables: Tables) -> PackedColumns:
    cols = ("city", "county", "state_code", "zip_code")
    return PackedColumns(
        tables["addresses"].select("id", col("addr").alias("address"), *cols),
        "address",
        *cols
    )


def _staff_names(
    names: DataFrame, cases: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Return the staff name lookup table.

    If it is too large to broadcast, filter it to the referenced staff and materialize it so Spark knows its size.
    """
    staff = names.select("id", "complete_name", "categories")
    if fits_broadcast(staff):
        return staff
    examiners = cases.select(
        explode(array("pathologist_id", "assistant_id")).alias("id")
    )
    staff_ids = (
        union_by_name([examiners, certificates.select(col("signed_by_id").alias("id"))])
        .dropna()
        .distinct()
    )
    with scratch_folder(names.sparkSession) as scratch_dir:
        return materialize(
            filter_referenced_rows(
                staff, materialize(staff_ids, scratch_dir), "id"
            ).hint("rebalance")
        )


def _certificate_hot_keys(tables: Tables, prefixes: Sequence[str]) -> HotKeys:
    return HotKeys(
        _filter_cases_by_prefix(tables, prefixes),
        "certificate_id",
        "pathologist_id",
        "assistant_id",
    )


def _with_certificate(hot_keys: HotKeys, tables: Tables) -> DataFrame:
    """Join the cases in `hot_keys` to their pathologists and certificate. An unmatched `certificate_id` becomes null.

    If the staff table can be broadcast, the signer is joined last to keep the shuffled rows narrow. Otherwise it is
    joined to the certificates before they are joined to the cases, so each key is profiled in its source table.
    """
    cases = hot_keys.table
    certificates = tables["death_certificates"]
    staff = _staff_names(tables["person_names"], cases, certificates)
    can_broadcast_staff = fits_broadcast(staff)

    def join_signer(df: DataFrame) -> DataFrame:
        return lookup(
            df, staff, "signed_by_id", "categories", signed_by="complete_name"
        )

    renames = {
        "other_cause": "cause_other",
        "how_injury": "injury_description",
        "drug_related": "probable_od",
    }
    details = certificates.select(
        "id", "signed_by_id", "cause_of_hold_id", "heroin_related_id", *renames
    )
    details = details if can_broadcast_staff else join_signer(details)
    df = lookup(
        cases,
        details,
        "certificate_id",
        *details.drop("id").columns,
        hot=hot_keys,
        found_id="id"
    )
    df = lookup(df, staff, "pathologist_id", hot=hot_keys, pathologist="complete_name")
    df = lookup(df, staff, "assistant_id", hot=hot_keys, assistant="complete_name")
    df = df.drop("certificate_id").withColumnsRenamed(
        {"found_id": "certificate_id", **renames}
    )
    return join_signer(df) if can_broadcast_staff else df


def _decode_certificate(df: DataFrame, tables: Tables) -> DataFrame:
    """Decode pick-list ids and explode the signer's roles. Runs last because it increases row width and count."""
    df = decode(
        df,
        tables["code_items"],
        pending_reason="cause_of_hold_id",
        heroin_related="heroin_related_id",
        manner="manner_id",
        sub_manner="sub_manner_id",
    )
    return df.withColumn("signed_by_category", explode_outer("categories"))
