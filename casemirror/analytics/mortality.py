"""Mortality counts by cause, location and demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    map_from_arrays,
    min_by,
    row_number,
    year,
)

from casemirror.functions.text import normalize_or_null
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import decode, join_on_keys, lookup, skew_join
from casemirror.records import UNKNOWN_CATEGORY, age_band, with_races
from casemirror.sources.tables import Tables


def rank_causes(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent immediate causes of death per year and manner, with their share of the group."""
    immediate_causes = (
        tables["death_causes"]
        .withColumn("death_cause", normalize_or_null("death_cause"))
        .dropna(subset=["certificate_id", "death_cause"])
        .groupBy("certificate_id")
        .agg(min_by("death_cause", "id").alias("death_cause"))
    )
    cases = skew_join(
        tables["cases"].dropna(subset="death_date"),
        immediate_causes,
        ["certificate_id"],
        by="id",
    )
    group_keys = ["death_year", "manner"]
    counts = (
        decode(cases, tables["code_items"], manner="manner_id")
        .groupBy(year("death_date").alias("death_year"), "manner", "death_cause")
        .agg(count("*").alias("deaths"))
    )
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("deaths"), "death_cause")
    )
    top_causes = counts.withColumn("cause_rank", rank).filter(
        col("cause_rank") <= top_n
    )
    return join_on_keys(
        top_causes,
        counts.groupBy(*group_keys).agg(F.sum("deaths").alias("total")),
        group_keys,
    ).select(
        *group_keys,
        "cause_rank",
        "death_cause",
        "deaths",
        (col("deaths") / col("total")).alias("death_share")
    )


def flows_between_counties(tables: Tables) -> DataFrame:
    """Count deaths and overdoses for each combination of residence, incident and death county."""
    counties = tables["addresses"].select(
        "id", normalize_or_null("county").alias("county")
    )
    hot_keys = HotKeys(
        tables["cases"],
        "certificate_id",
        "home_address_id",
        "incident_address_id",
        "death_address_id",
    )
    cases = lookup(
        hot_keys.table,
        tables["death_certificates"],
        "certificate_id",
        "drug_related",
        hot=hot_keys,
    )
    cases = lookup(
        cases, counties, "home_address_id", hot=hot_keys, home_county="county"
    )
    cases = lookup(
        cases, counties, "incident_address_id", hot=hot_keys, incident_county="county"
    )
    cases = lookup(
        cases, counties, "death_address_id", hot=hot_keys, death_county="county"
    )
    return cases.groupBy("home_county", "incident_county", "death_county").agg(
        count("*").alias("deaths"), count_if("drug_related").alias("overdose_deaths")
    )


def demographic_table(tables: Tables) -> DataFrame:
    """Count yearly deaths and overdoses by gender, ethnicity, housing, age band and race.

    Cases are pre-aggregated by code combination, so only the aggregated rows are decoded and unpivoted.
    """
    codes = tables["code_items"]
    dated_cases = tables["cases"].dropna(subset="death_date")
    hot_keys = HotKeys(dated_cases, "certificate_id", "race_codes")
    counts = (
        lookup(
            dated_cases,
            tables["death_certificates"],
            "certificate_id",
            "drug_related",
            hot=hot_keys,
        )
        .withColumns({"death_year": year("death_date"), "age": age_band()})
        .groupBy(
            "death_year",
            "age",
            "gender_id",
            "ethnicity_id",
            "homeless_id",
            "race_codes",
        )
        .agg(
            count("*").alias("deaths"),
            count_if("drug_related").alias("overdose_deaths"),
        )
    )
    counts = with_races(counts, hot_keys, codes)
    decoded = decode(
        counts,
        codes,
        gender="gender_id",
        ethnicity="ethnicity_id",
        housing="homeless_id",
    )
    categories = {
        name: array(name) for name in ("gender", "ethnicity", "housing", "age")
    } | {"race": col("races")}
    dimensions = map_from_arrays(lit(list(categories)), array(*categories.values()))
    return (
        decoded.select("*", explode(dimensions).alias("dimension", "categories"))
        .withColumn("category", explode_outer("categories"))
        .fillna(UNKNOWN_CATEGORY, "category")
        .groupBy("death_year", "dimension", "category")
        .agg(
            F.sum("deaths").alias("deaths"),
            F.sum("overdose_deaths").alias("overdose_deaths"),
        )
    )
