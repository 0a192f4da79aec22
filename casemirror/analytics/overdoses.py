"""Analytics for probable overdose deaths by location, time and cause.

Window functions run over monthly or weekly aggregates, so partition size is bounded by the date range
regardless of a county's case volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    sort_array,
    struct,
    trim,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from casemirror.functions.columns import sum_where
from casemirror.functions.text import normalize_or_null
from casemirror.functions.times import month_index
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import decode, lookup, skew_join
from casemirror.records import get_detected_analytes, filter_overdose_cases
from casemirror.sources.tables import Tables

UNKNOWN_COUNTY = "unknown"

# Matches decimal degrees as stored in the addresses table.
COORDINATE_PATTERN = r"\A-?[0-9]{1,3}([.][0-9]{1,15})?\z"
CELLS_PER_DEGREE = 100


def build_overdose_cases(tables: Tables) -> DataFrame:
    """Build one row per probable overdose death, with its ordered causes and detected drugs."""
    hot_keys = _case_hot_keys(tables)
    certificates = tables["death_certificates"]
    cases = filter_overdose_cases(hot_keys.table, certificates, hot_keys)
    sorted_causes = sort_array(collect_list(struct("id", "death_cause")))["death_cause"]
    causes = (
        filter_overdose_cases(
            tables["death_causes"].dropna(subset="death_cause"), certificates
        )
        .groupBy("certificate_id")
        .agg(array_join(sorted_causes, " | ").alias("causes"))
    )
    detections = get_detected_analytes(tables["tox_results"], cases)
    drugs = detections.groupBy(col("case_id").alias("id")).agg(
        sort_array(collect_list("analyte")).alias("found")
    )

    enriched = lookup(
        cases,
        tables["addresses"],
        "incident_address_id",
        hot=hot_keys,
        incident_zip="zip_code",
    )
    enriched = skew_join(
        enriched.join(drugs, "id", "left"),
        causes,
        ["certificate_id"],
        "left",
        by="id",
        hot=hot_keys,
    )
    enriched = decode(
        enriched,
        tables["code_items"],
        gender="gender_id",
        housing_status="homeless_id",
        manner="manner_id",
    )
    return enriched.select(
        col("id").alias("case_id"),
        "case_num",
        "death_date",
        "age_years",
        "gender",
        "housing_status",
        "manner",
        "incident_zip",
        "causes",
        array_join("found", " | ").alias("analytes"),
        zeroifnull(array_size("found")).alias("analyte_count"),
    )


def monthly_deaths(tables: Tables) -> DataFrame:
    """Count deaths, overdoses and undecided cases per incident county and month, with rolling 12-month overdoses."""
    hot_keys = _case_hot_keys(tables)
    cases = lookup(
        hot_keys.table,
        tables["death_certificates"],
        "certificate_id",
        "drug_related",
        hot=hot_keys,
    )
    rolling_window = (
        Window.partitionBy("county")
        .orderBy(month_index("death_month"))
        .rangeBetween(-11, 0)
    )
    return (
        _with_date_and_county(cases, tables, hot_keys)
        .groupBy("county", trunc("death_date", "month").alias("death_month"))
        .agg(
            count("*").alias("deaths"),
            count_if("drug_related").alias("overdose_deaths"),
            count_if(col("drug_related").isNull()).alias("undecided"),
        )
        .withColumn(
            "overdose_share",
            try_divide("overdose_deaths", col("deaths") - col("undecided")),
        )
        .withColumn("overdose_12_months", F.sum("overdose_deaths").over(rolling_window))
    )


def weekly_alerts(
    tables: Tables, baseline_weeks: int = 8, min_deaths: int = 3, factor: int = 2
) -> DataFrame:
    """Count overdose deaths per county and week, and flag spikes relative to the mean of the preceding weeks."""
    hot_keys = _case_hot_keys(tables)
    cases = filter_overdose_cases(
        hot_keys.table, tables["death_certificates"], hot_keys
    )
    lookback = (
        Window.partitionBy("county")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    deaths = col("deaths")
    baseline_total = zeroifnull(F.sum("deaths").over(lookback))
    return (
        _with_date_and_county(cases, tables, hot_keys)
        .groupBy("county", trunc("death_date", "week").alias("week_start"))
        .agg(count("*").alias("deaths"))
        .withColumns(
            {
                "baseline": baseline_total / baseline_weeks,
                "alert": (deaths >= min_deaths)
                & (deaths * baseline_weeks > baseline_total * factor),
            }
        )
    )


def hotspots(tables: Tables) -> DataFrame:
    """Count overdose deaths by the grid cell of the incident address, with totals for each cell's 3x3 neighbourhood."""
    cells = tables["addresses"].select(
        col("id").alias("incident_address_id"),
        _grid_cell("latitude", 90).alias("lat_cell"),
        _grid_cell("longitude", 180).alias("lon_cell"),
    )
    counts = (
        filter_overdose_cases(tables["cases"], tables["death_certificates"])
        .groupBy("incident_address_id")
        .count()
        .join(cells.dropna(), "incident_address_id")
        .groupBy("lat_cell", "lon_cell")
        .agg(F.sum("count").alias("count"))
    )
    offsets = explode(lit([-1, 0, 1]))
    north, east = col("north"), col("east")
    return (
        counts.withColumn("north", offsets)
        .withColumn("east", offsets)
        .groupBy(
            (col("lat_cell") + north).alias("lat_cell"),
            (col("lon_cell") + east).alias("lon_cell"),
        )
        .agg(
            sum_where((north == 0) & (east == 0), "count").alias("deaths"),
            F.sum("count").alias("nearby_deaths"),
        )
        .filter(col("deaths") > 0)
    )


def _case_hot_keys(tables: Tables) -> HotKeys:
    return HotKeys(tables["cases"], "certificate_id", "incident_address_id")


def _with_date_and_county(
    cases: DataFrame, tables: Tables, hot_keys: HotKeys
) -> DataFrame:
    dated_cases = cases.dropna(subset="death_date")
    enriched = lookup(
        dated_cases, tables["addresses"], "incident_address_id", "county", hot=hot_keys
    )
    return enriched.withColumn(
        "county", coalesce(normalize_or_null("county"), lit(UNKNOWN_COUNTY))
    )


def _grid_cell(coordinate_col: str, max_degrees: int) -> Column:
    """Return a coordinate's grid cell index, or null if the coordinate is invalid.

    Decimal arithmetic avoids floating-point errors at cell boundaries.
    """
    text = trim(coordinate_col)
    degrees = when(text.rlike(COORDINATE_PATTERN), text.try_cast("decimal(18,15)"))
    return when(
        degrees.between(-max_degrees, max_degrees),
        floor(degrees * CELLS_PER_DEGREE).cast("int"),
    )
