"""Laboratory result analytics. Analyte names are trimmed and lowercased before comparison."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    lead,
    lit,
    percentile_approx,
    row_number,
    size,
    sort_array,
    trunc,
    when,
    zeroifnull,
)

from casemirror.functions.lab import numeric_or_null
from casemirror.functions.text import contains_all, normalized
from casemirror.functions.times import month_index
from casemirror.operators.joins import keep_matching
from casemirror.records import (
    detected_analyte,
    get_detected_analytes,
    filter_active_results,
)
from casemirror.scratch import materialize, scratch_folder

# Equivalent concentration units.
NANOGRAMS_PER_ML = ("ng/mL", "µg/L")

# Maps each tracked drug to the units in which its levels are comparable.
BLOOD_LEVEL_UNITS = {
    "fentanyl": NANOGRAMS_PER_ML,
    "methamphetamine": NANOGRAMS_PER_ML,
    "cocaine": NANOGRAMS_PER_ML,
    "morphine": NANOGRAMS_PER_ML,
    "oxycodone": NANOGRAMS_PER_ML,
    "ethanol": ("g/100mL",),
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result per case, analyte and specimen, with the previous result text and report count.

    Spark applies the top-2 window limit before the shuffle, which limits skew from frequently repeated tests.
    Wrapping the specimen in an array makes the join key null-safe and lets both sides reuse their partitioning.
    """
    group_keys = ["case_id", "analyte", "specimen_key"]
    reports = (
        filter_active_results(results)
        .dropna(subset=["case_id", "analyte"])
        .withColumns(
            {"analyte": normalized("analyte"), "specimen_key": array("specimen")}
        )
    )
    recency_window = Window.partitionBy(*group_keys).orderBy(
        desc_nulls_last("entered_date"), desc("id")
    )
    latest = (
        reports.withColumn("rank", row_number().over(recency_window))
        .filter(col("rank") <= 2)
        .withColumn("previous_text", lead("result_text").over(recency_window))
        .filter(col("rank") == 1)
        .withColumnRenamed("id", "result_id")
    )
    counts = reports.groupBy(*group_keys).agg(count("*").alias("reports"))
    output_cols = (
        "result_id",
        "entered_date",
        "result_text",
        "units",
        "previous_text",
        "reports",
    )
    return latest.join(counts.hint("merge"), group_keys).select(
        "case_id", "analyte", "specimen", *output_cols
    )


def aggregate_blood_levels(results: DataFrame) -> DataFrame:
    """Return the blood result count and maximum level of each tracked drug for every case with blood results."""
    max_levels = [
        F.max(
            when((col("analyte") == drug) & col("units").isin(*units), col("level"))
        ).alias(drug)
        for drug, units in BLOOD_LEVEL_UNITS.items()
    ]
    return (
        filter_active_results(results)
        .filter(col("case_id").isNotNull() & contains_all(col("specimen"), ["blood"]))
        .withColumns(
            {
                "analyte": normalized("analyte"),
                "level": numeric_or_null(col("result_text")),
            }
        )
        .groupBy("case_id")
        .agg(count("*").alias("blood_results"), *max_levels)
    )


def concentration_quantiles(results: DataFrame) -> DataFrame:
    """Compute approximate concentration quantiles per analyte, specimen and unit."""
    return (
        filter_active_results(results)
        .withColumns(
            {
                "analyte": normalized("analyte"),
                "level": numeric_or_null(col("result_text")),
            }
        )
        .dropna(subset=["analyte", "level"])
        .groupBy("analyte", "specimen", "units")
        .agg(
            count("*").alias("results"),
            percentile_approx(
                "level", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def quarterly_trends(cases: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each analyte's quarterly positivity rate among tested deaths, with the previous quarter's count."""
    # Every active result also emits a null analyte, so the null group counts all tested cases.
    case_analytes = (
        filter_active_results(results)
        .select(
            "case_id", explode(array(lit(None), detected_analyte())).alias("analyte")
        )
        .distinct()
    )
    quarters = cases.select(
        col("id").alias("case_id"),
        trunc("death_date", "quarter").alias("quarter_start"),
    )
    quarterly_analytes = case_analytes.join(quarters.dropna(), "case_id")
    counts = quarterly_analytes.groupBy("quarter_start", "analyte").agg(
        count("*").alias("n")
    )

    tested_count = F.max(when(col("analyte").isNull(), col("n"))).over(
        Window.partitionBy("quarter_start")
    )
    analyte_window = Window.partitionBy("analyte").orderBy(month_index("quarter_start"))
    return (
        counts.withColumn("tested_cases", tested_count)
        .dropna(subset="analyte")
        .select(
            "analyte",
            "quarter_start",
            col("n").alias("positive_cases"),
            "tested_cases",
            (col("n") / col("tested_cases")).alias("positive_share"),
            zeroifnull(F.sum("n").over(analyte_window.rangeBetween(-3, -3))).alias(
                "previous_cases"
            ),
            (row_number().over(analyte_window) == 1).alias("is_first"),
        )
    )


def frequent_combinations(
    cases: DataFrame, results: DataFrame, min_cases: int = 3, min_percent: int = 1
) -> DataFrame:
    """Use parallel FP-growth to find sets of two or more co-occurring analytes that meet both support thresholds."""
    with scratch_folder(cases.sparkSession) as scratch_dir:
        detections = materialize(get_detected_analytes(results, cases), scratch_dir)
        return materialize(
            _mine_frequent_itemsets(detections, min_cases, min_percent, scratch_dir)
        )


def _mine_frequent_itemsets(
    detections: DataFrame, min_cases: int, min_percent: int, scratch_dir: str
) -> DataFrame:
    total_cases = detections.select("case_id").distinct().count()
    min_count = max(min_cases, -(-total_cases * min_percent // 100))

    # Infrequent analytes cannot be in a frequent itemset. Pruning them bounds the size of each basket.
    frequent = (
        detections.groupBy("analyte")
        .count()
        .filter(col("count") >= min_count)
        .select("analyte")
    )
    baskets = (
        keep_matching(detections, frequent)
        .groupBy("case_id")
        .agg(collect_list("analyte").alias("items"))
    )
    baskets = materialize(
        baskets.filter(size("items") > 1).select("items"), scratch_dir
    )

    min_support = min(1.0, (min_count - 0.5) / max(1, baskets.count()))
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), " | ").alias("analytes"),
        size("items").alias("set_size"),
        col("freq").alias("case_count"),
        (col("freq") / max(1, total_cases)).alias("support"),
    )
