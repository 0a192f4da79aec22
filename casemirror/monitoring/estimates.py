"""Estimate incremental refresh sizes with sketches, in one audit feed scan and without shuffling case numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    trunc,
    xxhash64,
)

from casemirror.functions.columns import sketch_shard

# 2**14 HyperLogLog registers give a relative standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch that tracks this many case numbers has an error below 0.025% of the total row count.
MAX_TRACKED_CASE_NUMBERS = 10_000

# Minimum fraction of the feed for a case number to be reported. Given the error bound above, this includes
# every case number with at least 0.1% of the rows and none with less than 0.05%.
HEAVY_HITTER_FRACTION = 0.00075


def estimate_changed_case_counts(audits: DataFrame) -> DataFrame:
    """Estimate the number of distinct changed cases per table and month, and per table overall (null month)."""
    monthly_sketches = (
        audits.dropna(subset=["dte", "case_number"])
        .groupBy(
            lower("table_name").alias("table_name"),
            trunc(col("dte").cast("date"), "month").alias("month"),
        )
        .agg(
            hll_sketch_agg(xxhash64("case_number"), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            )
        )
    )
    return (
        monthly_sketches.withColumn("change_month", explode(array("month", lit(None))))
        .groupBy("table_name", "change_month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_cases"))
    )


def find_frequent_case_numbers(audits: DataFrame) -> DataFrame:
    """Return the heavy-hitter case numbers in the audit feed with their estimated row counts."""
    max_items_tracked = lit(MAX_TRACKED_CASE_NUMBERS)
    merged_sketch = (
        audits.dropna(subset="case_number")
        .withColumn("shard", sketch_shard())
        .groupBy("shard")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("case_number"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant: on empty input a global aggregate would combine zero sketches, which fails in Spark.
        .groupBy(lit(True))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    return (
        merged_sketch.select(
            "rows",
            inline(
                call_function("approx_top_k_estimate", col("sketch"), max_items_tracked)
            ),
        )
        .filter(col("count") >= col("rows") * HEAVY_HITTER_FRACTION)
        .select(col("item").alias("case_number"), col("count").alias("approx_rows"))
    )
