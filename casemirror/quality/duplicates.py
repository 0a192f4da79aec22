"""Detect duplicate case records for the same death."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    posexplode,
    struct,
    trim,
    upper,
)

from casemirror.functions.text import normalized
from casemirror.operators.components import connected_components
from casemirror.operators.joins import keep_matching, skew_join
from casemirror.operators.near_matches import find_near_matches
from casemirror.records import case_number
from casemirror.scratch import materialize, scratch_folder


def find_duplicate_case_numbers(cases: DataFrame) -> DataFrame:
    """Return the case numbers shared by multiple cases after trimming and upper-casing."""
    return (
        cases.withColumn("case_num", upper(trim(case_number())))
        .filter(col("case_num") != "")
        .groupBy("case_num")
        .agg(
            count("*").alias("case_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count_distinct("certificate_id").alias("certificates"),
            F.min("entered_date").alias("first_entered"),
            F.max("entered_date").alias("last_entered"),
        )
        .filter(col("case_count") > 1)
    )


def find_similar_decedents(cases: DataFrame, person_names: DataFrame) -> DataFrame:
    """Return pairs of cases with the same birth and death dates and names within an edit distance of two.

    The dates are the blocking key: only cases that share both with another case are joined to names and compared.
    """
    date_columns = ["birth_date", "death_date"]
    dated_cases = cases.select("id", "name_id", *date_columns).dropna()
    shared_dates = (
        dated_cases.groupBy(*date_columns)
        .count()
        .filter(col("count") > 1)
        .select(*date_columns)
    )
    full_name = concat(normalized("first_name"), lit(" "), normalized("last_name"))
    decedents = (
        keep_matching(dated_cases, shared_dates)
        .join(person_names.withColumnRenamed("id", "name_id"), "name_id")
        .dropna(subset=["first_name", "last_name"])
        .select("id", struct(*date_columns).alias("block"), full_name.alias("text"))
    )
    with scratch_folder(cases.sparkSession) as scratch:
        return materialize(
            find_near_matches(materialize(decedents, scratch)).toDF(
                "case_id", "other_case_id", "edits"
            )
        )


def group_linked_cases(cases: DataFrame) -> DataFrame:
    """Group cases into connected components linked by shared certificates, name records or case numbers.

    Cases that share a value are each linked to the one with the lowest id rather than pairwise, so the edge
    count is linear in the number of cases. Only linked cases are included in the graph.
    """
    link_keys = [
        col("certificate_id").cast("string"),
        col("name_id").cast("string"),
        col("case_num"),
    ]
    values = cases.select(
        "id", posexplode(array(*link_keys)).alias("kind", "value")
    ).filter(col("value") != "")
    id_bounds = values.groupBy("kind", "value").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    edges = skew_join(
        values,
        id_bounds.filter(col("first") != col("last")),
        ["kind", "value"],
        by="id",
    )

    members = connected_components(
        edges.select(col("first").alias("a"), col("id").alias("b"))
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        cases.select("id")
        .join(skew_join(members, groups, ["component"], by="id"), "id", "left")
        .select(
            col("id").alias("case_id"),
            coalesce("group_id", "id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
