"""Referential integrity and date consistency checks for errors that the extracts would propagate or hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    day,
    explode,
    get,
    inline,
    lit,
    month,
    struct,
    when,
    year,
)

from casemirror.functions.columns import sum_where
from casemirror.operators.joins import lookup
from casemirror.operators.stacking import union_by_name
from casemirror.sources.tables import Tables, literal_rows

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "cases": {
        "certificate_id": "death_certificates",
        "name_id": "person_names",
        "pathologist_id": "person_names",
        "assistant_id": "person_names",
        "home_address_id": "addresses",
        "incident_address_id": "addresses",
        "death_address_id": "addresses",
        "manner_id": "code_items",
        "sub_manner_id": "code_items",
        "gender_id": "code_items",
        "ethnicity_id": "code_items",
        "homeless_id": "code_items",
        "death_org_id": "code_items",
    },
    "death_certificates": {
        "signed_by_id": "person_names",
        "cause_of_hold_id": "code_items",
        "heroin_related_id": "code_items",
    },
    "death_causes": {"certificate_id": "death_certificates"},
    "tox_results": {"case_id": "cases", "range_id": "code_items"},
}


def count_orphans(tables: Tables) -> DataFrame:
    """Count the null and orphaned references for each foreign key.

    Each table is scanned once for all its foreign keys, and values are aggregated before the join to parent ids.
    """
    parent_names = sorted(
        {parent for keys in FOREIGN_KEYS.values() for parent in keys.values()}
    )
    table_dfs = {name: tables[name] for name in {*FOREIGN_KEYS, *parent_names}}
    fk_names = [
        f"{table}.{column}" for table, keys in FOREIGN_KEYS.items() for column in keys
    ]

    def unpivot(table: str) -> DataFrame:
        fk_structs = [
            struct(
                lit(fk_names.index(f"{table}.{column}")).alias("link"),
                lit(parent_names.index(parent)).alias("parent"),
                col(column).alias("id"),
            )
            for column, parent in FOREIGN_KEYS[table].items()
        ]
        return table_dfs[table].select(inline(array(*fk_structs)))

    values = (
        union_by_name(map(unpivot, FOREIGN_KEYS))
        .groupBy("link", "parent", "id")
        .agg(count("*").alias("rows"))
    )
    parent_ids = union_by_name(
        table_dfs[name].select(
            lit(index).alias("parent"), "id", lit(True).alias("found")
        )
        for index, name in enumerate(parent_names)
    )
    zero_counts = literal_rows(
        values.sparkSession,
        [(i, 0) for i in range(len(fk_names))],
        "link int, rows bigint",
    )
    is_orphan = col("id").isNotNull() & col("found").isNull()
    return (
        union_by_name([values.join(parent_ids, ["parent", "id"], "left"), zero_counts])
        .groupBy(get(lit(fk_names), "link").alias("reference_name"))
        .agg(
            F.sum("rows").alias("child_rows"),
            sum_where(col("id").isNull(), "rows").alias("null_rows"),
            sum_where(is_orphan, "rows").alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )


def find_date_inconsistencies(cases: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return one row per case and failed date or age check. Checks with a null input pass."""
    birth = col("birth_date")
    death = col("death_date")
    before_birthday = struct(month(death), day(death)) < struct(
        month(birth), day(birth)
    )
    age_at_death = year(death) - year(birth) - before_birthday.cast("int")
    checks = {
        "born_after_death": birth > death,
        "entered_before_death": col("entered_date") < death,
        "examined_before_death": col("exam_date") < death,
        "certified_before_death": col("date_completed").cast("date") < death,
        "age_mismatch": (birth <= death) & (col("age_years") != age_at_death),
    }
    failed_check = explode(
        array(*[when(is_violated, name) for name, is_violated in checks.items()])
    )
    return (
        lookup(
            cases.dropna(subset="death_date"),
            certificates,
            "certificate_id",
            "date_completed",
        )
        .select(
            col("id").alias("case_id"), failed_check.alias("check_name"), "case_num"
        )
        .dropna(subset="check_name")
    )
