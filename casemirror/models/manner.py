"""Suggest the manner of death from the cause-of-death lines and injury text."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    lit,
    nullif,
    pmod,
)

from casemirror.functions.text import distinct_words
from casemirror.models.classifier import (
    Predictions,
    age_token,
    fit_and_save,
    split_by_entry,
)
from casemirror.operators.joins import decode, skew_join
from casemirror.operators.stacking import union_by_name
from casemirror.scratch import materialize, scratch_folder
from casemirror.sources.store import TableStore
from casemirror.sources.tables import Tables

# Placeholder for a manner of death that has not been decided yet.
UNDECIDED = "Pending"

# Words are hashed into this many buckets, which bounds the token count of a certificate with very many lines.
NUM_WORD_FEATURES = 2**18


def suggest_manners(tables: Tables, since: date, store: TableStore) -> Predictions:
    """Train on decided cases entered before `since` and predict a manner for every case entered on or after it.

    The report is a confusion matrix of recorded versus suggested manners.
    """
    historical_cases, recent_cases = split_by_entry(
        _prepare_case_features(tables), since
    )
    with scratch_folder(store.spark) as scratch:
        train_df = materialize(
            historical_cases.select("tokens", col("manner").alias("decided")).dropna(),
            scratch,
        )
        indexer = StringIndexer(inputCol="decided", outputCol="label")
        model_path = (
            None
            if train_df.isEmpty()
            else fit_and_save(train_df, store, "multinomial", indexer)
        )

    suggestions_table = store.table("manner_suggestions")
    agreement_table = store.table("manner_agreement")
    suggestions_table.replace(
        _predict_manners(recent_cases, model_path).select(
            "case_id", "manner", "suggested_manner", "confidence"
        )
    )
    agreement_table.replace(
        suggestions_table.read()
        .groupBy("manner", "suggested_manner")
        .agg(count("*").alias("cases"))
    )
    return Predictions(suggestions_table.read(), agreement_table.read(), model_path)


def _prepare_case_features(tables: Tables) -> DataFrame:
    """Return each case with its `manner` (null if pending) and `tokens` built from its age and certificate text."""
    certificate_text = concat_ws(" ", "how_injury", "other_cause")
    texts = union_by_name(
        [
            tables["death_causes"].select(
                "certificate_id", col("death_cause").alias("text")
            ),
            tables["death_certificates"].select(
                col("id").alias("certificate_id"), certificate_text.alias("text")
            ),
        ]
    )
    hashed_words = (
        texts.select(
            "certificate_id", explode_outer(distinct_words(col("text"))).alias("word")
        )
        .dropna()
        .groupBy("certificate_id")
        .agg(
            collect_set(pmod(F.hash("word"), lit(NUM_WORD_FEATURES)))
            .cast("array<string>")
            .alias("words")
        )
    )
    cases = skew_join(
        tables["cases"], hashed_words, ["certificate_id"], "left", by="id"
    )
    return decode(cases, tables["code_items"], manner="manner_id").select(
        col("id").alias("case_id"),
        "entered_date",
        nullif("manner", lit(UNDECIDED)).alias("manner"),
        array_append(coalesce("words", array()), age_token()).alias("tokens"),
    )


def _predict_manners(cases: DataFrame, model_path: str | None) -> DataFrame:
    if model_path is None:
        return cases.withColumns(
            {
                "suggested_manner": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    indexer, *classifier_stages = PipelineModel.load(model_path).stages
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="suggested_manner",
        labels=list(indexer.labelsArray[0]),
    )
    predictions = PipelineModel([*classifier_stages, label_converter]).transform(cases)
    return predictions.withColumn(
        "confidence", array_max(vector_to_array("probability"))
    )
