"""Score recent deaths for probable overdose using only scene data, before laboratory results arrive."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, concat_ws, count_if, lit

from casemirror.functions.text import distinct_words, normalized
from casemirror.models.classifier import (
    Predictions,
    age_token,
    fit_and_save,
    split_by_entry,
)
from casemirror.operators.joins import lookup
from casemirror.scratch import materialize, scratch_folder
from casemirror.sources.store import TableStore
from casemirror.sources.tables import literal_rows

logger = logging.getLogger(__name__)


def score_overdoses(
    cases: DataFrame, certificates: DataFrame, since: date, store: TableStore
) -> Predictions:
    """Train on labelled cases entered before `since` and score every case entered on or after it.

    If the training set does not contain both classes, no model is fitted and every case gets the same score.
    """
    scene_features = cases.withColumns(
        {"case_id": col("id"), "tokens": _scene_tokens()}
    )
    historical_cases, recent_cases = split_by_entry(
        lookup(scene_features, certificates, "certificate_id", "drug_related"), since
    )

    with scratch_folder(store.spark) as scratch:
        train_df = materialize(
            historical_cases.select("tokens", "drug_related").dropna(), scratch
        )
        num_positive, num_negative = _count_labels(train_df)
        model_path = (
            fit_and_save(_select_labelled_cases(train_df), store, "binomial")
            if num_positive and num_negative
            else None
        )

    if model_path:
        scored_cases = (
            PipelineModel.load(model_path)
            .transform(recent_cases)
            .withColumn("score", vector_to_array("probability")[1])
        )
    else:
        scored_cases = recent_cases.withColumn(
            "score", lit((num_positive + 1) / (num_positive + num_negative + 2))
        )
    scores_table = store.table("overdose_scores")
    quality_table = store.table("overdose_score_quality")
    scores_table.replace(scored_cases.select("case_id", "drug_related", "score"))
    quality_table.replace(evaluate_ranking(scores_table.read()))
    return Predictions(scores_table.read(), quality_table.read(), model_path)


def evaluate_ranking(scores: DataFrame) -> DataFrame:
    """Return one row with the labelled case count per class and the ROC AUC (null unless both classes occur)."""
    num_positive, num_negative = _count_labels(scores)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = (
        evaluator.evaluate(_select_labelled_cases(scores))
        if num_positive and num_negative
        else None
    )
    logger.info(
        "Area under the ROC curve on %d overdoses and %d other cases: %s",
        num_positive,
        num_negative,
        auc,
    )
    schema = "overdose_cases bigint, other_cases bigint, area_under_roc double"
    return literal_rows(
        scores.sparkSession, [(num_positive, num_negative, auc)], schema
    )


def _scene_tokens() -> Column:
    words = distinct_words(
        concat_ws(" ", "synopsis", "narrative_det", "scene_description")
    )
    return concat(
        words,
        array(age_token(), concat_ws(":", lit("place"), normalized("incident_place"))),
    )


def _select_labelled_cases(cases: DataFrame) -> DataFrame:
    return cases.withColumn("label", col("drug_related").cast("double")).dropna(
        subset="label"
    )


def _count_labels(cases: DataFrame) -> tuple[int, int]:
    return tuple(
        cases.agg(count_if("drug_related"), count_if(~col("drug_related"))).first()
    )
