"""Shared code for the two case classifiers: logistic regression on hashed tokens, saved before inference."""

from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, floor, lit

from casemirror.sources.store import TableStore

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_FEATURES = 2**14
REGULARIZATION = 0.05
MAX_ITERATIONS = 20


class Predictions(NamedTuple):
    """Result of a prediction run: the stored predictions, the quality report and the model path, if any."""

    rows: DataFrame
    report: DataFrame
    model_path: str | None


def age_token() -> Column:
    """Return a token for the 10-year bucket of `age_years`. Null ages get a separate token."""
    return concat_ws(":", lit("age"), floor(col("age_years") / 10))


def split_by_entry(cases: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split cases into those entered before `cutoff_date` and those entered on or after it."""
    return cases.filter(col("entered_date") < cutoff_date), cases.filter(
        col("entered_date") >= cutoff_date
    )


def fit_and_save(
    train_df: DataFrame,
    store: TableStore,
    family: str,
    *preprocessing_stages: Estimator,
) -> str:
    """Fit a classifier that predicts `label` from `tokens`, save it to a new store folder and return the path."""
    stages = [
        *preprocessing_stages,
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family=family, regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
        ),
    ]
    path = f"{store.path}/model-{uuid4().hex}"
    Pipeline(stages=stages).fit(train_df).save(path)
    return path
