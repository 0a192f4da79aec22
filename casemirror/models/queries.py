"""Query entry points that run the models on a folder of source tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemirror.defaults import REFERENCE_TIME
from casemirror.models.manner import suggest_manners
from casemirror.models.overdose import score_overdoses
from casemirror.operators.stacking import union_by_name
from casemirror.scratch import new_work_folder
from casemirror.session import run_concurrently
from casemirror.sources.published import PublishedFolder
from casemirror.sources.store import TableStore
from casemirror.sources.tables import FolderTables

# The classifiers train on previous years and predict on the current year.
YEAR_START = date(REFERENCE_TIME.year, 1, 1)

# Theme analysis compares a full year with the period before it, so seasonality is not mistaken for a trend.
RECENT_PERIOD = timedelta(days=365)

# Maps each narrative table to its text columns and date column.
NARRATIVE_TABLES = {"scene_reports": (["narrative"], "report_date")}


def predict_probable_overdose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the overdose probability of each of this year's cases from its scene data."""
    tables = FolderTables(spark, data_dir)
    store = TableStore(spark, new_work_folder(spark, "overdose-model"))
    return score_overdoses(
        tables["cases"], tables["death_certificates"], YEAR_START, store
    ).rows


def suggest_manner_of_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a manner of death for each of this year's cases from its causes and injury text."""
    store = TableStore(spark, new_work_folder(spark, "manner-model"))
    return suggest_manners(FolderTables(spark, data_dir), YEAR_START, store).rows
