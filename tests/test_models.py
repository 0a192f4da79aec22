"""Tests for the models on held-out cases and degenerate input. All narratives are synthetic."""

from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from casemirror.models import queries
from casemirror.models.manner import suggest_manners
from casemirror.models.overdose import score_overdoses
from casemirror.sources.store import TableStore
from casemirror.sources.tables import FolderTables
from tests.support import read_records, rows, create_source_tables

SINCE = date(2022, 1, 1)
EARLIER = date(2021, 12, 31)
MANNER_IDS = {False: 0, True: 1, None: 2}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def create_labelled_tables(spark, *examples):
    """Create source tables with one case and certificate per (entry date, text, label) example."""
    return create_source_tables(
        spark,
        cases=[
            {
                "id": n,
                "certificate_id": n,
                "entered_date": day,
                "synopsis": text,
                "manner_id": MANNER_IDS[label],
            }
            for n, (day, text, label) in enumerate(examples)
        ],
        death_certificates=[
            {"id": n, "drug_related": label} for n, (_, _, label) in enumerate(examples)
        ],
        death_causes=[
            {"id": n, "certificate_id": n, "death_cause": text}
            for n, (_, text, _) in enumerate(examples)
        ],
        code_items=[
            {"id": n, "description": name}
            for n, name in enumerate(["Natural", "Accident", "Pending"])
        ],
    )


def test_overdose_model_meets_auc_threshold_on_held_out_cases(spark, store, sample_dir):
    tables = FolderTables(spark, sample_dir)
    result = score_overdoses(
        tables["cases"], tables["death_certificates"], SINCE, store
    )
    scores = rows(result.rows)
    positives, negatives = (
        [score for _, label, score in scores if label is target]
        for target in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert auc >= 0.85
    assert rows(result.report) == [(len(positives), len(negatives), pytest.approx(auc))]
    assert Path(result.model_path, "metadata").exists()


def test_manner_model_meets_accuracy_threshold_on_held_out_cases(
    spark, store, sample_dir
):
    result = suggest_manners(FolderTables(spark, sample_dir), SINCE, store)
    confusion_matrix = Counter(
        (actual, predicted) for _, actual, predicted, _ in rows(result.rows)
    )
    labelled_count = sum(
        count for (actual, _), count in confusion_matrix.items() if actual
    )
    assert (
        sum(
            count
            for (actual, predicted), count in confusion_matrix.items()
            if actual == predicted
        )
        / labelled_count
        >= 0.85
    )
    assert {
        (actual, predicted): count for actual, predicted, count in rows(result.report)
    } == confusion_matrix


def test_models_do_not_leak_held_out_labels_or_truncate_long_text(spark, store):
    training = [(EARLIER, "needle", True), (EARLIER, "hospice", False)] * 5
    texts = ["filler " * 10_000 + "needle", "hospice", "hospice", None]
    probabilities = []
    for labels in ([True, False, True, None], [False, True, True, True]):
        tables = create_labelled_tables(
            spark,
            *training,
            *zip([SINCE] * 4, texts, labels, strict=True),
            (None, "needle", False),
        )
        scores = sorted(
            rows(
                score_overdoses(
                    tables["cases"], tables["death_certificates"], SINCE, store
                ).rows
            )
        )
        suggestions = sorted(rows(suggest_manners(tables, SINCE, store).rows))
        assert (
            [row[0] for row in scores]
            == [row[0] for row in suggestions]
            == [10, 11, 12, 13]
        )
        assert scores[0][2] > scores[3][2] > scores[1][2] == scores[2][2]
        assert [row[2] for row in suggestions[:3]] == ["Accident", "Natural", "Natural"]
        probabilities.append([row[-1] for row in scores + suggestions])
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_single_class_training_set_yields_constant_predictions(spark, store):
    held_out = (SINCE, "needle", None), (SINCE, "", False)
    tables = create_labelled_tables(
        spark, (EARLIER, "needle", True), (EARLIER, "hospice", None), *held_out
    )
    scores_df = score_overdoses(
        tables["cases"], tables["death_certificates"], SINCE, store
    ).rows
    assert (
        scores_df.count() == 2
        and scores_df.select("score").dropna().distinct().count() == 1
    )
    suggestions = sorted(rows(suggest_manners(tables, SINCE, store).rows))
    assert suggestions == [(2, None, "Accident", 1.0), (3, "Natural", "Accident", 1.0)]


def test_empty_training_set_yields_null_suggestions(spark, store):
    suggestions_df = suggest_manners(
        create_labelled_tables(spark, (SINCE, "needle", True)), SINCE, store
    ).rows
    assert rows(suggestions_df) == [(0, "Accident", None, None)]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", [queries.predict_probable_overdose, queries.suggest_manner_of_death]
)
def test_every_recent_case_gets_one_probability(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    recent_ids = [
        case["id"]
        for case in read_records(data_dir, "cases")
        if (case["entered_date"] or EARLIER) >= SINCE
    ]
    predictions = rows(query(spark, data_dir))
    assert sorted(row[0] for row in predictions) == sorted(recent_ids)
    assert all(0 <= row[-1] <= 1 for row in predictions)
