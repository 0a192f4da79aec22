"""Tests for hard negative mining against a brute-force reference, and for the score bounds used in pruning."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from casemirror.llm.hard_negatives import MiningSettings, mine_hard_negatives
from casemirror.llm.segment_bounds import HIGHEST, SegmentLevels
from casemirror.sources.tables import literal_rows
from tests.support import NO_BROADCAST_CONF, rows, settings


def create_labelled_embeddings_df(spark, records):
    """Create a DataFrame from (id, label, vector) records, with extra columns to test name collisions."""
    schema = "vec_id long, label int, embedding array<double>, id int, vector int, score int, pool int, is_anchor int"
    return literal_rows(spark, [(*record, 7, 7, 7, 7, 7) for record in records], schema)


def compute_expected_triplets(records, anchors):
    vectors = {
        vec_id: (label, [int(x * 256 // 1) for x in vector])
        for vec_id, label, vector in records
    }
    for anchor in anchors:
        anchor_label, anchor_vector = vectors[anchor]
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, (label, vector) in vectors.items()
            if vec_id != anchor and len(vector) == len(anchor_vector)
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        for positive_score, positive, _ in [
            entry for entry in scored if entry[2] == anchor_label
        ][:5]:
            candidates = [
                entry
                for entry in scored
                if entry[2] != anchor_label
                and 50 * positive_score <= 100 * entry[0] <= 95 * positive_score
            ]
            for rank, (negative_score, negative, _) in enumerate(
                candidates[:3], start=1
            ):
                yield anchor, positive, rank, negative, positive_score, negative_score


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (7, 3), (64, 100), (65, 2**27)]
)
def test_bounds_contain_exact_score(dimensions, spread):
    vectors = np.random.default_rng(dimensions).integers(
        -spread, spread, (200, dimensions)
    )
    vectors[:20] = vectors[:20, :1]
    levels = SegmentLevels(dimensions, (32, 8, 2))
    for candidates in (vectors, -vectors, vectors[::-1]):
        scores = (vectors * candidates).sum(axis=1)
        summaries = levels.summarise(vectors), levels.summarise(candidates)
        assert levels.possible_pairs(*summaries, np.eye(200), scores, scores)[
            0
        ].tolist() == list(range(200))


def test_each_level_prunes_more_candidate_pairs():
    rng = np.random.default_rng(0)
    vectors = (
        20 * rng.standard_normal((1_000, 64)).cumsum(axis=1)
        + 60 * rng.standard_normal((1_000, 64))
    ).astype(int)
    tenth_best_scores = np.sort(vectors[:50] @ vectors.T)[:, -10]

    def count_candidates(*widths):
        levels = SegmentLevels(64, widths)
        summaries = levels.summarise(vectors[:50]), levels.summarise(vectors)
        return len(
            levels.possible_pairs(
                *summaries,
                np.ones((50, 1_000)),
                tenth_best_scores,
                np.full(50, HIGHEST),
            )[0]
        )

    assert (
        25_000
        > count_candidates(32)
        > count_candidates(32, 8)
        > count_candidates(32, 8, 2)
        >= 500
    )
    assert count_candidates(32, 8, 2) < 2_500


def test_sharded_mining_matches_brute_force_with_skewed_labels_and_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1_500, 11)) / 40
    labels = rng.integers(0, 40, 1_500)
    vectors[::3], labels[rng.random(1_500) < 1 / 3] = vectors[0], 0
    records = list(
        zip(range(-700, 800), labels.tolist(), vectors.tolist(), strict=True)
    )
    with settings(spark, NO_BROADCAST_CONF):
        df = create_labelled_embeddings_df(spark, records)
        small_shard_settings = MiningSettings(shard_components=400)
        actual = rows(
            mine_hard_negatives(df, col("vec_id") % 20 == 0, small_shard_settings)
        )
    assert (
        sorted(actual)
        == sorted(compute_expected_triplets(records, range(-700, 800, 20)))
        and len(actual) > 1_000
    )


def test_narrowing_score_windows_within_shard_preserves_ties(spark, monkeypatch):
    monkeypatch.setattr("casemirror.llm.hard_negatives.VECTORS_AT_ONCE", 3)
    rng = np.random.default_rng(2)
    records = [
        (vec_id, vec_id % 3, (rng.integers(-2, 4, 3) / 256).tolist())
        for vec_id in range(900)
    ]
    actual = mine_hard_negatives(
        create_labelled_embeddings_df(spark, records), col("vec_id") % 5 == 0
    )
    assert sorted(rows(actual)) == sorted(
        compute_expected_triplets(records, range(0, 900, 5))
    )


def test_handles_edge_case_rows_and_score_window_boundaries(spark):
    boundary_records = [
        (vec_id, 2, [score / 256])
        for vec_id, score in [(2, 96), (3, 95), (4, 50), (5, 49)]
    ]
    valid_records = [
        (0, 1, [1 / 256]),
        (1, 1, [100 / 256]),
        *boundary_records,
        (6, 1, [-1.0]),
        (7, 3, [8e6]),
    ]
    valid_records += [
        (10, 1, []),
        (11, 1, []),
        (12, 2, []),
        (20, 1, [0.0, 0.0]),
        (21, 1, [1.0, 2.0]),
        (22, 2, [3.0, 4.0]),
    ]
    invalid_vectors = [None, [None], [float("nan")], [float("inf")], [1e300]]
    invalid_records = [
        *((30 + n, 1, vector) for n, vector in enumerate(invalid_vectors)),
        (None, 2, [0.3]),
        (40, None, [0.3]),
    ]
    df = create_labelled_embeddings_df(
        spark, [*valid_records, *invalid_records, valid_records[1], (3, 9, [0.3])]
    )
    actual = sorted(rows(mine_hard_negatives(df, lit(True))))
    assert actual == sorted(
        compute_expected_triplets(
            valid_records, [vec_id for vec_id, _, _ in valid_records]
        )
    )
    assert (
        actual[:2] == [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]
        and (20, 21, 1, 22, 0, 0) in actual
    )
    assert mine_hard_negatives(df.limit(0), lit(True)).isEmpty()
