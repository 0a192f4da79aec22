"""Test nearest neighbour search against brute force."""

import numpy as np
import pytest

from casemirror.llm import neighbours
from casemirror.llm.neighbours import CollisionIndex, SearchSettings, nearest_neighbours
from casemirror.llm.queries import nearest_embeddings
from tests.llm.support import compute_pairwise_cosines, create_embeddings_df
from tests.support import read_records, rows


def check_and_compute_recall(result_rows, vectors, query_ids):
    """Validate every score and rank, and return recall@5 against the exact nearest neighbours."""
    exact_scores = compute_pairwise_cosines(vectors)
    hits = 0
    assert {row.query_id for row in result_rows} == set(query_ids)
    for query_id in query_ids:
        query_rows = sorted(row for row in result_rows if row.query_id == query_id)
        assert [row.rank for row in query_rows] == [1, 2, 3, 4, 5]
        assert [row.score for row in query_rows] == sorted(
            (row.score for row in query_rows), reverse=True
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [exact_scores[query_id, row.vec_id] for row in query_rows], abs=1e-14
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-exact_scores[query_id])[:5])
        )
    return hits / (5 * len(query_ids))


def test_recall_on_sample_table(spark, sample_dir):
    records = sorted(
        read_records(sample_dir, "embeddings"), key=lambda record: record["vec_id"]
    )
    vectors = np.array([record["embedding"] for record in records])
    result_df = nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        check_and_compute_recall(
            result_df.collect(), vectors, range(0, len(vectors), 50)
        )
        >= 0.95
    )


@pytest.mark.parametrize("dimensions", [3, 64])
def test_recall_over_many_shards_and_blocks(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_normal((3_000, dimensions)) * rng.uniform(
        0.01, 100, (3_000, 1)
    )
    df = create_embeddings_df(spark, enumerate(vectors))
    settings = SearchSettings(shard_rows=1_000, block_queries=40)
    result_rows = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 5, settings
    ).collect()
    assert check_and_compute_recall(result_rows, vectors, range(0, 3_000, 20)) >= 0.97


def test_queries_probe_few_shards_with_clustered_and_duplicate_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    probe_counts = []
    original_search = neighbours._search
    centres = rng.standard_normal((40, 32))
    vectors = centres[rng.integers(0, 40, 6_000)] + 0.2 * rng.standard_normal(
        (6_000, 32)
    )
    vectors[4_000:] = vectors[4_000]
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: probe_counts.append(args[1].count()) or original_search(*args),
    )
    df = create_embeddings_df(spark, enumerate(vectors))
    result_rows = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 5, SearchSettings(shard_rows=200)
    ).collect()
    assert (
        check_and_compute_recall(
            [row for row in result_rows if row.query_id < 4_000],
            vectors[:4_006],
            range(0, 4_000, 20),
        )
        >= 0.97
    )
    assert sorted(row.vec_id for row in result_rows if row.query_id == 5_000) == list(
        range(4_000, 4_005)
    )
    assert probe_counts[0] == 300 and probe_counts[1] < 300


def test_index_verifies_only_small_fraction_of_shard():
    vectors = np.random.default_rng(1).standard_normal((16_000, 64))
    norms = np.linalg.norm(vectors, axis=1)
    index = CollisionIndex(np.arange(16_000), vectors, norms, SearchSettings())
    assert (
        np.mean([len(index.verified(vectors[n], norms[n], n, 5)[0]) for n in range(20)])
        < 1_600
    )


@pytest.mark.parametrize("size", [1, 255, 256, 3_000])
def test_collision_counting_by_position_and_by_window_select_same_candidates(
    monkeypatch, size
):
    vectors = np.random.default_rng(size).standard_normal((size, 16))
    norms = np.linalg.norm(vectors, axis=1)
    candidates = []
    index = CollisionIndex(
        np.arange(size), vectors, norms, SearchSettings(projections=300)
    )
    for wide_step in (0, neighbours.WIDE_STEP, 1):
        monkeypatch.setattr(neighbours, "WIDE_STEP", wide_step)
        search_args = [
            (vectors[n], norms[n], n, 5, max_distance)
            for n in range(0, size, 100)
            for max_distance in (0.9, 2, np.inf)
        ]
        candidates.append([index.verified(*args)[0].tolist() for args in search_args])
    assert candidates[0] == candidates[1] == candidates[2]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_records = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (2, [1e300, 0.0]),
        (1, [-1e-300, 0.0]),
    ]
    df = create_embeddings_df(
        spark,
        [
            *valid_records,
            *enumerate(invalid_vectors, start=10),
            (None, [1.0, 0.0]),
            (20, [1.0, 0.0, 0.0]),
        ],
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    )
    assert sorted(rows(result_df)) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -1.0)]
    assert nearest_neighbours(df.limit(0), df).isEmpty()
