"""Tests for near-duplicate embedding detection against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casemirror.llm import graph, vector_dedup
from casemirror.llm.queries import duplicate_embeddings
from casemirror.llm.vector_dedup import PassSettings, link_similar_vectors
from casemirror.scratch import materialize, scratch_folder
from tests.llm.support import (
    compute_pairwise_cosines,
    create_embeddings_df,
    least_of_class,
)
from tests.support import to_multiset, read_records, rows

SMALL_PASS_SETTINGS = PassSettings(window=16, block_rows=100)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_towards(vectors, directions, cosine):
    """Rotate unit `vectors` towards `directions` so that each has the given cosine similarity to its original."""
    orthogonal = normalize_vectors(
        directions - (directions * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def count_mismatched_rows(spark, vectors, scale=1.0, settings=SMALL_PASS_SETTINGS):
    """Count the result rows that differ from a brute-force comparison of all pairs."""
    adjacency = compute_pairwise_cosines(vectors) >= 0.95
    component_ids = least_of_class(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    result_df = link_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors * scale)), 0.95, settings
    )
    return sum(
        row != expected_row
        for row, expected_row in zip(sorted(rows(result_df)), expected, strict=True)
    )


def test_default_window_matches_brute_force_on_dense_cluster_and_isolated_pairs(spark):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(64) + 0.17 * rng.standard_normal((700, 64))
    scattered = normalize_vectors(rng.standard_normal((1_200, 64)))
    neighbours = rotate_towards(
        scattered[:200],
        rng.standard_normal((200, 64)),
        np.repeat([[0.98], [0.94]], 100, axis=0),
    )
    assert (
        count_mismatched_rows(
            spark, np.vstack([cluster, scattered, neighbours]), settings=PassSettings()
        )
        == 0
    )


def test_chains_and_clusters_larger_than_window_match_brute_force(spark):
    rng = np.random.default_rng(1)

    def generate_cluster(size, noise):
        return rng.standard_normal(32) + noise * rng.standard_normal((size, 32))

    angles = np.arange(12) * 0.25
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    clusters = [
        generate_cluster(400, 0.02),
        generate_cluster(250, 0.2),
        generate_cluster(40, 0),
        chain,
        rng.standard_normal((400, 32)),
    ]
    vectors = rng.permutation(
        np.concatenate([*clusters, *(generate_cluster(2, 0.1) for _ in range(30))])
    )
    adjacency = compute_pairwise_cosines(vectors) >= 0.95
    component_ids = least_of_class(range(len(vectors)), np.argwhere(adjacency).tolist())

    result_df = link_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors)), 0.95, SMALL_PASS_SETTINGS
    )
    assert sorted(rows(result_df)) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


@pytest.mark.parametrize(
    "scale", [1.0, 2.0**600], ids=["unit length", "squares out of range"]
)
def test_outliers_with_single_edge_to_large_cluster_match_brute_force(spark, scale):
    rng = np.random.default_rng(4)
    centre = normalize_vectors(rng.standard_normal(64))
    cluster = rotate_towards(centre, rng.standard_normal((1_500, 64)), 0.99)
    outliers = rotate_towards(
        cluster[:100], -centre, np.repeat([0.9501, 0.9499], [80, 20])[:, None]
    )
    assert (outliers @ cluster.T >= 0.95).sum(axis=1).tolist() == [1] * 80 + [0] * 20
    vectors = rng.permutation(
        np.concatenate([cluster, outliers, rng.standard_normal((500, 64))])
    )
    assert count_mismatched_rows(spark, vectors, scale) == 0


def test_two_large_clusters_joined_by_single_edge_form_one_component(spark):
    rng = np.random.default_rng(5)
    angles = np.array([0, 0.1, 0.417, 0.517])
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 62)])
    clusters = [
        rotate_towards(centre, rng.standard_normal((1_000, 64)), 0.99)
        for centre in arc[[0, 3]]
    ]
    vectors = np.concatenate([clusters[0], arc[1:3], clusters[1]])
    assert (vectors[:1_001] @ vectors[1_001:].T >= 0.95).sum() == 1
    assert count_mismatched_rows(spark, vectors) == 0


def test_finds_pairs_in_dense_but_disconnected_cluster(spark):
    rng = np.random.default_rng(6)
    centre = normalize_vectors(rng.standard_normal(256))
    offsets = rotate_towards(centre, rng.standard_normal((1_500, 256)), 0)
    neighbour_offsets = rotate_towards(
        offsets[:200], rotate_towards(centre, rng.standard_normal((200, 256)), 0), 0.501
    )
    vectors = np.sqrt(0.9) * centre + np.sqrt(0.1) * np.concatenate(
        [offsets, neighbour_offsets]
    )
    assert np.triu(compute_pairwise_cosines(vectors) >= 0.95).sum() == 200
    assert count_mismatched_rows(spark, vectors) <= 400 * (
        1 - SMALL_PASS_SETTINGS.recall
    )


def test_counts_exact_duplicates_without_losing_edges_between_distinct_vectors(spark):
    angles = np.array([0, 0.3, 0.6, 0.61, 2])
    copy_counts = [20_000, 10_000, 1, 3, 2]
    vectors = np.repeat(
        np.column_stack([np.cos(angles), np.sin(angles)]), copy_counts, axis=0
    )
    result_df = link_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors)), 0.95, SMALL_PASS_SETTINGS
    )
    counts_df = result_df.groupBy("component_id", "n_links").count()
    assert to_multiset(counts_df) == to_multiset(
        [(0, 29_999, 20_000), (0, 30_003, 10_000), (0, 10_003, 4), (30_004, 1, 2)]
    )


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.standard_normal((2_000, 64, 2)))[0]
    cosines = np.where(np.arange(2_000) < 1_000, 0.950001, 0.949999)[:, None]
    neighbours = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    df = create_embeddings_df(
        spark, enumerate(np.concatenate([planes[..., 0], neighbours]))
    )
    dropped = (
        link_similar_vectors(df, 0.95, PassSettings(window=32))
        .filter("NOT kept")
        .collect()
    )
    assert len(dropped) >= 980 and all(
        row.component_id == row.vec_id - 2_000 < 1_000 for row in dropped
    )


def test_passes_fetch_fewer_vectors_than_table_size_when_one_third_are_near_duplicates(
    spark, monkeypatch
):
    fetched_counts = []

    def materialize_and_count(df, folder=None):
        materialized_df = materialize(df, folder)
        if "block" in materialized_df.columns:
            fetched_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(vector_dedup, "materialize", materialize_and_count)
    vectors = np.random.default_rng(3).standard_normal((6_000, 64))
    vectors[:2_000] = vectors[0] + 0.02 * vectors[:2_000]
    settings = PassSettings(window=32)
    result_df = link_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors)), 0.95, settings
    )
    counts_df = result_df.groupBy("n_links", "kept").count()
    assert to_multiset(counts_df) == to_multiset(
        [(0, True, 4_000), (1_999, True, 1), (1_999, False, 1_999)]
    )
    assert settings.passes(6_000, 0.95) > 10 and 2_000 <= sum(fetched_counts) < 6_000


def test_invalid_vectors_have_no_edges_and_duplicate_ids_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    singletons = list(enumerate([*invalid_vectors, [1.0, 0.0, 0.0]], start=10))
    df = create_embeddings_df(
        spark,
        [
            (2, [1e300, 0.0]),
            (1, [1.0, 0.0]),
            (1, [1.0, 0.0]),
            (None, [1.0, 0.0]),
            *singletons,
        ],
    )
    expected = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 0, None, True),
    ]
    assert to_multiset(link_similar_vectors(df)) == to_multiset(
        expected + [(vec_id, 0, vec_id, True) for vec_id, _ in singletons]
    )
    assert link_similar_vectors(df.limit(0)).isEmpty()


def test_query_returns_one_row_per_sample_vector(spark, sample_dir):
    result_df = duplicate_embeddings(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert result_df.count() == len(read_records(sample_dir, "embeddings"))


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_components_match_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(graph.find_local_components(20, left, right))
    ) == least_of_class(range(20), edges)


def test_chain_spanning_multiple_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 100)
    edges_df = spark.range(5, 305, 1, 4).selectExpr("id AS a", "id + 1 AS b")
    with scratch_folder(spark) as scratch:
        assert sorted(rows(graph.find_connected_components(edges_df, scratch))) == [
            (node, 5) for node in range(5, 306)
        ]
