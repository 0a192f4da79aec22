"""Test near-duplicate text detection against an exact all-pairs comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from casemirror.llm.queries import near_duplicate_texts
from casemirror.llm.shingles import BLOCK_BYTES, weighted_shingles
from casemirror.llm.text_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from casemirror.llm.weighted_minhash import WeightedSampler
from tests.llm.support import documents, least_of_class, generate_text
from tests.support import to_multiset, read_records, rows, settings


def compute_expected_clusters(texts_by_id):
    """Return the expected clusters by comparing all overlapping pairs, using exact TF-IDF with a per-text IDF cap."""
    counts, texts_by_shingle = {}, defaultdict(list)
    for text in set(texts_by_id.values()):
        words = text.lower().split()
        counts[text] = Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        for shingle in counts[text]:
            texts_by_shingle[shingle].append(text)

    def compute_weights(shingles):
        idf = {
            s: 1 + math.log((1 + len(counts)) / (1 + len(texts_by_shingle[s])))
            for s in shingles
        }
        sorted_idf = sorted(idf[s] for s in shingles.elements())
        idf_cap = fmean(
            sorted_idf[len(sorted_idf) // 2 : math.ceil(0.75 * len(sorted_idf))]
        )
        return {s: n * min(idf[s], idf_cap) for s, n in shingles.items()}

    weights = {text: compute_weights(shingles) for text, shingles in counts.items()}
    totals = {
        text: sum(text_weights.values()) for text, text_weights in weights.items()
    }
    id_by_text = {text: doc_id for doc_id, text in texts_by_id.items()}
    edges = [(doc_id, id_by_text[text]) for doc_id, text in texts_by_id.items()]
    for a, b in {
        pair
        for group in set(map(tuple, texts_by_shingle.values()))
        for pair in combinations(group, 2)
    }:
        overlap = sum(
            min(weights[a][s], weights[b][s])
            for s in counts[a].keys() & counts[b].keys()
        )
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap):
            edges.append((id_by_text[a], id_by_text[b]))
    return sorted(
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in least_of_class(texts_by_id, edges).items()
    )


def apply_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 40, 1_500])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**64, size, np.uint64)
    weights_a = rng.uniform(0.2, 30, size)
    weights_b = weights_a * rng.uniform(0.4, 1.6, size)
    sampler = WeightedSampler(bands=1_000, band_rows=5)
    collision_rate = np.mean(
        sampler.samples(elements, weights_a)
        == sampler.samples(elements[::-1], weights_b[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.02,
    )


def test_sample_table_matches_all_pairs_comparison(spark, sample_dir):
    result_df = near_duplicate_texts(spark, sample_dir)
    expected = compute_expected_clusters(
        {
            record["doc_id"]: record["text"]
            for record in read_records(sample_dir, "documents")
        }
    )
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("class_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert sorted(rows(result_df)) == expected and not all(
        is_kept for _, _, is_kept in expected
    )


def test_group_split_across_many_cells_preserves_all_matches(spark, tmp_path):
    base_text = generate_text(0, 200)
    chain_words = generate_text(1, 1_200).split()
    boilerplate = generate_text(2, 60)
    texts = [
        *[apply_edits(base_text, 1 + seed % 6, seed) for seed in range(150)],
        *[
            apply_edits(apply_edits(base_text, 8, seed // 2), 1, seed)
            for seed in range(1_000, 1_040)
        ],
        *[" ".join(chain_words[start : start + 200]) for start in range(0, 1_000, 15)],
        *[f"{boilerplate} {generate_text(seed, 30)}" for seed in range(10, 50)],
        *[generate_text(3, 50)] * 150,
    ]
    random.Random(0).shuffle(texts)
    df = documents(spark, tmp_path, list(enumerate(texts))).repartition(3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = near_duplicate_classes(
            df, settings=MinHashSettings(cell_shingles=4_000)
        )
    assert sorted(rows(result_df)) == compute_expected_clusters(dict(enumerate(texts)))


def test_finds_near_duplicate_clusters_of_any_size_and_ignores_shared_boilerplate(
    spark, tmp_path
):
    def generate_cluster(seed, size):
        """Return a text and its near-duplicates. Each replaces three words, leaving a similarity of at least 0.85."""
        rng = random.Random(seed)
        words = generate_text(seed, 200).split()
        edit_positions = [(), *[rng.sample(range(200), 3) for _ in range(size - 1)]]
        return [
            " ".join(
                f"own{seed}x{copy_index}" if position in positions else word
                for position, word in enumerate(words)
            )
            for copy_index, positions in enumerate(edit_positions)
        ]

    texts = [
        *generate_cluster(0, 600),
        *generate_cluster(1, 3),
        *[
            f"{generate_text(2, 150)} {generate_text(seed, 50)}"
            for seed in range(10, 110)
        ],
    ]
    result_df = near_duplicate_classes(
        documents(spark, tmp_path, list(enumerate(texts)))
    )
    assert [class_id for _, class_id, _ in sorted(rows(result_df))] == [
        *[0] * 600,
        *[600] * 3,
        *range(603, 703),
    ]


def test_two_level_fan_out_preserves_shingle_weights(spark, tmp_path, monkeypatch):
    texts = [
        apply_edits(generate_text(seed % 40, 60), 2, seed) + f" {seed}"
        for seed in range(200)
    ]
    df = documents(spark, tmp_path, enumerate(texts)).selectExpr(
        "doc_id id", "text", "binary(text) fingerprint"
    )
    transform_and_schema = (
        lambda shingle_sets: shingle_sets.append_column("more", shingle_sets["id"])
    ), "more long"

    def collect_weights():
        return to_multiset(
            weighted_shingles(df, 200, 20 * BLOCK_BYTES, 5, 0, *transform_and_schema)
        )

    baseline = collect_weights()
    monkeypatch.setattr("casemirror.llm.shingles.FAN_OUT", 3)
    assert collect_weights() == baseline and len(baseline) == 200


def test_pair_matches_at_similarity_threshold_but_not_below(spark, tmp_path):
    def make_overlapping_texts(prefix, num_shared):
        """Return a text, its first `num_shared` shingles and its last two. Each shingle is in two texts, so weights are equal."""
        words = [f"{prefix}{n}" for n in range(num_shared + 6)]
        return map(" ".join, (words, words[:-2], words[-6:]))

    texts = [*make_overlapping_texts("on", 8), *make_overlapping_texts("below", 7)]
    result_df = near_duplicate_classes(
        documents(spark, tmp_path, list(enumerate(texts)))
    )
    assert rows(result_df.filter("NOT kept")) == [(1, 0, False)]


def test_handles_edge_case_rows_and_long_shared_prefixes(spark, tmp_path):
    prefix = generate_text(1, 30_000)
    long_records = [
        (20, f"{prefix} {generate_text(2, 30_000)}"),
        (21, f"{prefix} {generate_text(3, 30_000)}"),
    ]
    unique_records = [
        (1, None),
        (3, " "),
        (4, "Two words"),
        (6, "two other words"),
        (7, "twice"),
        *long_records,
    ]
    duplicates = [
        (2, ""),
        (5, " two\nWORDS"),
        (7, "twice"),
        (22, apply_edits(long_records[0][1], 100, 1)),
    ]
    null_id_records = [(None, "Two words")] * 2
    result_df = drop_near_duplicates(
        documents(spark, tmp_path, duplicates + unique_records + null_id_records)
    )
    assert to_multiset(result_df.select("doc_id", "text", "kept")) == to_multiset(
        [(*record, "extra") for record in unique_records + null_id_records]
    )


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, tmp_path, records):
    assert rows(near_duplicate_classes(documents(spark, tmp_path, records))) == [
        (1, 1, True)
    ] * len(records)
