"""Tests for importance resampling against a reference implementation that builds every n-gram explicitly."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casemirror.llm.hashed_features import hashed_features
from casemirror.llm.importance import ResamplingSettings, importance_ranks, resample
from casemirror.llm.queries import importance_sample
from casemirror.sources.tables import literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, read_records


def tokenize(text):
    lowered = re.sub("[A-Z]+", lambda match: match.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams(text, max_ngram_size=2):
    words = tokenize(text)
    spans = [
        (start, start + size)
        for start in range(len(words))
        for size in range(1, max_ngram_size + 1)
    ]
    return [
        zlib.crc32(" ".join(words[start:end]).encode()) % 10_000
        for start, end in spans
        if end <= len(words)
    ]


def compute_expected_ranks(records, targets):
    features = [hash_ngrams(text) for _, text in records]
    corpus_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    totals = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((corpus_counts[b] + 1) * totals[1])
            )
        )
        for b in corpus_counts
    }
    result = []
    for (doc_id, text), doc_features in zip(records, features, strict=True):
        weight = sum(map(log_ratios.get, doc_features)) // max(1, len(doc_features))
        uniform = (
            int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        result.append(
            [doc_id, len(doc_features), weight, score, None, len(tokenize(text))]
        )
    eligible = sorted(
        (row for row in result if row[0] is not None and row[5] >= 20),
        key=lambda r: (-r[3], r[0]),
    )
    for rank, row in enumerate(eligible[: len(eligible) // 4], start=1):
        row[4] = rank
    return result


def create_text_df(spark, texts):
    return literal_rows(
        spark,
        [(text, "extra", "extra") for text in texts],
        "text string, doc_id string, rank string",
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aZ09/:@[`{\x7f\x00 \nÉé\xa0日👍", max_size=20), min_size=1
    ),
    st.integers(1, 3),
)
def test_hashed_features_match_ngram_checksums(texts, max_ngram_size):
    n_words, n_features, buckets = hashed_features(
        pa.array(texts, pa.string()), max_ngram_size, 10_000
    )
    assert n_words.tolist() == [len(tokenize(text)) for text in texts]
    assert n_features.tolist() == [
        len(hash_ngrams(text, max_ngram_size)) for text in texts
    ]
    assert buckets.tolist() == [
        bucket for text in texts for bucket in hash_ngrams(text, max_ngram_size)
    ]


def test_matches_reference_on_sample_data(spark, sample_dir):
    records = [
        (record["doc_id"], record["text"])
        for record in read_records(sample_dir, "documents")
    ]
    actual = importance_sample(spark, sample_dir)
    assert actual.dtypes[:5] == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert to_multiset(actual) == to_multiset(
        compute_expected_ranks(
            records, [item["text"] for item in read_records(sample_dir, "benchmark")]
        )
    )


def test_handles_edge_case_rows_tied_scores_and_empty_input(spark, tmp_path):
    long_texts = [
        generate_text(1, 150_000),
        f"{'é' * 700_000} {generate_text(2, 19)}",
        generate_text(3, 19),
    ]
    duplicates = [(doc_id, generate_text(4, 20)) for doc_id in range(-1_000, 0)]
    records = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        *duplicates,
        *duplicates[:100],
        (None, generate_text(5, 30)),
    ]
    df = documents(spark, tmp_path, records)
    for targets in ([None, "", generate_text(4, 20), generate_text(4, 20)], []):
        expected = compute_expected_ranks(records, targets)
        assert len({row[3] for row in expected if row[4]}) < len(
            {row[0] for row in expected if row[4]}
        )
        assert to_multiset(
            importance_ranks(df, create_text_df(spark, targets))
        ) == to_multiset(expected)
    assert importance_ranks(df.limit(0), df).isEmpty()


def test_resample_favours_documents_similar_to_target(spark, tmp_path):
    target_syllables = ("zu", "vy", "xo")
    records = [
        (
            n,
            (
                generate_text(n, 60, target_syllables)
                if n % 10 == 0
                else generate_text(n, 60)
            ),
        )
        for n in range(1_000)
    ]
    df = documents(spark, tmp_path, records)
    sampled_df = resample(
        df,
        create_text_df(spark, [generate_text(0, 50_000, target_syllables)]),
        ResamplingSettings(percent=5),
    )
    assert sampled_df.columns == df.columns and sampled_df.count() == 50
    assert sampled_df.filter("doc_id % 10 = 0").count() >= 30
