"""Test segmentation likelihoods against brute-force enumeration, and language identification on held-out documents."""

import base64
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casemirror.llm.defaults import LANGUAGE_PIECES
from casemirror.llm.language import UNKNOWN_PRIOR, UNSEEN_SHARE, fit_language_model
from casemirror.llm.queries import document_languages
from casemirror.llm.segmentation import (
    Lattice,
    PieceTrie,
    expected_piece_counts,
    word_log_likelihoods,
)
from casemirror.llm.vocabulary import resolve_tokenizer_file
from tests.llm.support import documents, generate_text, write_documents
from tests.support import read_records

VOCABULARY = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b"bbbc",
    "é".encode(),
]
WORDS = ["a", "ababa", "bbbcab", "bbba", "éab"]

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren"),
    "bb": ("sch", "ung", "ö", "tz"),
    "cc": ("да", "ко", "ми", "ст"),
}


def enumerate_segmentations(word):
    if not word:
        yield []
    for index, piece in enumerate(VOCABULARY):
        if word.startswith(piece):
            yield from (
                [index, *rest] for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    probs = np.random.default_rng(1).uniform(0.01, 1, (len(VOCABULARY), 2))
    lattice = Lattice(pa.array(WORDS), PieceTrie(VOCABULARY))
    expected_counts = Counter()
    for word, log_likelihoods in zip(
        WORDS, lattice.log_likelihoods(np.log(probs)), strict=True
    ):
        total = sum(
            probs[pieces].prod(axis=0)
            for pieces in enumerate_segmentations(word.encode())
        )
        assert np.exp(log_likelihoods) == pytest.approx(total)
        for pieces in enumerate_segmentations(word.encode()):
            for piece in pieces:
                expected_counts[piece] += math.prod(probs[pieces, 0]) / total[0]
    counts = np.bincount(lattice.pieces, lattice.arc_shares(np.log(probs[:, 0])))
    assert {piece: counts[piece] for piece in np.flatnonzero(counts)} == pytest.approx(
        dict(expected_counts)
    )


def test_long_word_matches_reference_forward_pass_for_any_chunk_size(monkeypatch):
    word = "".join(np.random.default_rng(2).choice(["ab", "aba", "bbbc", "é"], 900))
    log_probs = np.log(np.random.default_rng(3).uniform(0.01, 1, (len(VOCABULARY), 2)))
    word_bytes = word.encode()
    forward = [np.zeros(2)]
    for end in range(1, len(word_bytes) + 1):
        path_scores = [
            forward[end - len(piece)] + log_probs[n]
            for n, piece in enumerate(VOCABULARY)
            if word_bytes.endswith(piece, 0, end)
        ]
        forward.append(np.logaddexp.reduce(path_scores))

    words = pa.array([word, "aba"])
    counts = np.array([3, 2])
    trie = PieceTrie(VOCABULARY)
    for max_cells in (1, 100, 1_000_000):
        monkeypatch.setattr("casemirror.llm.segmentation.LATTICE_CELLS", max_cells)
        assert word_log_likelihoods(words, trie, log_probs)[0] == pytest.approx(
            forward[-1], rel=1e-12
        )
        unchunked_counts = Lattice(words, trie).expected_uses(log_probs[:, 0], counts)
        assert expected_piece_counts(
            words, counts, trie, log_probs[:, 0]
        ) == pytest.approx(unchunked_counts)


def test_fit_and_predict_match_enumeration_and_break_ties_by_language_order(
    spark, tmp_path
):
    def score_segmentations(text, probs):
        for word in re.findall("[a-zé]+", text.lower()):
            yield [
                (pieces, probs[pieces].prod())
                for pieces in enumerate_segmentations(f" {word}".encode())
            ]

    def fit_reference_model(text):
        probs = uniform
        for _ in range(3):
            counts = np.zeros(len(VOCABULARY))
            for paths in score_segmentations(text, probs):
                for pieces, prob in paths:
                    np.add.at(
                        counts, pieces, prob / sum(path_prob for _, path_prob in paths)
                    )
            probs = (1 - UNSEEN_SHARE) * counts / counts.sum() + UNSEEN_SHARE * uniform
        return probs

    (tmp_path / "ranks").write_text(
        "".join(
            f"{base64.b64encode(piece).decode()} {n}\n"
            for n, piece in enumerate(VOCABULARY)
        )
    )
    train_texts = {"x": "abab, Aba ab", "y": "bbbc é ba", "z": "bbbc é ba"}
    uniform = np.full(len(VOCABULARY), 1 / len(VOCABULARY))
    unlabelled = [(None, text) for text in ("ababa 7 ba", "éb", "c")]
    df = documents(
        spark,
        tmp_path,
        [*((1, text, lang) for lang, text in train_texts.items()), *unlabelled],
    )
    predictions = df.select(
        "text", fit_language_model(df, tmp_path / "ranks").predict("text")
    ).collect()
    models = [
        *((1 / 3, fit_reference_model(text)) for text in train_texts.values()),
        (UNKNOWN_PRIOR, uniform),
    ]
    for text, (language, score) in predictions:
        likelihoods = [
            (
                prior,
                [
                    sum(prob for _, prob in paths)
                    for paths in score_segmentations(text, probs)
                ],
            )
            for prior, probs in models
        ]
        joint = [prior * math.prod(word_probs) for prior, word_probs in likelihoods]
        assert (language, score) == (
            "xyz"[np.argmax(joint[:3])],
            pytest.approx(max(joint[:3]) / sum(joint)),
        )
    assert {language for _, (language, _) in predictions} == {"x", "y"}


def test_held_out_accuracy_on_sample_table(spark, sample_dir):
    languages = {
        record["doc_id"]: record["lang"]
        for record in read_records(sample_dir, "documents")
    }
    result_df = document_languages(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id]
        for row in result_df.filter("held_out").collect()
    ]
    assert np.mean(is_correct) >= 0.97


def test_handles_edge_case_texts_and_labels(spark, tmp_path):
    records = [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20, start=100)
    ]
    non_alphabetic = [
        (n, text, "aa")
        for n, text in enumerate([None, "", " \n", "12 + 3 👍", "́"], start=200)
    ]
    mixed_language_text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 60_000, SYLLABLES['cc'])}"
    unlabelled = [
        (300, mixed_language_text),
        (301, "ungö" * 5_000),
        (None, "KAMI!"),
        (None, "KAMI!"),
    ]
    held_out = (6, generate_text(6, 30, SYLLABLES["bb"]), "never learned")

    data_dir = write_documents(
        tmp_path,
        [(400, "日本語の文章です"), *records, *non_alphabetic, *unlabelled, held_out],
    )
    unseen_language_row, *predictions = document_languages(spark, data_dir).collect()
    assert (
        unseen_language_row.lang_pred in SYLLABLES and unseen_language_row.score < 0.01
    )
    expected = [(n, lang) for n, _, lang in records] + [
        (n, "und") for n, _, _ in non_alphabetic
    ]
    expected += [(300, "cc"), (301, "bb"), (None, "aa"), (None, "aa"), (6, "bb")]
    assert Counter((row.doc_id, row.lang_pred) for row in predictions) == Counter(
        expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_long_text_without_spaces_is_not_truncated(spark, tmp_path):
    def generate_unspaced_text(**word_counts):
        return "".join(
            generate_text(1, count, SYLLABLES[lang])
            for lang, count in word_counts.items()
        ).replace(" ", "")

    records = [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20, start=100)
    ]
    unlabelled = [
        (1, generate_unspaced_text(aa=50_000, cc=200_000)),
        (2, "kami"),
        (3, f"ungö {generate_unspaced_text(cc=1_000, bb=9_000)} kalo"),
    ]
    predictions = (
        document_languages(spark, write_documents(tmp_path, unlabelled + records))
        .filter("doc_id < 100")
        .collect()
    )
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        1: "cc",
        2: "aa",
        3: "bb",
    }


def test_rejects_too_many_languages(spark, tmp_path):
    labelled_df = documents(
        spark, tmp_path, [(n, "kami", lang) for n, lang in enumerate(SYLLABLES)]
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            labelled_df, resolve_tokenizer_file(LANGUAGE_PIECES), max_languages=2
        )


@pytest.mark.parametrize("records", [[], [(1, "text without a language")]])
def test_predicts_undetermined_without_training_labels(spark, tmp_path, records):
    predictions = document_languages(
        spark, write_documents(tmp_path, records)
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0)] * len(
        records
    )
