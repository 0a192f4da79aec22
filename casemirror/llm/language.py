"""Language identification with unigram models, marginalising over segmentations.

Each language has its own distribution over the subword pieces of a fixed public vocabulary. A word's likelihood is the
sum over all its segmentations, computed with the forward algorithm, and a text's likelihood is the product over its
words. The probabilities are fitted by expectation maximisation (EM), with one Spark job per iteration.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from casemirror.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    rebatch_by_bytes,
    split_words,
)
from casemirror.llm.segmentation import (
    PieceTrie,
    expected_piece_counts,
    word_log_likelihoods,
)
from casemirror.llm.vocabulary import read_ranks
from casemirror.scratch import materialize, scratch_folder

UNDETERMINED = "und"

# Smoothing: this share of each language's probability mass is spread uniformly, so unseen pieces never get zero.
UNSEEN_SHARE = 1e-3

# The prior probability that a text is in none of the learned languages.
UNKNOWN_PRIOR = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. `log_pieces` holds log probabilities with shape (pieces, languages)."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray
    trie: PieceTrie

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely `language` and its posterior probability, `score`.

        The posterior includes a uniform background model, so a text in an unknown language scores near 0. A text that
        is null or has no letters gets `und` and 0, as does every text if the model has no languages. Ties go to the
        first language by code point. Texts are scored independently, so duplicate rows, other columns and empty
        DataFrames need no special handling.
        """

        @arrow_udf("struct<language: string, score: double>")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self._predict(texts)
                for texts in rebatch_by_bytes(batches, 2 * SLICE_BYTES)
            )

        return identify_language(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.languages and len(valid_rows):
            log_joint = self._log_likelihoods(texts.take(valid_rows)) + np.append(
                self.log_priors, np.log(UNKNOWN_PRIOR)
            )
            predictions[valid_rows] = log_joint[:, :-1].argmax(axis=1)
            relative_probs = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            scores[valid_rows] = relative_probs[:, :-1].max(
                axis=1
            ) / relative_probs.sum(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["language", "score"]
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with a row per text, a column per language and a last column for unknown languages."""
        vocabulary, codes, doc_indices = _tokenize_words(texts)
        log_probs = np.column_stack(
            [self.log_pieces, np.full(self.trie.size, -np.log(self.trie.size))]
        )
        word_scores = word_log_likelihoods(vocabulary, self.trie, log_probs)
        return np.column_stack(
            [
                np.bincount(doc_indices, column[codes], len(texts))
                for column in word_scores.T
            ]
        )


def fit_language_model(
    documents: DataFrame,
    rank_file: Path | str,
    sample_size: int = 2_000,
    steps: int = 3,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model that predicts `lang` from `text`, using the vocabulary in a byte-level rank file.

    Up to about `sample_size` documents per language are sampled by a hash of `doc_id` and `text`, and used without
    truncation. Priors are computed from all documents. Rows with a null language or text are dropped, duplicate rows
    all count, and other columns are ignored. The whole model is sent to every task, so more than `max_languages`
    distinct values of `lang` raise a ValueError.
    """
    trie = PieceTrie(list(read_ranks(rank_file)))
    labelled = documents.select("doc_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    counts_by_language = dict(
        sorted(labelled.groupBy("lang").count().take(max_languages + 1))
    )
    if len(counts_by_language) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages.")
    languages = list(counts_by_language)
    doc_counts = np.array(list(counts_by_language.values()), float)
    log_probs = np.full((trie.size, len(languages)), -np.log(trie.size))
    if not languages:
        return LanguageModel(languages, doc_counts, log_probs, trie)

    language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    is_sampled = (
        pmod(
            xxhash64("doc_id", "text"),
            get(lit(list(counts_by_language.values())), language_index),
        )
        < sample_size
    )
    sample = labelled.filter(is_sampled).select(
        language_index.alias("language"), "text"
    )
    with scratch_folder(documents.sparkSession) as scratch:
        partial_counts = sample.mapInArrow(
            _count_words, "language int, word string, uses long"
        )
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses")),
            scratch,
        )
        for _ in range(steps):
            log_probs = _em_step(word_counts, trie, log_probs)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probs, trie
    )


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lower-case runs of letters, each prefixed with a space, the vocabulary's word-start marker."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    words = split_words(letters)
    return words._replace(vocabulary=pc.utf8_replace_slice(words.vocabulary, 0, 0, " "))


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for texts in rebatch_by_bytes([batch["text"]]):
            vocabulary, codes, _ = _tokenize_words(texts)
            counts = np.bincount(codes, minlength=len(vocabulary))
            languages = np.full(len(counts), language, np.int32)
            yield pa.record_batch(
                {"language": languages, "word": vocabulary, "uses": counts}
            )


def _em_step(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration: re-estimate piece log probabilities from their expected counts under the current model."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros_like(log_probs)
        for language, batch in _split_by_language(batches):
            expected[:, language] += expected_piece_counts(
                batch["word"], batch["uses"].to_numpy(), trie, log_probs[:, language]
            )
        flat_indices = np.flatnonzero(expected)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": expected.flat[flat_indices]}
        )

    totals = (
        word_counts.mapInArrow(compute_expected_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros_like(log_probs)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.log(
        (1 - UNSEEN_SHARE) * counts / np.maximum(counts.sum(axis=0), 1)
        + UNSEEN_SHARE / trie.size
    )
