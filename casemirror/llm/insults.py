"""Learn an insult lexicon from document-level labels.

Each entry is a stem: either a whole word followed by a space, or a word prefix. Prefixes also match word forms that do
not appear in the labelled documents.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, greatest, lit, log, when

from casemirror.llm.batches import (
    TokenizedTexts,
    distinct_pairs,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    split_words,
)
from casemirror.llm.word_classes import LINE_END

PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Long texts contain almost any stem by chance, so clean ones over this many characters are down-weighted by length.
SHORT_TEXT_LENGTH = 1_000

# A candidate must be this many times more likely in a toxic document than in a clean one, and separate the two classes
# with at least this log-likelihood ratio.
MIN_ODDS = 8.0
MIN_EVIDENCE = 3.0

# A toxic document's residual weight is multiplied by this factor for each selected stem that covers it.
RESIDUAL_FACTOR = 0.5

# A stem is selected if it covers this many toxic documents, net of the penalty for the clean documents it matches.
MIN_GAIN = 1.0
CLEAN_COST = 0.5


def tokenize_clauses(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lower-case words, with each punctuation mark and line break as a separate token."""
    normalised = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "\n", LINE_END), "’", "'"
    )
    words = split_words(
        pc.replace_substring_regex(normalised, r"[^\pL\pM\pN' ]", r" \0 ")
    )
    return words._replace(vocabulary=pc.utf8_trim(words.vocabulary, "'"))


def extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return an array of whole-word stems, followed by one array of stems per prefix length."""
    terminated = pc.binary_join_element_wise(words, " ", "")
    return [
        terminated,
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in PREFIX_LENGTHS),
    ]


def fit_insult_lexicon(sample: DataFrame) -> dict[str, float]:
    """Return a map from stem to strength, the log odds of it occurring in toxic rather than clean documents.

    `sample` is a materialized, size-bounded DataFrame of `text` and the boolean `toxic`. Spark counts every stem in it.
    A greedy set cover of the toxic documents then selects among all discriminative stems, so that harmless words in a
    heavily duplicated toxic document are not mistaken for insults. Ties go to the longer stem, then to the first by
    code point. Longer forms of a selected stem keep their own strengths.
    """
    weight = SHORT_TEXT_LENGTH / greatest(F.length("text"), lit(SHORT_TEXT_LENGTH))
    weighted = sample.withColumn(
        "clean", when(col("toxic"), 0.0).otherwise(_quantise_weight(weight))
    )
    n_toxic, n_clean = weighted.agg(count_if("toxic"), F.sum("clean")).first()
    if not n_toxic or not n_clean:
        return {}
    partial_counts = weighted.mapInArrow(
        _count_stems, "stem string, toxic long, clean double"
    )
    totals = partial_counts.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    odds = (toxic / n_toxic) / ((clean + 0.5) / (n_clean + 1))
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    log_likelihood_ratio = toxic * log(toxic / n_toxic / pooled_rate) + clean * log(
        (clean + 1e-9) / n_clean / pooled_rate
    )
    discriminative = totals.filter(
        (odds >= MIN_ODDS) & (log_likelihood_ratio >= MIN_EVIDENCE)
    ).withColumn("strength", log(odds))
    candidates = discriminative.orderBy(
        log_likelihood_ratio.desc(), F.length("stem").desc(), "stem"
    ).toArrow()
    if not len(candidates):
        return {}

    stems = candidates["stem"].combine_chunks()
    matches = sample.filter("toxic").mapInArrow(
        lambda batches: _match_candidate_stems(batches, stems), "held array<int>"
    )
    selected = _greedy_set_cover(
        stems.to_pylist(),
        matches.toArrow()["held"],
        CLEAN_COST * candidates["clean"].to_numpy(),
    )
    strengths = zip(stems.to_pylist(), candidates["strength"].to_pylist(), strict=True)
    return {
        stem: strength
        for stem, strength in strengths
        if not selected.isdisjoint(_stem_prefixes(stem))
    }


def _quantise_weight(weight: Column) -> Column:
    """Round up to a multiple of a power of two, so that sums are exact and do not depend on the partitioning."""
    return ceil(weight * 2**16) / 2**16


def _build_stem_index(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct stems in the texts, and the distinct (text, stem) pairs as two index arrays."""
    vocabulary, codes, doc_indices = tokenize_clauses(texts)
    stem_arrays = extract_stems(vocabulary)
    stems = pa.concat_arrays(stem_arrays).dictionary_encode()
    doc_indices, codes = distinct_pairs(doc_indices, codes)
    stem_codes = stems.indices.to_numpy().reshape(len(stem_arrays), len(vocabulary))
    return stems.dictionary, *distinct_pairs(
        np.tile(doc_indices, len(stem_arrays)), stem_codes[:, codes].ravel()
    )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            stems, doc_indices, codes = _build_stem_index(batch["text"][chunk])
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[doc_indices]
            toxic_counts = np.bincount(codes[is_toxic], minlength=len(stems))
            clean_counts = np.bincount(
                codes, batch["clean"][chunk].to_numpy()[doc_indices], len(stems)
            ).astype(float)
            yield pa.record_batch(
                {"stem": stems, "toxic": toxic_counts, "clean": clean_counts}
            )


def _match_candidate_stems(
    batches: Iterator[pa.RecordBatch], candidates: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            stems, doc_indices, codes = _build_stem_index(batch["text"][chunk])
            matches = pc.index_in(stems, candidates).fill_null(-1).to_numpy()[codes]
            yield pa.record_batch(
                {
                    "held": to_list_array(
                        matches[matches >= 0],
                        lengths_to_offsets(np.bincount(doc_indices[matches >= 0])),
                    )
                }
            )


def _stem_prefixes(stem: str) -> list[str]:
    """Return the stem itself and all shorter stems that are prefixes of it."""
    return [stem, *(stem[:length] for length in PREFIX_LENGTHS if length < len(stem))]


def _greedy_set_cover(
    stems: list[str], matches: pa.ChunkedArray, costs: np.ndarray
) -> set[str]:
    """Greedily select the stems that cover the most residual document weight, net of their costs.

    Longer and shorter forms of a selected stem get no credit for the documents it covers. Marginal gains never
    increase, so they are evaluated lazily: a stem's gain is recomputed only when it reaches the top of the heap.
    """
    stem_indices, offsets = flatten_lists(matches)
    doc_indices = np.repeat(np.arange(len(matches)), np.diff(offsets))[
        np.argsort(stem_indices, kind="stable")
    ]
    stem_offsets = lengths_to_offsets(np.bincount(stem_indices, minlength=len(stems)))
    docs_by_stem = dict(
        zip(stems, np.split(doc_indices, stem_offsets[1:-1]), strict=True)
    )
    sorted_stems = sorted(stems)
    heap = sorted(
        zip((costs - np.diff(stem_offsets)).tolist(), range(len(stems)), strict=True)
    )
    residual_weights = np.ones(len(matches))
    selected = set()
    while heap and -heap[0][0] >= MIN_GAIN:
        cached_loss, best_index = heap[0]
        stem = stems[best_index]
        covered_docs = docs_by_stem[stems[best_index]]
        loss = costs[best_index] - residual_weights[covered_docs].sum()
        if loss > cached_loss:
            heapq.heapreplace(heap, (loss, best_index))
            continue
        selected.add(stem)
        residual_weights[covered_docs] *= RESIDUAL_FACTOR
        longer_stems = sorted_stems[
            bisect_left(sorted_stems, stem) : bisect_left(
                sorted_stems, stem + chr(0x10FFFF)
            )
        ]
        for related_stem in docs_by_stem.keys() & {
            *_stem_prefixes(stem),
            *longer_stems,
        }:
            docs_by_stem[related_stem] = np.setdiff1d(
                docs_by_stem[related_stem], covered_docs, assume_unique=True
            )
    return selected
