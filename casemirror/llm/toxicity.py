"""Score toxicity by matching clauses against a weighted finite-state grammar.

A text's evidence is the total weight of its matched clauses (see `grammar`). Labelled documents are used to fit the
insult lexicon (see `insults`) and a logistic regression that maps evidence and length to a probability.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from casemirror.llm.batches import concat_ranges, run_bounds, rebatch_by_bytes
from casemirror.llm.grammar import (
    DEATH,
    END,
    FUTURE,
    INSULT,
    QUOTE,
    VIOLENCE,
    WISH,
    WORD,
    ClauseGrammar,
)
from casemirror.llm.insults import tokenize_clauses, fit_insult_lexicon, extract_stems
from casemirror.llm.word_classes import LEXICONS, LINE_END
from casemirror.operators.stacking import union_by_name
from casemirror.scratch import materialize, scratch_folder

# A violent word in a threat has the same weight as an insult about 3,000 times more likely in toxic documents.
THREAT_STRENGTH = 8.0

# Prior for the intercept and the evidence and length coefficients. PRIOR_WEIGHTS sets the strength of the L2
# regularisation towards it, which keeps the fit finite when the classes are perfectly separable.
PRIOR_COEFFICIENTS = (-5.0, 3.0, 0.0)
PRIOR_WEIGHTS = (0.1, 0.3, 3.0)

# Approximate word count above which spurious matches start to accumulate.
LONG_TEXT_WORDS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier that scores texts independently and without truncation. `insults` maps stems to strengths.

    Duplicate rows, other columns and empty DataFrames need no special handling. A null or empty text has no matches.
    Each clause uses whichever of the `lexicons` covers the most of its words; ties go to the first.
    """

    insults: Mapping[str, float]
    curve: tuple[float, float, float] = PRIOR_COEFFICIENTS
    lexicons: Sequence[Mapping[str, str]] = LEXICONS
    grammar: ClauseGrammar = field(default_factory=ClauseGrammar)

    def matches(self, text: Column | str) -> Column:
        """Return a struct of `clauses` (match count), `evidence` (total match weight) and `words` (word count)."""

        @arrow_udf("struct<clauses: long, evidence: double, words: long>")
        def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (self._match(texts) for texts in rebatch_by_bytes(batches))

        return match_clauses(text)

    def score(self, matches: Column) -> Column:
        """Return the probability, from 0 to 1, that a text with these `matches` is toxic."""
        logit = sum(
            coef * feature
            for coef, feature in zip(self.curve, _build_features(matches), strict=True)
        )
        return 1 / (1 + exp(-logit))

    def _match(self, texts: pa.Array) -> pa.Array:
        vocabulary, codes, doc_indices = tokenize_clauses(texts)

        def is_in(words: Collection[str]) -> np.ndarray:
            return pc.is_in(vocabulary, pa.array(words, pa.string())).to_numpy(
                zero_copy_only=False
            )[codes]

        is_quote = is_in(self._words_for(QUOTE))
        quoted = _within_quotes(is_quote, _part_numbers(is_in([LINE_END]), doc_indices))
        clause_ids = _part_numbers(is_in(self._words_for(END)), doc_indices)
        bounds = run_bounds(clause_ids)
        strengths = self._insult_strengths(vocabulary)[codes]

        # Only run the automaton on clauses that contain an insult or both word classes required for a threat.
        threat_hits = (
            clause_ids[is_in(self._words_for(*symbols))]
            for symbols in ((FUTURE, WISH), (VIOLENCE, DEATH))
        )
        clause_counts = np.zeros(len(texts), np.int64)
        evidence = np.zeros(len(texts))
        for clause_id in np.union1d(
            clause_ids[strengths > 0], np.intersect1d(*threat_hits)
        ):
            span = bounds[clause_id] + np.flatnonzero(
                ~is_quote[bounds[clause_id] : bounds[clause_id + 1]]
            )
            weight = self._weigh(
                vocabulary.take(codes[span]).to_pylist(), strengths[span], quoted[span]
            )
            clause_counts[doc_indices[span[0]]] += weight > 0
            evidence[doc_indices[span[0]]] += weight
        is_word = pc.match_substring_regex(vocabulary, r"[\pL\pN]").to_numpy(
            zero_copy_only=False
        )[codes]
        word_counts = np.bincount(doc_indices[is_word], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [clause_counts, evidence, word_counts], ["clauses", "evidence", "words"]
        )

    def _weigh(
        self, words: list[str], strengths: np.ndarray, quoted: np.ndarray
    ) -> float:
        """Return a clause's weight. A quote opens or closes wherever `quoted` changes, even before the first word."""
        lexicon = max(
            self.lexicons,
            key=lambda candidate: sum(word in candidate for word in words),
        )
        tokens = zip(
            words,
            strengths.tolist(),
            np.diff(quoted, prepend=False).tolist(),
            strict=True,
        )
        symbols = (
            QUOTE * toggle + (INSULT if insult else lexicon.get(word, WORD))
            for word, insult, toggle in tokens
        )
        return self.grammar.weigh(
            "".join(symbols), strengths[strengths > 0].tolist(), THREAT_STRENGTH
        )

    def _words_for(self, *symbols: str) -> set[str]:
        """Return the words that any lexicon tags with at least one of `symbols`."""
        return {
            word
            for lexicon in self.lexicons
            for word, tags in lexicon.items()
            if set(tags) & set(symbols)
        }

    def _insult_strengths(self, words: pa.Array) -> np.ndarray:
        """Return the maximum strength over each word's stems. Closed-class words of any language score 0."""
        stems = pa.array(self.insults.keys(), pa.string())
        strengths = np.array([*self.insults.values(), 0.0])
        stem_indices = [
            pc.index_in(forms, stems).fill_null(len(stems)).to_numpy()
            for forms in extract_stems(words)
        ]
        closed_class_words = pa.array(
            {word for lexicon in self.lexicons for word in lexicon}
        )
        return np.where(
            pc.is_in(words, closed_class_words),
            0.0,
            strengths[np.stack(stem_indices)].max(axis=0),
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = 10_000
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `sample_size` documents per label are sampled by id hash and used without truncation. Null labels and ids
    are dropped, and examples are deduplicated by text and label. An id with both labels is an example of each.
    Unless both labels have examples, no insults are learned and only threats match.
    """
    labels = (
        labels.select("doc_id", (col("toxic") == 1).alias("toxic")).dropna().distinct()
    )
    label_counts = {False: 0, True: 0} | dict(labels.groupBy("toxic").count().collect())
    sampled_labels = union_by_name(
        labels.filter(
            (col("toxic") == label)
            & (pmod(xxhash64("doc_id"), lit(max(total, 1))) < sample_size)
        )
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
        for label, total in label_counts.items()
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with scratch_folder(documents.sparkSession) as scratch:
        sample = materialize(labelled.select("text", "toxic").distinct(), scratch)
        model = ToxicityModel(fit_insult_lexicon(sample))
        matched = sample.select("toxic", model.matches("text").alias("matches"))
        examples = matched.select("toxic", *_build_features(col("matches"))).toArrow()

    is_toxic, *features = (column.to_numpy() for column in examples.columns)
    class_weights = {
        label: max(1, total / sample_size) for label, total in label_counts.items()
    }
    weights = np.where(is_toxic, class_weights[True], class_weights[False]) / max(
        class_weights.values()
    )
    return replace(
        model,
        curve=_fit_logistic_regression(np.column_stack(features), is_toxic, weights),
    )


def _part_numbers(is_last: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Assign each token a zero-based segment id. A segment ends at an `is_last` token or at the end of its text."""
    return np.cumsum(np.roll(is_last, 1) | (np.diff(doc_indices, prepend=-1) != 0)) - 1


def _within_quotes(is_quote: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens between paired quotation marks on a line. An unpaired final mark is ignored."""
    quote_indices = np.flatnonzero(is_quote)
    bounds = run_bounds(line_ids[quote_indices])
    paired = quote_indices[concat_ranges(bounds[:-1], np.diff(bounds) // 2 * 2)]
    return np.cumsum(np.bincount(paired, minlength=len(is_quote))) % 2 == 1


def _build_features(matches: Column) -> list[Column]:
    return [
        lit(1.0),
        log1p(matches["evidence"]),
        log1p(matches["words"] / LONG_TEXT_WORDS),
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a weighted logistic regression, regularised towards the prior, using damped Newton steps."""
    coefs = np.array(PRIOR_COEFFICIENTS)
    penalty = np.diag(PRIOR_WEIGHTS)
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (weights * (predicted - labels)) + penalty @ (
            coefs - PRIOR_COEFFICIENTS
        )
        step = np.linalg.solve(
            (features.T * weights * predicted * (1 - predicted)) @ features + penalty,
            gradient,
        )
        coefs -= step / max(1, 2 * np.abs(step).max())
    return tuple(coefs.round(9).tolist())
