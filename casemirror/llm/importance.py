"""Select documents that resemble a target dataset by importance resampling (Xie et al., NeurIPS 2023).

The corpus and the target are each reduced to a histogram of hashed word n-grams (see `hashed_features`) over all their
texts. Each bucket gets the log ratio of its target and corpus probabilities, and a document's weight is the mean log
ratio of its features. Taking the top weights after adding Gumbel noise samples without replacement. Each text is
tokenized once: its buckets are materialized and reused for both the histogram and the weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from casemirror.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    rebatch_by_bytes,
    iter_slices,
)
from casemirror.llm.hashed_features import hashed_features
from casemirror.operators.running import with_running_totals
from casemirror.scratch import materialize, scratch_folder

# Fixed-point scale for log ratios, weights and scores, so that results do not depend on summation order.
SCALE = 1_000


@dataclass(frozen=True)
class ResamplingSettings:
    """Hash n-grams of up to `longest_run` words into `buckets`. Sample `percent` of texts with `least_words` or more."""

    longest_run: int = 2
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 25
    seed: int = 7

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest little-endian dtype that can store a bucket index."""
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")


def importance_ranks(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_features`, `weight`, `score`, 1-based `rank` (null unless sampled) and `n_words`.

    Both inputs have a `text` column, which is never truncated; other columns are ignored. A null or empty text has no
    features and weight 0. Ties go to the smaller id. Duplicate rows all count and get consecutive ranks. A row with a
    null id is counted and weighted, but has no score and is excluded from sampling. An empty target is treated as a
    uniform distribution over buckets, and an empty corpus returns no rows.
    """
    with scratch_folder(documents.sparkSession) as scratch:
        corpus_features = materialize(
            _extract_features(
                documents.select(col("doc_id").cast("long"), "text"), settings
            ),
            scratch,
        )
        target_features = _extract_features(
            target.select(lit(None).cast("long").alias("doc_id"), "text"), settings
        )
        weight = _mean_log_ratio(
            bucket_log_ratios(
                _histogram(corpus_features, settings),
                _histogram(target_features, settings),
            ),
            settings,
        )
        weighted = corpus_features.select(
            "doc_id", "n_features", weight.alias("weight"), "n_words"
        )
        scored = materialize(
            weighted.withColumn("score", col("weight") + _gumbel_noise(settings.seed)),
            scratch,
        )

        is_eligible = col("doc_id").isNotNull() & (
            col("n_words") >= settings.least_words
        )
        sample_size = settings.percent * scored.filter(is_eligible).count() // 100
        flagged = scored.withColumn("competing", is_eligible.cast("long"))
        ranked = with_running_totals(
            flagged, [desc("score"), "doc_id"], scratch, ahead="competing"
        )
        rank = when(is_eligible & (col("ahead") < sample_size), col("ahead") + 1)
        return materialize(
            ranked.select(
                "doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words"
            )
        )


def resample(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows whose id is sampled by `importance_ranks`, with all their columns."""
    sampled_ids = (
        importance_ranks(documents, target, settings)
        .dropna(subset="rank")
        .select("doc_id")
    )
    return documents.join(sampled_ids, "doc_id", "left_semi")


def bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the scaled log ratio of target to corpus probability for each bucket, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus, target)
    )
    return np.floor(
        SCALE * np.log((target + 1) * corpus_total / ((corpus + 1) * target_total))
    ).astype(np.int64)


def _extract_features(texts: DataFrame, settings: ResamplingSettings) -> DataFrame:
    def hash_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], 1 << 20):
                n_words, n_features, buckets = hashed_features(
                    batch["text"][chunk], settings.longest_run, settings.buckets
                )
                buckets = buckets.astype(settings.bucket_type)
                packed = to_binary_array(
                    buckets, buckets.itemsize * lengths_to_offsets(n_features)
                )
                columns = {
                    "n_words": n_words,
                    "n_features": n_features,
                    "buckets": packed,
                }
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **columns})

    return texts.mapInArrow(
        hash_features, "doc_id long, n_words long, n_features long, buckets binary"
    )


def _histogram(features: DataFrame, settings: ResamplingSettings) -> np.ndarray:
    """Count the features in each bucket. Tasks pre-aggregate, so even a hot bucket produces only one row per task."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.buckets, np.int64)
        for packed in rebatch_by_bytes(batch["buckets"] for batch in batches):
            counts += np.bincount(
                flatten_bytes(packed)[0].view(settings.bucket_type),
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
        )

    partial_counts = features.select("buckets").mapInArrow(
        count_buckets, "bucket long, features long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("features").toArrow().columns
    histogram = np.zeros(settings.buckets, np.int64)
    histogram[buckets.to_numpy()] = totals.to_numpy()
    return histogram


def _mean_log_ratio(log_ratios: np.ndarray, settings: ResamplingSettings) -> Column:
    @arrow_udf("long")
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in rebatch_by_bytes(batches):
            data, byte_offsets = flatten_bytes(packed)
            feature_offsets = byte_offsets // settings.bucket_type.itemsize
            sums = np.diff(
                lengths_to_offsets(log_ratios[data.view(settings.bucket_type)])[
                    feature_offsets
                ]
            )
            yield pa.array(sums // np.maximum(np.diff(feature_offsets), 1))

    return compute_weights("buckets")


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and id, so it is deterministic across runs and task retries."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-SCALE * ln(-ln(uniform)))
