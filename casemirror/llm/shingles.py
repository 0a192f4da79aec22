"""Represent texts as TF-IDF weighted sets of word shingles, using corpus-wide document frequencies.

A corpus has about as many distinct shingles as words: too many to broadcast, and expensive to shuffle as one row each.
Instead, texts are partitioned into blocks and shingle hashes into as many ranges. Each block sends every range one
packed row of its distinct shingles and their counts. The range sums the counts and responds only for shingles that
occur in multiple texts. A block emits each shingle once, however frequent it is.

With many blocks, those rows would hold barely one shingle each, so each sender is limited to `FAN_OUT` receivers.
Above that limit, counts are routed through relay nodes, which aggregate their input and later propagate the responses
back.

The more near duplicates a text has, the more frequent its shingles become, while each duplicate's edits stay rare.
Plain TF-IDF would therefore make duplicates less similar as their cluster grows. To prevent this, each shingle's IDF is
capped at a value typical of its text. More frequent phrases, such as boilerplate, are still down-weighted.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from casemirror.llm.batches import (
    to_binary_array,
    distinct_pairs,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    iter_slices,
    split_words,
)

BLOCK_BYTES = 6 << 20

# With this many receivers, a block's rows still hold about a hundred shingles each.
FAN_OUT = 8_192

# Within a range, shingles are keyed by this many low bytes of their 64-bit hash. About one in a million collides,
# which affects its document frequency but not its identity.
COUNTED_BYTES = 5

COUNTS_SCHEMA = "receiver long, sender long, first long, hashes binary, texts array<{}>"
RESPONSE_SCHEMA = "asker long, shingles array<int>, totals array<long>"

# Relative tolerance for comparing sums of weights.
TOLERANCE = 1e-12

# An anchor's IDF may exceed its text's cap by this much, so that near duplicates select from the same shingles.
ANCHOR_SLACK = 0.5


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31


class _Hop(NamedTuple):
    """One routing step towards the hash ranges. Node ids are base `fan`; a hop sets the digit of place value `stride`."""

    n_ranges: int
    fan: int
    stride: int

    @classmethod
    def first(cls, n_blocks: int) -> "_Hop":
        n_hops = max(1, math.ceil(math.log(n_blocks, FAN_OUT)))
        fan_out = next(
            base for base in range(1, n_blocks + 1) if base**n_hops >= n_blocks
        )
        return cls(fan_out**n_hops, fan_out, fan_out ** (n_hops - 1))

    @property
    def hash_bytes(self) -> int:
        """Number of bytes sent per hash. Relays need the full hash to determine its range."""
        return COUNTED_BYTES if self.stride == 1 else 8

    def send(self, sender: int, hashes: np.ndarray, doc_freqs: np.ndarray) -> pa.Table:
        """Pack sorted hashes and their counts into one row per `receiver`; `first` is the row's offset in `hashes`."""
        range_ids = ((hashes >> 32) * np.uint64(self.n_ranges) >> 32).astype(np.int64)
        receivers = (
            sender
            + (range_ids // self.stride % self.fan - sender // self.stride % self.fan)
            * self.stride
        )
        bounds = run_bounds(receivers)
        low_bytes = (
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.hash_bytes]
        )
        return pa.table(
            {
                "receiver": receivers[bounds[:-1]],
                "sender": np.full(len(bounds) - 1, sender),
                "first": bounds[:-1],
                "hashes": to_binary_array(low_bytes.ravel(), bounds * self.hash_bytes),
                "texts": to_list_array(doc_freqs, bounds),
            }
        )

    def merge(self, counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate a node's input into distinct hashes, their summed counts, and each entry's index into them."""
        padded = np.zeros(
            (len(doc_freqs := flatten_lists(counts["texts"])[0]), 8), np.uint8
        )
        padded[:, : self.hash_bytes] = flatten_bytes(counts["hashes"])[0].reshape(
            -1, self.hash_bytes
        )
        hashes, codes = np.unique(padded.view("<u8").ravel(), return_inverse=True)
        return hashes, np.bincount(codes, doc_freqs).astype(np.int64), codes


def weighted_shingles(
    texts: DataFrame,
    n_texts: int,
    text_bytes: int,
    shingle_size: int,
    least_shared: float,
    extend: Callable[[pa.Table], pa.Table],
    extension: str,
) -> DataFrame:
    """Compute weighted shingles for distinct texts that share at least `least_shared` of their weight with others.

    `texts` has columns `id`, `text` and `fingerprint`, and holds `n_texts` distinct texts totalling `text_bytes`.
    Texts are lower-cased and split on whitespace. A text with fewer than `shingle_size` words is a single shingle.
    A shingle's weight is its count in the text times its IDF, 1 + ln((1 + `n_texts`) / (1 + df)), where df is the
    number of distinct texts containing it. IDF is capped per text at the mean of the third quarter of its shingles,
    sorted by ascending IDF.

    Returns each text's minimum `id`, its shared `shingles` and their `weights`, its `shared` and `total` weight, and
    its `anchor`: the smallest shared shingle hash whose IDF is at most `ANCHOR_SLACK` above the cap.
    `extend` appends the columns declared in `extension` to each block's rows, avoiding a second Python worker per task.
    """
    n_blocks = max(
        text_bytes // BLOCK_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    hashed = texts.mapInArrow(_hash_words, "id long, fingerprint binary, words binary")
    partitioned = hashed.withColumn(
        "block", pmod(xxhash64("fingerprint"), lit(n_blocks))
    ).repartition("block")

    def group_by_block():
        return (
            partitioned.groupBy("block", "fingerprint", "words")
            .agg(F.min("id").alias("id"))
            .groupBy("block")
        )

    hop = _Hop.first(n_blocks)
    counts = group_by_block().applyInArrow(
        lambda block: _count_in_block(block, shingle_size, hop),
        COUNTS_SCHEMA.format("int"),
    )
    cogrouped = group_by_block().cogroup(
        _lookup_document_frequencies(counts, hop).groupBy("asker")
    )
    return cogrouped.applyInArrow(
        lambda block, responses: extend(
            _compute_block_weights(
                block, responses, shingle_size, n_texts, least_shared
            )
        ),
        f"id long, shingles array<long>, weights array<double>, shared double, total double, anchor long, {extension}",
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by fingerprint and encode each text as the 32-bit hashes of its words."""
    for batch in batches:
        batch = batch.sort_by("id")
        batch = batch.take(
            pc.index_in(batch["fingerprint"].unique(), batch["fingerprint"])
        )
        for row_slice in iter_slices(batch["text"]):
            rows = batch[row_slice]
            vocabulary, codes, text_idx = split_words(pc.utf8_lower(rows["text"]))
            word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, word_bytes), "<u4", len(word_bytes)
            )
            words = to_binary_array(
                hashes[codes],
                4 * lengths_to_offsets(np.bincount(text_idx, minlength=len(rows))),
            )
            yield pa.record_batch(
                {"id": rows["id"], "fingerprint": rows["fingerprint"], "words": words}
            )


def _extract_shingles(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingle hashes, plus the hash index and text index of each occurrence."""
    data, offsets = flatten_bytes(block["words"])
    words = np.append(data.view("<u4"), np.zeros(shingle_size, "<u4"))
    offsets = offsets // 4
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1], counts)
    text_idx = np.repeat(np.arange(len(block), dtype=np.int32), counts)
    text_lengths = np.repeat(lengths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for pos in range(shingle_size):
        hashes = mix_hashes(hashes + words[starts + pos] * (pos < text_lengths) + 1)
    return *np.unique(hashes, return_inverse=True), text_idx


def _count_in_block(block: pa.Table, shingle_size: int, hop: _Hop) -> pa.Table:
    hashes, codes, text_idx = _extract_shingles(block, shingle_size)
    return hop.send(
        block["block"][0].as_py(),
        hashes,
        np.bincount(distinct_pairs(codes, text_idx)[0]).astype(np.int32),
    )


def _lookup_document_frequencies(counts: DataFrame, hop: _Hop) -> DataFrame:
    """Return, per sender, the local indices and document frequencies of its shingles that occur in multiple texts."""
    if hop.stride == 1:
        return counts.groupBy("receiver").applyInArrow(
            lambda rows: _build_frequency_response(rows, *hop.merge(rows)[1:]),
            RESPONSE_SCHEMA,
        )
    next_hop = hop._replace(stride=hop.stride // hop.fan)

    def relay_counts(rows: pa.Table) -> pa.Table:
        return next_hop.send(rows["receiver"][0].as_py(), *hop.merge(rows)[:2])

    def relay_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        _, totals, codes = hop.merge(rows)
        totals[flatten_lists(responses["shingles"])[0]] = flatten_lists(
            responses["totals"]
        )[0]
        return _build_frequency_response(rows, totals, codes)

    next_responses = _lookup_document_frequencies(
        counts.groupBy("receiver").applyInArrow(
            relay_counts, COUNTS_SCHEMA.format("long")
        ),
        next_hop,
    )
    received = counts.toDF(*counts.columns).groupBy("receiver")
    return received.cogroup(next_responses.groupBy("asker")).applyInArrow(
        relay_responses, RESPONSE_SCHEMA
    )


def _build_frequency_response(
    counts: pa.Table, totals: np.ndarray, codes: np.ndarray
) -> pa.Table:
    offsets = lengths_to_offsets(pc.list_value_length(counts["texts"]).to_numpy())
    shared_idx = np.flatnonzero(totals[codes] > 1)
    positions = concat_ranges(counts["first"].to_numpy(), np.diff(offsets))[
        shared_idx
    ].astype(np.int32)
    bounds = np.searchsorted(shared_idx, offsets)
    responses = {
        "shingles": to_list_array(positions, bounds),
        "totals": to_list_array(totals[codes[shared_idx]], bounds),
    }
    return pa.table({"asker": counts["sender"], **responses}).filter(
        np.diff(bounds) > 0
    )


def _smoothed_idf(doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
    return 1 + np.log((1 + n_texts) / (1 + doc_freqs))


def _compute_idf_caps(
    doc_freqs: np.ndarray, text_idx: np.ndarray, n_block_texts: int, n_texts: int
) -> np.ndarray:
    """Compute each text's IDF cap from the document frequency and text index of every shingle occurrence.

    Unlike a single quantile, a mean over a quarter of the shingles is stable between texts that differ in a few words.
    """
    lengths = np.bincount(text_idx, minlength=n_block_texts)
    radix = doc_freqs.max(initial=0) + 1
    sorted_keys = np.sort(text_idx * radix + doc_freqs)
    sizes = (lengths + 1) // 2 - lengths // 4
    text_idx, doc_freqs = np.divmod(
        sorted_keys[
            concat_ranges(lengths_to_offsets(lengths)[:-1] + lengths // 4, sizes)
        ],
        radix,
    )
    return np.bincount(
        text_idx, _smoothed_idf(doc_freqs, n_texts), n_block_texts
    ) / np.maximum(sizes, 1)


def _compute_block_weights(
    block: pa.Table,
    responses: pa.Table,
    shingle_size: int,
    n_texts: int,
    least_shared: float,
) -> pa.Table:
    hashes, codes, text_idx = _extract_shingles(block, shingle_size)
    doc_freqs = np.ones(len(hashes), np.int64)
    doc_freqs[flatten_lists(responses["shingles"])[0]] = flatten_lists(
        responses["totals"]
    )[0]
    idf = _smoothed_idf(doc_freqs, n_texts)
    idf_caps = _compute_idf_caps(doc_freqs[codes], text_idx, len(block), n_texts)
    total_weight = np.bincount(
        text_idx, np.minimum(idf[codes], idf_caps[text_idx]), len(block)
    ).astype(float)
    is_shared = doc_freqs[codes] > 1
    codes = codes[is_shared]
    text_idx = text_idx[is_shared]
    shared_weight = np.bincount(
        text_idx, np.minimum(idf[codes], idf_caps[text_idx]), len(block)
    ).astype(float)
    is_selected = (total_weight > 0) & (
        shared_weight >= (least_shared - TOLERANCE) * total_weight
    )

    occurrence_keys = np.sort(
        (text_idx.astype(np.int64) << 32 | codes)[is_selected[text_idx]]
    )
    bounds = run_bounds(occurrence_keys)
    text_idx, codes = np.divmod(occurrence_keys[bounds[:-1]], 1 << 32)
    offsets = lengths_to_offsets(
        np.bincount(text_idx, minlength=len(block))[is_selected]
    )
    shingles = hashes[codes].view(np.int64)
    is_anchor_candidate = idf[codes] <= idf_caps[text_idx] + ANCHOR_SLACK
    anchors = np.full(len(block), np.iinfo(np.int64).max)
    np.minimum.at(anchors, text_idx[is_anchor_candidate], shingles[is_anchor_candidate])
    return pa.table(
        {
            "id": block["id"].to_numpy()[is_selected],
            "shingles": to_list_array(shingles, offsets),
            "weights": to_list_array(
                np.diff(bounds) * np.minimum(idf[codes], idf_caps[text_idx]), offsets
            ),
            "shared": shared_weight[is_selected],
            "total": total_weight[is_selected],
            "anchor": anchors[is_selected],
        }
    )
