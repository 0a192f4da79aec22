"""Pack documents into training sequences without splitting those that fit (Ding et al., ICML 2024).

Tasks tokenize the documents and split them into chunks ("pieces"), and Spark counts the chunks of each length. That
histogram has at most `capacity` rows and is all `linear_grouping` needs to plan the whole corpus at once. A distributed
prefix sum then numbers the chunks of each length, and each number maps to a slot in the plan.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from casemirror.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from casemirror.llm.linear_grouping import Layout, plan_layouts
from casemirror.llm.token_ids import WordwiseEncoder, validate_byte_level_tokenizer
from casemirror.operators.hot_keys import HotKeys
from casemirror.operators.joins import skew_join
from casemirror.operators.running import with_running_aggregate
from casemirror.scratch import materialize
from casemirror.session import shuffle_partitions
from casemirror.sources.tables import literal_rows

# Chunks of each length are numbered in this many blocks per task, so even the most common length causes no skew.
BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing chunks into sequences of up to `capacity` tokens.

    Chunks longer than `small_share` of the capacity are rounded to at most `groups` distinct sizes. Rounding costs at
    most one extra sequence per `groups` large chunks.
    """

    capacity: int = 1024
    small_share: float = 0.25
    groups: int = 512


def pack_documents(
    documents: DataFrame,
    tokenizer_file: Path | str,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, token `ids` as little-endian 32-bit integers, and ordered `pieces`.

    Each entry in `pieces` has the chunk's `offset`, `length`, `doc_id` and `start` within that document. See
    `tokenize_and_chunk` for edge cases.
    """
    placed = place_pieces(
        tokenize_and_chunk(documents, tokenizer_file, end_id, settings.capacity),
        settings,
    )
    chunk = struct(struct("offset", "length", "doc_id", "start").alias("origin"), "ids")
    sequences = placed.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("held")
    )
    token_ids = aggregate(
        "held.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("held.origin").alias("pieces")
    )


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: Path | str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split the result into chunks of `capacity` tokens.

    Only a document's first chunk can be shorter. Returns `doc_id`, a 0-based `piece` index, the chunk's `start` in the
    document, its `length`, and its token `ids` as little-endian 32-bit integers. Null or empty text yields only
    `end_id`, and long text is never truncated. Every row is treated as a document, including duplicates and rows with
    a null id. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_byte_level_tokenizer(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(tokenizer_json)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(token_ids.astype("<u4"), offsets[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def place_pieces(
    chunks: DataFrame,
    settings: PackingSettings = PackingSettings(),
    folder: str | None = None,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, based on its `length`.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are interchangeable, and duplicate
    rows each get their own slot. Existing `sequence_id` and `offset` columns are replaced; other columns pass through.
    Raises `ValueError` if a length is null or not between 1 and the capacity. The result reads from a copy of the
    chunks materialized in `folder`.
    """
    spark = chunks.sparkSession
    row = struct("*").alias("row")
    rows = chunks.drop("sequence_id", "offset").select(
        row, "length", monotonically_increasing_id().alias("serial")
    )
    materialized = materialize(rows, folder)
    histogram = dict(
        materialized.groupBy("length").count().coalesce(1).take(settings.capacity + 1)
    )
    if not histogram.keys() <= set(range(1, settings.capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {settings.capacity}.")
    layouts = plan_layouts(
        histogram,
        settings.capacity,
        int(settings.small_share * settings.capacity),
        settings.groups,
    )
    schema = "length long, first long, end long, times long, first_sequence long, first_offset long"
    slot_ranges = literal_rows(spark, _places(layouts), schema)

    block = pmod(xxhash64("serial"), lit(BLOCKS_PER_TASK * shuffle_partitions(spark)))
    salted = materialized.withColumns({"block": block, "one": lit(1)})
    numbered = with_running_aggregate(
        salted, "number", F.sum, "one", ["block", "serial"], ["length"]
    ).fillna(0, ["number"])
    candidates = skew_join(
        numbered,
        slot_ranges,
        ["length"],
        by="serial",
        hot=HotKeys(materialized, "length"),
    )
    index_in_range = col("number") - col("first")
    index_in_sequence = index_in_range % col("times")
    return candidates.filter(
        (index_in_range >= 0) & (col("number") < col("end"))
    ).select(
        "row.*",
        (col("first_sequence") + expr("(number - first) div times")).alias(
            "sequence_id"
        ),
        (col("first_offset") + index_in_sequence * col("length")).alias("offset"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Build a batch of chunks from the concatenated `token_ids` of documents with the given token counts."""
    counts = (sizes - 1) // capacity + 1
    doc_index = np.repeat(np.arange(len(sizes)), counts)
    chunk_index = concat_ranges(np.zeros_like(counts), counts)
    end = sizes[doc_index] - (counts[doc_index] - 1 - chunk_index) * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(
                token_ids, token_ids.itemsize * lengths_to_offsets(length)
            ),
        }
    )


def _places(layouts: Iterable[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a slot range per layout and length, covering chunks numbered [`first`, `end`) at `times` per sequence."""
    placed, first_sequence = Counter(), 0
    for length_counts, n_sequences in layouts:
        offset = 0
        for length, count in length_counts.items():
            yield length, placed[length], placed[
                length
            ] + count * n_sequences, count, first_sequence, offset
            placed[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
