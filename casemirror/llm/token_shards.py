"""Store a tokenised corpus on disk as one wavelet matrix per shard.

A shard holds consecutive whole documents in id order. Each is a compressed single-row Parquet file in `shards/`
containing the bit planes of its token ids and the ids and offsets of its documents. The same file supports document
reads, random token access, and token count and locate queries. `starts/` stores each shard's global token offset.
Spark writes the files, so task retries leave no duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from casemirror.files import escape_glob
from casemirror.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    iter_slices,
)
from casemirror.llm.token_ids import WordwiseEncoder, validate_byte_level_tokenizer
from casemirror.llm.wavelet import WaveletMatrix, build_bit_planes
from casemirror.operators.running import with_running_totals
from casemirror.scratch import scratch_folder

SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "planes": pa.list_(pa.binary()),
    }
)

# Target bytes of text to sort and encode per task. Larger tasks get more hits in the encoder's word cache.
TASK_BYTES = 64 << 20


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: Path | str,
    end_id: int = 0,
    shard_tokens: int = 4_000_000,
) -> "TokenShards":
    """Tokenise each `text` in full, append `end_id`, and write the ids in `doc_id` order to the new directory `path`.

    A shard is flushed once it reaches `shard_tokens`; documents are never split. A null or empty text encodes to
    just `end_id`. Every row is a document: null ids sort first, and rows with duplicate ids are ordered by text.
    Other columns are ignored, and an empty DataFrame produces no shards.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_byte_level_tokenizer(tokenizer_json)
    rows = documents.select(col("doc_id").cast("long"), "text")
    text_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        text_bytes // TASK_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    ordered = rows.repartitionByRange(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = ordered.withColumn("part", spark_partition_id()).mapInArrow(
        lambda batches: _build_shards(batches, tokenizer_json, end_id, shard_tokens),
        from_arrow_schema(SHARD_SCHEMA),
    )
    shards.write.option("maxRecordsPerFile", 1).parquet(
        f"{path}/shards", compression="zstd"
    )

    reader = TokenShards(spark, path)
    with scratch_folder(spark) as scratch:
        sizes = reader.shards().select("shard", "n_tokens")
        with_running_totals(
            sizes, ["shard"], scratch, shard_start="n_tokens"
        ).write.parquet(f"{path}/starts")
    return reader


class _EncodedDocuments(NamedTuple):
    """Consecutive documents with their token counts and concatenated token ids."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    ids: np.ndarray


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Encode a partition into shards, numbered by partition id and local index to preserve document order."""
    encoder = WordwiseEncoder(tokenizer_json)
    max_token_id = max(encoder.greatest_id, end_id)
    buffer, base_shard_id, n_flushed = [], 0, 0
    for batch in batches:
        base_shard_id = batch["part"][0].as_py() << 32
        for rows in iter_slices(batch["text"], min(SLICE_BYTES, shard_tokens)):
            ids, offsets = encoder.encode(batch["text"][rows])
            terminated_ids = np.insert(
                ids.astype(np.min_scalar_type(max_token_id)), offsets[1:], end_id
            )
            buffer.append(
                _EncodedDocuments(
                    batch["doc_id"][rows].to_pylist(),
                    np.diff(offsets) + 1,
                    terminated_ids,
                )
            )
            if sum(len(chunk.ids) for chunk in buffer) >= shard_tokens:
                yield _shard_row(
                    base_shard_id + n_flushed, buffer, max_token_id.bit_length()
                )
                buffer, n_flushed = [], n_flushed + 1
    if buffer:
        yield _shard_row(base_shard_id + n_flushed, buffer, max_token_id.bit_length())


def _shard_row(
    shard_id: int, chunks: Sequence[_EncodedDocuments], levels: int
) -> pa.RecordBatch:
    ids = np.concatenate([chunk.ids for chunk in chunks])
    doc_ids = [doc_id for chunk in chunks for doc_id in chunk.doc_ids]
    offsets = lengths_to_offsets(np.concatenate([chunk.lengths for chunk in chunks]))
    return pa.record_batch(
        [[shard_id], [len(ids)], [doc_ids], [offsets], [build_bit_planes(ids, levels)]],
        schema=SHARD_SCHEMA,
    )


class _Shard(NamedTuple):
    """A deserialised shard within a task."""

    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Reader for the output of `write_token_shards`. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, escape_glob(path)

    def shards(self) -> DataFrame:
        """Return the raw shard rows."""
        return self._spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).parquet(
            f"{self._path}/shards"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian uint32)."""

        def unpack_documents(shard: _Shard) -> dict:
            ids = to_binary_array(
                shard.matrix.values().astype("<u4"), 4 * shard.offsets
            )
            starts = shard.offsets[:-1]
            lengths = np.diff(shard.offsets)
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": ids,
            }

        unpacked = _map_shards(
            self.shards(),
            unpack_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )
        return self._in_corpus(unpacked, "start")

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return each `position` and `token` in the range [start, end). Only overlapping shards are read."""
        overlaps = (col("shard_start") < end) & (
            col("shard_start") + col("n_tokens") > start
        )
        shard_starts = dict(
            self._starts().where(overlaps).select("shard", "shard_start").collect()
        )

        def read_tokens(shard: _Shard) -> dict:
            shard_start = shard_starts[shard.number]
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.matrix.size)
            )
            return {
                "position": positions + shard_start,
                "token": shard.matrix.access(positions),
            }

        overlapping_shards = self.shards().where(col("shard").isin(list(shard_starts)))
        return _map_shards(
            overlapping_shards, read_tokens, "position long, token long"
        ).drop("shard")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the number of `occurrences` of each requested `token`."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> dict:
            token_counts = [shard.matrix.count(token) for token in tokens]
            return {
                "token": np.array(tokens, np.int64),
                "found": np.array(token_counts, np.int64),
            }

        shard_counts = _map_shards(
            self.shards(), count_tokens, "token long, found long"
        )
        return shard_counts.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the `doc_id`, in-document `offset` and global `position` of each occurrence of `token`."""

        def locate_token(shard: _Shard) -> dict:
            positions = shard.matrix.locate(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            offsets = positions - shard.offsets[doc_indices]
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
                "position": positions,
            }

        matches = _map_shards(
            self.shards(), locate_token, "doc_id long, offset long, position long"
        )
        return self._in_corpus(matches, "position")

    def _starts(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/starts")

    def _in_corpus(self, df: DataFrame, position_col: str) -> DataFrame:
        """Convert `position_col` from a shard-local position to a global one."""
        joined = df.join(self._starts().select("shard", "shard_start"), "shard", "left")
        return joined.withColumn(
            position_col, col(position_col) + col("shard_start")
        ).drop("shard", "shard_start")


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    """Apply `func` to each shard and append a `shard` column to its output."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, size, doc_ids, offsets, planes in zip(
                *batch.columns, strict=True
            ):
                matrix = WaveletMatrix(planes.as_py(), size.as_py())
                shard = _Shard(
                    shard_id.as_py(), doc_ids.values, offsets.values.to_numpy(), matrix
                )
                rows = pa.record_batch(func(shard))
                yield rows.append_column("shard", pa.repeat(shard_id, len(rows)))

    return shards.mapInArrow(process_batches, f"{schema}, shard long")
