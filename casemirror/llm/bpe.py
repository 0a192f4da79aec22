"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import re
from collections.abc import Iterator
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from casemirror.llm.batches import rebatch_by_bytes
from casemirror.llm.vocabulary import read_ranks

# Pre-tokenization pattern used by the public byte-level vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No SPLIT_PATTERN match or lookahead crosses the start of a whitespace run, so it is safe to split there.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])")

# Characters that SPLIT_PATTERN treats as whitespace: those with the Unicode White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Matches a long whitespace run as SPLIT_PATTERN does: the whole run, minus its last character if a word follows.
LONG_WHITESPACE_RUN = re.compile(
    f"(?<![{WHITE_SPACE}])([{WHITE_SPACE}]{{1000,}})(?![^{WHITE_SPACE}])"
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Keep batches small, because Python lists of token ids use many times more memory than the source text.
BATCH_BYTES = 1 << 19


class BytePairCodec:
    """Column functions for converting between text and token ids. Special tokens are treated as ordinary text.

    Text longer than `part_length` characters is encoded in chunks, producing the same ids as encoding it whole.
    Each value is processed independently, so duplicate rows, other columns and empty DataFrames have no effect.
    """

    def __init__(self, rank_file: Path | str, part_length: int = 50_000):
        self._ranks = read_ranks(rank_file)
        self._part_length = part_length

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids. Null or empty text produces an empty array."""

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(ids, TOKEN_IDS_TYPE) for ids in self._encode_batches(batches)
            )

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may contain partial characters. Null input returns null.

        Decoding fails if an id is not in the vocabulary.
        """

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = self._encoding(SPLIT_PATTERN).decode_bytes
            for batch in batches:
                decoded = [
                    decode(row.values.to_numpy().tolist()) if row.is_valid else None
                    for row in batch
                ]
                yield pa.array(decoded, pa.binary())

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text into a struct of `ids` and `decoded` bytes, using one Python worker instead of two."""

        @arrow_udf("struct<ids: array<int>, decoded: binary>")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = self._encoding(SPLIT_PATTERN).decode_bytes
            for ids in self._encode_batches(batches):
                fields = [
                    pa.array(ids, TOKEN_IDS_TYPE),
                    pa.array(map(decode, ids), pa.binary()),
                ]
                yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return bpe_round_trip(text)

    def _encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[list[list[int]]]:
        text_encoding = self._encoding(SPLIT_PATTERN)
        whitespace_encoding = self._encoding(r"(?s).+")
        for texts in rebatch_by_bytes(batches, BATCH_BYTES):
            yield [
                self._ids(text or "", text_encoding, whitespace_encoding)
                for text in texts.to_pylist()
            ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _ids(
        self,
        text: str,
        text_encoding: tiktoken.Encoding,
        whitespace_encoding: tiktoken.Encoding,
    ) -> list[int]:
        """Encode text with tiktoken's pre-tokenizer, except for long whitespace runs, which overflow its regex engine."""
        if len(text) <= self._part_length:
            return text_encoding.encode_ordinary(text)
        ids = []
        for chunk in split_at_safe_boundaries(text, self._part_length):
            for encoding, segment in zip(
                cycle((text_encoding, whitespace_encoding)),
                LONG_WHITESPACE_RUN.split(chunk),
            ):
                ids += encoding.encode_ordinary(segment)
        return ids


def split_at_safe_boundaries(text: str, min_length: int) -> Iterator[str]:
    """Split text into chunks, ending each at the first safe boundary after `min_length` characters."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + min_length):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
