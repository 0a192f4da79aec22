"""Arrow and NumPy helpers for processing a batch of rows within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, to bound memory use. A longer text is never split.
SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in input order: word `i` is `vocabulary[codes[i]]` and belongs to text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace and dictionary-encode the words, so each distinct word needs processing only once."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    non_empty = (byte_lengths(words.dictionary) > 0)[codes]
    return TokenizedTexts(
        words.dictionary,
        codes[non_empty],
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, along with their offsets."""
    values = combine_chunks(values.cast(pa.large_binary()))
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the data. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of non-null numeric lists, along with their offsets."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (slice(start, end) for start, end in pairwise(run_bounds(values).tolist()))


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of 31-bit indices, in ascending order."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[run_bounds(packed)[:-1]]
    return packed >> 32, packed & 0xFFFFFFFF


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string column, each covering about `target_bytes` bytes."""
    return iter_runs(np.cumsum(byte_lengths(values)) // target_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split string arrays into batches of about `target_bytes` bytes."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch, target_bytes)
    )
