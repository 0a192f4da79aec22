"""Feature hashing of word n-grams with CRC-32.

A regex pre-tokenizer from the tokenizers library, which needs no training, finds the words and their offsets. An
n-gram is a window over consecutive offset pairs. Its checksum is computed incrementally from that of the (n-1)-gram,
so the n-gram string is never built.
"""

import zlib
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from casemirror.llm.batches import flatten_bytes

# Word separators: all ASCII characters except digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATOR_BYTES = [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]

# The splitter uses many times its input size in memory, so text is chunked to about this size at word boundaries.
PART_BYTES = 4_096

# Checksums are vectorised for words of up to this many bytes. The few longer words are processed individually.
SHORT_WORD_BYTES = 48

# CRC-32 lookup table: the result of feeding each byte into an all-zero register.
CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)


def hashed_features(
    texts: pa.Array, max_ngram: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and feature counts per text, and a flat array of all feature buckets in text order.

    A-Z are lower-cased, and null is treated as empty. The features are all n-grams of 1 to `max_ngram` words, joined
    by a single space. A feature's bucket is the CRC-32 of its UTF-8 bytes modulo `n_buckets`.
    """
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts.fill_null("")))
    starts, ends = word_offsets(data, text_offsets)
    first_word_indices = np.searchsorted(starts, text_offsets)
    n_words = np.diff(first_word_indices)
    words_remaining = np.repeat(first_word_indices[1:], n_words) - np.arange(
        len(starts)
    )

    checksums = np.zeros((len(starts), max_ngram), np.uint32)
    checksums[:, 0] = update_crc(checksums[:, 0], data, starts, ends)
    for shift in range(1, max_ngram):
        crc_with_space = ~_crc_step(~checksums[:-shift, shift - 1], ord(" "))
        checksums[:-shift, shift] = update_crc(
            crc_with_space, data, starts[shift:], ends[shift:]
        )
    within_text = words_remaining[:, None] > np.arange(max_ngram)
    n_features = (n_words[:, None] - np.arange(max_ngram)).clip(0).sum(axis=1)
    return n_words, n_features, checksums[within_text] % n_buckets


def word_offsets(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of every word in concatenated UTF-8 texts."""
    splitter = Split(Regex(SEPARATORS), behavior="removed")
    separator_offsets = np.append(
        np.flatnonzero(np.isin(np.arange(256), SEPARATOR_BYTES)[data]), len(data)
    )
    chunk_bounds = np.union1d(
        text_offsets,
        separator_offsets[
            np.searchsorted(separator_offsets, np.arange(0, len(data), PART_BYTES))
        ],
    )
    raw_bytes = data.tobytes()
    offset_chunks = [np.empty(0, np.int64)]
    for start, end in pairwise(chunk_bounds.tolist()):
        words = splitter.pre_tokenize_str(raw_bytes[start:end].decode())
        char_offsets = np.fromiter(
            chain.from_iterable(map(itemgetter(1), words)), np.int64, 2 * len(words)
        )
        char_to_byte = np.append(
            np.flatnonzero(data[start:end] & 0xC0 != 0x80), end - start
        )
        offset_chunks.append(start + char_to_byte[char_offsets])
    offsets = np.concatenate(offset_chunks)
    return offsets[0::2], offsets[1::2]


def update_crc(
    checksums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each CRC-32 checksum updated with the corresponding `data[start:end]` bytes."""
    registers, lengths = ~checksums, ends - starts
    active = np.flatnonzero(lengths <= SHORT_WORD_BYTES)
    for position in range(SHORT_WORD_BYTES):
        active = active[lengths[active] > position]
        registers[active] = _crc_step(
            registers[active], data[starts[active] + position]
        )
    updated = ~registers
    for index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        updated[index] = zlib.crc32(data[starts[index] : ends[index]], checksums[index])
    return updated


def _crc_step(registers: np.ndarray, next_bytes: np.ndarray | int) -> np.ndarray:
    return CRC_TABLE[registers.astype(np.uint8) ^ next_bytes] ^ registers >> 8
