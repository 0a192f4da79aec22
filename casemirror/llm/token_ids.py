"""Batch-encode texts with the tokenizers library, caching token ids so each distinct word is encoded only once."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casemirror.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Size limit for cached words, in bytes. Once the cache is full, uncached words are re-encoded in each batch.
CACHE_BYTES = 16 << 20

WORDS_PER_CALL = 128


def validate_byte_level_tokenizer(tokenizer_json: str) -> None:
    """Raise ValueError if a word's token ids could depend on the surrounding words."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain = not config["normalizer"] and all(
        token["special"] for token in config["added_tokens"]
    )
    if not (is_byte_level and is_plain) or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            "The tokenizer must be byte-level, without normaliser, prefix space or added words."
        )


class WordwiseEncoder:
    """Encodes texts with a byte-level tokenizer loaded from JSON. Special token strings are treated as plain text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.greatest_id = max(vocabulary.values())
        self._id_type = np.min_scalar_type(self.greatest_id)

        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        # The token ids of cached word `i` are `_ids[_starts[i]:_starts[i + 1]]`.
        self._known = pa.chunked_array([], pa.binary())
        self._ids = np.empty(0, self._id_type)
        self._starts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Nulls are treated as empty."""
        data, text_offsets = flatten_bytes(texts.fill_null(""))
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        entries, ids, starts = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = (starts[entries + 1] - starts[entries])[codes]
        return (
            ids[concat_ranges(starts[entries][codes], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct word's entry index, plus the cached token ids and offsets extended with cache misses."""
        positions = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        entries = np.full(len(words), -1)
        hits = np.flatnonzero(positions >= 0)
        entries[positions[hits]] = hits
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._known) + np.arange(len(misses))

        new_words = words.take(misses)
        new_ids, new_starts = self._ask_tokenizer(new_words)
        ids = np.append(self._ids, new_ids)
        starts = np.append(self._starts, len(self._ids) + new_starts[1:])
        if self._known.nbytes < CACHE_BYTES:
            self._known, self._ids, self._starts = (
                pa.chunked_array([*self._known.chunks, new_words]),
                ids,
                starts,
            )
        return entries, ids, starts

    def _ask_tokenizer(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words, concatenated where safe. Return token ids and per-word offsets derived from byte lengths."""
        data, offsets = flatten_bytes(words)
        raw_bytes = data.tobytes()
        splits = offsets[~_find_safe_boundaries(data)[offsets]]
        ids = []
        for first_word in range(0, len(words), WORDS_PER_CALL):
            start, end = (
                offsets[first_word],
                offsets[min(first_word + WORDS_PER_CALL, len(words))],
            )
            inner_splits = splits[slice(*np.searchsorted(splits, [start + 1, end]))]
            segments = [
                raw_bytes[left:right].decode()
                for left, right in pairwise([start, *inner_splits, end])
            ]
            ids += self._tokenizer.encode_batch_fast(
                [segments], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, self._id_type)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where UTF-8 text can be split without changing its token ids.

    Splits are safe at the start of whitespace, and between an ASCII letter and a full stop or comma. Characters with
    lead bytes C2, E1, E2 and E3 include non-ASCII whitespace, so the text is never split after them.
    """
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
    maybe_unicode_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[np.maximum(punctuation - 1, 0)] | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(prev1 > 0x20) & ~maybe_unicode_space]] = True
    is_boundary[punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    return is_boundary
