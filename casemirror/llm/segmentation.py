"""Subword segmentation lattices over a fixed vocabulary, with forward-backward likelihoods and expected counts."""

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from casemirror.llm.batches import byte_lengths, flatten_bytes, iter_runs, iter_slices

# Approximate lattice size (states x languages), which bounds memory usage.
LATTICE_CELLS = 1_000_000

# Words up to this many bytes are batched; longer words are processed individually. Both paths give the same results.
SHORT_WORD_BYTES = 1_000


class PieceTrie:
    """Prefix trie of byte pieces. Every single byte must be a piece so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        if sum(len(piece) == 1 for piece in set(pieces)) < 256:
            raise ValueError("The vocabulary must hold all 256 single bytes.")
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        nodes = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self._arcs = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and piece id of each within-word match starting before `len(word_ends)`."""
        starts = np.arange(len(word_ends))
        nodes = np.zeros(len(word_ends), np.int64)
        matches = []
        while len(starts):
            length = len(matches) + 1
            nodes = self._arcs.get_indexer(nodes * 256 + data[starts + length - 1]) + 1
            piece_ids = np.where(nodes > 0, self._piece_at[nodes], -1)
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[matched], np.full(len(matched), length), piece_ids[matched])
            )
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


def word_log_likelihoods(
    words: pa.Array, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the marginal log-likelihood over all segmentations, per word (of any length) and `log_probs` column."""
    result = np.empty((len(words), log_probs.shape[1]))
    for indices, lattice in _build_lattices(
        words, trie, LATTICE_CELLS // log_probs.shape[1] + 1
    ):
        result[indices] = lattice.log_likelihoods(log_probs)
    return result


def expected_piece_counts(
    words: pa.Array, counts: np.ndarray, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece over all segmentations, weighting each word by its count."""
    lattices = _build_lattices(words, trie, LATTICE_CELLS)
    return sum(
        (
            lattice.expected_uses(log_probs, counts[indices])
            for indices, lattice in lattices
        ),
        np.zeros(trie.size),
    )


def _build_lattices(
    words: pa.Array, trie: PieceTrie, n_states: int
) -> Iterator[tuple[np.ndarray | int, "Lattice | LongWord"]]:
    is_short = byte_lengths(words) <= SHORT_WORD_BYTES
    short_words = words.filter(is_short)
    short_indices = np.flatnonzero(is_short)
    for batch in iter_slices(short_words, n_states):
        yield short_indices[batch], Lattice(short_words[batch], trie)
    for index in np.flatnonzero(~is_short).tolist():
        yield index, ChunkedLattice(
            flatten_bytes(words[index : index + 1])[0],
            trie,
            n_states // trie.longest + 1,
        )


class Lattice:
    """Segmentation lattice for a batch of words. States are byte boundaries, and each arc represents one piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = flatten_bytes(words)
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts, lengths, piece_ids = trie.occurrences(data, offsets[byte_to_word + 1])

        # Arcs in one step have the same length and end offset within their words, so they never share a state.
        steps = (starts + lengths - offsets[byte_to_word[starts]]) * (
            lengths.max() + 1
        ) + lengths
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        self._steps, starts = steps[order], starts[order]
        self.pieces = piece_ids[order]
        self.words = byte_to_word[starts]
        self._sources = starts + self.words
        self._targets = self._sources + lengths[order]
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute the marginal log-likelihood over all segmentations, per word and `log_probs` column."""
        return self._forward(log_probs)[self._last]

    def expected_uses(self, log_probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute the expected count of each piece, weighting each word by its count."""
        return np.bincount(
            self.pieces, self.arc_shares(log_probs) * counts[self.words], len(log_probs)
        )

    def arc_shares(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of each arc given its word, using the forward-backward algorithm."""
        forward = self._forward(log_probs)
        backward = np.full_like(forward, -np.inf)
        backward[self._last] = 0
        for step in reversed(list(iter_runs(self._steps))):
            arc_scores = backward[self._targets[step]] + log_probs[self.pieces[step]]
            backward[self._sources[step]] = np.logaddexp(
                backward[self._sources[step]], arc_scores
            )
        arc_scores = (
            forward[self._sources] + log_probs[self.pieces] + backward[self._targets]
        )
        return np.exp(arc_scores - forward[self._last][self.words])

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self._last[-1] + 1, *log_probs.shape[1:]), -np.inf)
        forward[self._first] = 0
        for step in iter_runs(self._steps):
            arc_scores = forward.take(self._sources[step], axis=0) + log_probs.take(
                self.pieces[step], axis=0
            )
            forward[self._targets[step]] = np.logaddexp(
                forward.take(self._targets[step], axis=0), arc_scores
            )
        return forward


class ChunkedLattice:
    """Segmentation lattice for one word, processed in chunks. Scores of arcs that cross a chunk boundary carry over."""

    def __init__(self, data: np.ndarray, trie: PieceTrie, chunk_size: int):
        self._data = data
        self._trie = trie
        self._starts = range(0, len(data), chunk_size)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute the marginal log-likelihood over all segmentations, per `log_probs` column."""
        return deque(self._forward(log_probs), maxlen=1)[0][-1]

    def expected_uses(self, log_probs: np.ndarray, count: int) -> np.ndarray:
        """Compute the expected count of each piece for `count` occurrences of the word."""
        forward_chunks = list(self._forward(log_probs))
        piece_counts = np.zeros(len(log_probs))
        backward = np.append(0, np.full(self._trie.longest, -np.inf))
        for start, forward in zip(
            reversed(self._starts), reversed(forward_chunks), strict=True
        ):
            piece_ids, arc_scores = self._arcs(start, log_probs)
            backward = np.append(
                np.empty(len(arc_scores)), backward[: self._trie.longest]
            )
            for pos in reversed(range(len(arc_scores))):
                arc_scores[pos] += backward[pos + 1 : pos + 1 + arc_scores.shape[1]]
                backward[pos] = np.logaddexp.reduce(arc_scores[pos])
            np.add.at(
                piece_counts,
                piece_ids,
                count
                * np.exp(forward[:-1, None] + arc_scores - forward_chunks[-1][-1]),
            )
        return piece_counts

    def _forward(self, log_probs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each chunk's forward log probabilities, before each of its bytes and after the last."""
        carry = np.zeros((1, *log_probs.shape[1:]))
        for start in self._starts:
            arc_scores = self._arcs(start, log_probs)[1]
            forward = np.full(
                (len(arc_scores) + self._trie.longest, *log_probs.shape[1:]), -np.inf
            )
            forward[: len(carry)] = carry
            for pos, outgoing_scores in enumerate(arc_scores):
                target_scores = forward[pos + 1 : pos + 1 + len(outgoing_scores)]
                np.logaddexp(
                    target_scores, forward[pos] + outgoing_scores, out=target_scores
                )
            carry = forward[len(arc_scores) :]
            yield forward[: len(arc_scores) + 1]

    def _arcs(self, start: int, log_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's piece ids and log probabilities (-inf if no match), indexed by start byte and length."""
        suffix = self._data[start:]
        starts, lengths, ids = self._trie.occurrences(
            suffix, np.full(min(self._starts.step, len(suffix)), len(suffix))
        )
        piece_ids = np.zeros((starts.max() + 1, lengths.max()), np.int64)
        arc_scores = np.full((*piece_ids.shape, *log_probs.shape[1:]), -np.inf)
        piece_ids[starts, lengths - 1], arc_scores[starts, lengths - 1] = (
            ids,
            log_probs[ids],
        )
        return piece_ids, arc_scores
