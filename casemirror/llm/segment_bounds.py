"""Exact inner-product search that prunes most pairs using segment statistics (based on Hwang et al., CVPR 2012).

Over a segment of n components, the inner product of two vectors lies within n * mean_x * mean_y +/- n * std_x * std_y.
Summing over the segments gives lower and upper bounds on the score, and narrower segments give tighter bounds. The
bounds are refined level by level, and a pair is pruned as soon as they fall outside the target score range.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from casemirror.llm.batches import concat_ranges, run_bounds

# Exclusive score bounds, valid as long as the squared norm of every vector is below HIGHEST.
LOWEST, HIGHEST = -(2**62), 2**62

# Inner products are computed in batches. Above DENSE_SHARE of all pairs, a dense matmul of the summaries is faster.
PAIRS_PER_BATCH = 2_048
DENSE_SHARE = 1 / 32


class Summarised(NamedTuple):
    """Integer row vectors with their per-segment means and standard deviations, concatenated across levels."""

    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def rows(self, row_slice: slice) -> "Summarised":
        """Return a slice of the vectors and their statistics."""
        return Summarised(*(matrix[row_slice] for matrix in self))


class SegmentLevels:
    """Splits fixed-dimension vectors into segments, one level per entry of `widths`. The last segment may be shorter."""

    def __init__(self, dimensions: int, widths: Sequence[int]):
        self._starts = [np.arange(0, dimensions, width) for width in widths]
        self._sizes = [np.diff(starts, append=dimensions) for starts in self._starts]
        # Maximum float32 rounding error of a bound, relative to the product of the two vector norms.
        self._rounding = (dimensions + 8) * np.finfo(np.float32).eps

    def summarise(self, vectors: np.ndarray) -> Summarised:
        """Return the vectors with their segment means and standard deviations at every level."""
        means, stds = [], []
        for starts, sizes in zip(self._starts, self._sizes, strict=True):
            means.append(np.add.reduceat(vectors.astype(float), starts, axis=1) / sizes)
            squared_diffs = (vectors - np.repeat(means[-1], sizes, axis=1)) ** 2
            stds.append(np.sqrt(np.add.reduceat(squared_diffs, starts, axis=1) / sizes))
        return Summarised(
            vectors,
            np.hstack(means, dtype=np.float32),
            np.hstack(stds, dtype=np.float32),
        )

    def possible_pairs(
        self,
        left: Summarised,
        right: Summarised,
        pair_mask: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and column indices of the pairs in `pair_mask` that may score within their row's [low, high]."""
        margins = (
            self._rounding
            * np.linalg.norm(left.vectors, axis=1)
            * np.linalg.norm(right.vectors, axis=1).max()
        )
        lows, highs = lows - margins, highs + margins
        rows, columns = np.nonzero(pair_mask)
        level = slice(0, 0)
        for sizes in self._sizes:
            level = slice(level.stop, level.stop + len(sizes))
            sizes = sizes.astype(np.float32)
            estimates = _summary_products(
                left.means[:, level] * sizes, right.means[:, level], rows, columns
            )
            max_errors = _summary_products(
                left.deviations[:, level] * sizes,
                right.deviations[:, level],
                rows,
                columns,
            )
            is_candidate = (estimates + max_errors >= lows[rows]) & (
                estimates - max_errors <= highs[rows]
            )
            rows = rows[is_candidate]
            columns = columns[is_candidate]
        return rows, columns


class WindowedTopK:
    """Tracks the top `k` candidates per anchor and score window. Candidates must arrive in ascending id order.

    `lows` and `highs` have one row per anchor and one column per window. Once a window is full, its lower bound is
    raised above its k-th score, since ties are broken in favour of the earlier candidate.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self._lows = lows.copy()
        self._highs = highs
        self._k = k
        self._windows, self._ids, self._scores = np.empty((3, 0), np.int64)

    def reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per anchor, the minimum and maximum score that any of its windows can still accept."""
        is_open = self._lows <= self._highs
        return self._lows.min(1, initial=HIGHEST, where=is_open), self._highs.max(
            1, initial=LOWEST, where=is_open
        )

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored (anchor, candidate) pairs into the top k of each matching window."""
        pairs, window = np.nonzero(
            (scores[:, None] >= self._lows[anchors])
            & (scores[:, None] <= self._highs[anchors])
        )
        windows = np.append(
            self._windows,
            np.ravel_multi_index((anchors[pairs], window), self._lows.shape),
        )
        ids = np.append(self._ids, ids[pairs])
        scores = np.append(self._scores, scores[pairs])
        order = np.lexsort([ids, -scores, windows])
        window_counts = np.diff(run_bounds(windows[order]))
        ranks = concat_ranges(np.zeros_like(window_counts), window_counts)
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._windows, self._ids, self._scores = (
            windows[top_k],
            ids[top_k],
            scores[top_k],
        )
        self._lows.flat[windows[kth]] = scores[kth] + 1

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, window, id and score of each top-k result."""
        return *np.divmod(self._windows, self._lows.shape[1]), self._ids, self._scores


def pair_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of `left[rows[i]]` and `right[columns[i]]` for each i."""
    products = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), PAIRS_PER_BATCH):
        batch = slice(start, start + PAIRS_PER_BATCH)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(rows[batch], axis=0),
            right.take(columns[batch], axis=0),
        )
    return products


def _summary_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    if len(rows) > DENSE_SHARE * len(left) * len(right):
        return (left @ right.T).take(rows * len(right) + columns)
    return pair_products(left, right, rows, columns)
