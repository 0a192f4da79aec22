"""Wavelet matrix (Information Systems 47, 2015): an integer sequence stored as one bit plane per binary digit.

The first plane holds the most significant bit of every value. Each subsequent plane holds the next bit, after the
values are stably partitioned so that those with a 0 in the previous plane come first. A rank query therefore maps a
value's position in one plane to its position in the next.
"""

from collections.abc import Sequence

import numpy as np

BLOCK_BYTES = 64
BLOCK_BITS = 8 * BLOCK_BYTES


class BitPlane:
    """Bit vector supporting rank and select. Stores one cumulative popcount per 512-bit block."""

    def __init__(self, packed: bytes, size: int):
        self.size = size
        padded = packed.ljust((size // BLOCK_BITS + 1) * BLOCK_BYTES, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, BLOCK_BYTES // 8)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = size - int(popcounts.sum())

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            self._blocks.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at `positions`."""
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bit: np.ndarray | int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position in `ends`."""
        block_indices, bit_offsets = np.divmod(ends, BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        words = np.where(
            prefix_bits > 0, self._blocks[block_indices] << (64 - prefix_bits) % 64, 0
        )
        ones = self._ones_before[block_indices] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, ends - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._blocks)) * BLOCK_BITS - self._ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, side="right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Return the next plane's index of the first value with `bit` at or after each position."""
        return self.rank(bit, positions) + bit * self.zeros


def build_bit_planes(values: np.ndarray, levels: int) -> list[bytes]:
    """Build the packed bit planes for non-negative values of at most `levels` bits."""
    planes = []
    for level in reversed(range(levels)):
        bits = values & (1 << level) != 0
        planes.append(np.packbits(bits, bitorder="little").tobytes())
        values = np.concatenate([values.compress(~bits), values.compress(bits)])
    return planes


class WaveletMatrix:
    """Supports queries over the `size` values packed by `build_bit_planes`, without unpacking them."""

    def __init__(self, planes: Sequence[bytes], size: int):
        self.size = size
        self._planes = [BitPlane(packed, size) for packed in planes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            values = values << 1 | bits
            positions = plane.descend(bits, positions)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `value` in the range [start, end)."""
        lower, upper = self._final_range(
            value, start, self.size if end is None else end
        )
        return upper - lower

    def locate(self, value: int) -> np.ndarray:
        """Return the positions of `value` in ascending order."""
        positions = np.arange(*self._final_range(value, 0, self.size))
        for level, plane in enumerate(reversed(self._planes)):
            bit = value >> level & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def values(self) -> np.ndarray:
        """Decode the whole sequence. Inverting each permutation in bulk is much faster than per-position access."""
        values = np.zeros(self.size, np.min_scalar_type(2 ** len(self._planes) - 1))
        for level, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            restored = np.empty_like(values)
            restored[np.flatnonzero(~bits)] = values[: plane.zeros]
            restored[np.flatnonzero(bits)] = values[plane.zeros :] | 1 << level
            values = restored
        return values

    def _final_range(self, value: int, start: int, end: int) -> list[int]:
        """Map the occurrences of `value` in [start, end) to their contiguous range after the last permutation."""
        if not 0 <= value < 2 ** len(self._planes):
            return [0, 0]
        bounds = np.array([start, end])
        for level, plane in zip(
            reversed(range(len(self._planes))), self._planes, strict=True
        ):
            bounds = plane.descend(value >> level & 1, bounds)
        return bounds.tolist()
