"""Improved consistent weighted sampling (Ioffe, ICDM 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity: the sum of
the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

import numpy as np

from casemirror.llm.shingles import mix_hashes

# Number of elements sampled per chunk. Bounds memory usage and keeps the working set in the CPU cache.
CHUNK = 512


class WeightedSampler:
    """Draws `bands * band_rows` weighted MinHash samples from a set, using element hashes as random numbers."""

    def __init__(self, bands: int, band_rows: int, seed: int = 0):
        self._bands = bands
        rng = np.random.default_rng(seed)
        self._factors = rng.integers(
            0, 2**32, (5, 2, bands * band_rows, 1), np.uint32
        ) | np.uint32(1)
        self._salts = rng.integers(0, 2**64, bands * band_rows, np.uint64)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sampled element and its quantized weight. `elements` are 64-bit hashes."""
        min_keys = np.full(len(self._salts), np.inf, np.float32)
        signature = np.zeros(len(self._salts), np.uint64)
        sample_idx = np.arange(len(self._salts))
        for start in range(0, len(elements), CHUNK):
            chunk = elements[start : start + CHUNK]
            uniforms = self._uniforms(chunk)
            step = -np.log(uniforms[0] * uniforms[1])
            scale = -np.log(uniforms[2] * uniforms[3])
            level = np.floor(
                np.log(weights[start : start + CHUNK]).astype(np.float32) / step
                + uniforms[4]
            )
            keys = np.log(scale) - step * (level - uniforms[4] + 1)
            min_idx = keys.argmin(axis=1)
            is_new_min = keys[sample_idx, min_idx] < min_keys
            min_keys[is_new_min] = keys[sample_idx, min_idx][is_new_min]
            signature[is_new_min] = (
                chunk[min_idx]
                + level[sample_idx, min_idx].astype(np.int64).view(np.uint64)
            )[is_new_min]
        return mix_hashes(signature + self._salts)

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all their samples in that band match."""
        return (
            self.samples(elements, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )

    def _uniforms(self, elements: np.ndarray) -> list[np.ndarray]:
        """Return five uniform values in the open interval (0, 1) for each sample and element."""
        low = elements.astype(np.uint32)
        high = (elements >> 32).astype(np.uint32)
        hashes = (
            (low * low_factor ^ high * high_factor) >> 9
            for low_factor, high_factor in self._factors
        )
        return [
            (bits.view(np.int32).astype(np.float32) + 0.5) * 2.0**-23 for bits in hashes
        ]
