"""Cluster vectors into regions around centroids so that a search can prune distant shards."""

from collections.abc import Iterator

import numpy as np

# Number of vectors compared with the centroids per batch.
ROWS_PER_BATCH = 512

FITTING_STEPS = 3


class Regions:
    """Voronoi partition of unit vectors, defined by the unit-length centroids in `centres`."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres

    @classmethod
    def fit(cls, sample: np.ndarray, max_regions: int) -> "Regions":
        """Fit up to `max_regions` centroids with spherical k-means, ordered so adjacent ones tend to be close."""
        regions = cls(np.unique(sample[:max_regions], axis=0))
        for _ in range(FITTING_STEPS):
            sums = regions.centres / len(sample) / 2
            np.add.at(sums, regions.homes(sample), sample)
            regions = cls(sums / np.linalg.norm(sums, axis=1, keepdims=True))
        order = [0]
        unvisited = np.arange(len(regions.centres)) > 0
        while unvisited.any():
            order.append(
                np.where(
                    unvisited, regions.centres @ regions.centres[order[-1]], -np.inf
                ).argmax()
            )
            unvisited[order[-1]] = False
        return cls(regions.centres[order])

    def homes(self, unit_vecs: np.ndarray) -> np.ndarray:
        """Return each vector's region id, which is the index of its nearest centroid."""
        return np.concatenate(
            [(batch @ self.centres.T).argmax(axis=1) for batch in _parts(unit_vecs)]
        )

    def within(self, unit_vecs: np.ndarray, radii: np.ndarray) -> Iterator[np.ndarray]:
        """For each vector, yield the regions that may contain a neighbour within its search radius.

        A region lies entirely beyond the hyperplane halfway between its centroid and the vector's nearest centroid,
        so the distance to that hyperplane is a lower bound on the distance to the region.
        """
        for batch, batch_radii in zip(_parts(unit_vecs), _parts(radii), strict=True):
            cosines = batch @ self.centres.T
            centroid_distances = np.sqrt(
                (2 - 2 * self.centres[cosines.argmax(axis=1)] @ self.centres.T).clip(
                    1e-12
                )
            )
            plane_distances = (
                cosines.max(axis=1, keepdims=True) - cosines
            ) / centroid_distances
            yield from map(np.flatnonzero, plane_distances <= batch_radii[:, None])


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(ROWS_PER_BATCH, len(rows), ROWS_PER_BATCH))
