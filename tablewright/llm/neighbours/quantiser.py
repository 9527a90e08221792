"""Product quantiser with one codebook for each half of a vector. Each pair of centroids defines a cell."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ITERATIONS = 12
BATCH_ROWS = 4096


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm since it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // BATCH_ROWS + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class Quantiser:
    """Product quantiser. Cell ``i * len(second) + j`` pairs centroid ``i`` of ``first`` with ``j`` of ``second``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Quantiser:
        """Deduplicate the sample and run k-means on each half of its vectors. The sample should be in random order."""
        unique_vectors = sample[
            np.sort(np.unique(sample, axis=0, return_index=True)[1])
        ]
        return cls(
            *(
                _fit_k_means(half, num_centroids)
                for half in np.hsplit(unique_vectors, [sample.shape[1] // 2])
            )
        )

    @property
    def dimension(self) -> int:
        """The dimension of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's nearest cell."""
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return (
            _find_nearest_centroids(first_half, self.first) * len(self.second)
            + _find_nearest_centroids(second_half, self.second)
        ).astype(np.int32)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield cells in ascending order of the summed squared distance to their two centroids.

        Uses the multi-sequence algorithm: both codebooks are sorted by distance, and a heap holds the nearest
        unvisited cell of each active row.
        """
        halves = zip(np.split(query, [self.first.shape[1]]), (self.first, self.second))
        distances = [_squared_distances(half, centroids) for half, centroids in halves]
        rows, columns = (
            np.argsort(values, kind="stable").tolist() for values in distances
        )
        row_distances, column_distances = (
            np.sort(values).tolist() for values in distances
        )
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )

    def probe(
        self, query: np.ndarray, cell_sizes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield non-empty cells in ``traverse`` order, each with the total number of entries in preceding cells."""
        entries_before, sizes = 0, memoryview(cell_sizes)
        for cell in self.traverse(query):
            if sizes[cell]:
                yield cell, entries_before
                entries_before += sizes[cell]
