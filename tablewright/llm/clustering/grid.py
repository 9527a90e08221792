"""Scalar quantisation of integer vectors, and distance bounds derived from the quantised codes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

VectorFetcher = Callable[[np.ndarray], np.ndarray]
# Number of quantiles used to estimate the density of each dimension.
QUANTILES = 257


@dataclass(frozen=True)
class QuantisationGrid:
    """A grid where cell ``c`` of dimension ``d`` covers the half-open interval ``[edges[d, c], edges[d, c + 1])``."""

    edges: np.ndarray
    bits: int

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, limit: int) -> QuantisationGrid:
        """Fit the inner cells to a sample. The two outer cells cover values outside its range, up to ``limit``.

        Distance bounds widen with cell width. Mean width is minimised when cell density is proportional to the square
        root of the data density; equal-frequency binning would produce very wide cells in the tails.
        """
        quantiles = np.quantile(
            sample, np.linspace(0, 1, QUANTILES), axis=0, method="lower"
        ).T
        cum_weights = np.sqrt(np.diff(quantiles, prepend=quantiles[:, :1])).cumsum(
            axis=1
        )
        cut_points = [
            np.interp(np.linspace(0, weights[-1], 2**bits - 1), weights, knots)
            for weights, knots in zip(cum_weights, quantiles)
        ]
        inner_edges = np.rint(cut_points).astype(np.int64)
        inner_edges[:, -1] += 1
        return cls(
            np.pad(inner_edges, ((0, 0), (1, 1)), constant_values=(-limit, limit + 1)),
            bits,
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes containing its bit-packed cell indices."""
        cells = [
            np.searchsorted(edges, values, "right") - 1
            for edges, values in zip(self.edges, vectors.T)
        ]
        bits = np.unpackbits(
            np.array(cells, np.uint8).T[:, :, None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        return np.packbits(
            bits.reshape(len(vectors), len(self.edges) * self.bits), axis=1
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Unpack codes into cell indices."""
        bits = np.unpackbits(codes, axis=1, count=len(self.edges) * self.bits)
        return bits.reshape(len(codes), len(self.edges), self.bits) @ (
            1 << np.arange(self.bits, dtype=np.uint8)
        )

    def intervals(
        self, codes: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bound each vector's squared distance to each centroid, minus its squared distance to ``mean_centroid``.

        Each dimension has a lookup table of every cell's minimum and maximum contribution. Subtracting the distance
        to the mean centroid preserves the centroid ranking and cancels the uncertainty common to all centroids.
        """
        bounds = np.zeros((len(codes), 2, len(centroids)), np.int64)
        for edges, cells, values, centre in zip(
            self.edges, self.decode(codes).T, centroids.T, mean_centroid(centroids)
        ):
            endpoints = np.stack([edges[:-1], edges[1:] - 1], axis=1)[:, :, None]
            # The difference of the two squares is linear, so its extrema lie at the cell endpoints.
            contributions = (centre - values) * (2 * endpoints - centre - values)
            bounds += np.stack(
                [contributions.min(axis=1), contributions.max(axis=1)], axis=1
            )[cells]
        return bounds[:, 0], bounds[:, 1]

    def nearest(
        self, codes: np.ndarray, centroids: np.ndarray, fetch_vectors: VectorFetcher
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid (lowest index on ties) and the number of exact distances computed.

        ``fetch_vectors`` loads full vectors only for rows where another centroid's interval overlaps the best one.
        """
        lower_bounds, upper_bounds = self.intervals(codes, centroids)
        is_candidate = lower_bounds <= upper_bounds.min(axis=1, keepdims=True)
        cluster_ids = is_candidate.argmax(axis=1)
        candidate_counts = is_candidate.sum(axis=1)
        ambiguous_rows = np.flatnonzero(candidate_counts > 1)
        vectors = fetch_vectors(ambiguous_rows)
        distances = np.full(
            (len(ambiguous_rows), len(centroids)), np.iinfo(np.int64).max
        )
        for cluster_id, row_mask in enumerate(is_candidate[ambiguous_rows].T):
            distances[row_mask, cluster_id] = squared_distances(
                vectors[row_mask], centroids[cluster_id]
            )
        cluster_ids[ambiguous_rows] = distances.argmin(axis=1)
        return cluster_ids, np.where(candidate_counts > 1, candidate_counts, 0)


def mean_centroid(centroids: np.ndarray) -> np.ndarray:
    """Return the mean of the centroids, rounded down."""
    return centroids.sum(axis=0) // len(centroids)


def squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances to a single target vector, or row-wise to a matrix of targets."""
    differences = vectors - targets
    return np.einsum("ij,ij->i", differences, differences)
