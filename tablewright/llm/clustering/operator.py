"""Lloyd's algorithm as scans of a materialised VA-file. Tasks shuffle only per-cluster partial sums, never vectors.

All arithmetic uses integers, so the result is independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.clustering.grid import QuantisationGrid, squared_distances
from tablewright.llm.core.sampling import bounded_sample, seeded_digest
from tablewright.llm.core.words import to_binary_array, flatten_bytes
from tablewright.llm.core.workers import ship_package
from tablewright.sources.scratch import stage, stage_and_measure

QUANTISATION_BITS = 6
TRAINING_VECTORS = 10_000
BATCH_ROWS = 1024


class Clustering(NamedTuple):
    """The result of ``k_means``.

    ``members`` has ``vec_id``, ``cluster``, the squared ``distance``, and ``measured`` (the number of candidates that
    needed an exact distance). ``clusters`` has a row per centroid: ``cluster``, ``centroid``, ``size`` and ``inertia``.
    """

    members: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class VaFile:
    """A VA-file whose materialised ``entries`` hold ``vec_id``, the integer ``vector`` and its ``code`` in ``grid``."""

    entries: DataFrame
    grid: QuantisationGrid

    @classmethod
    def build(
        cls,
        df: DataFrame,
        dimension: int,
        key: str = "vec_id",
        vector_col: str = "embedding",
        scale: int = 256,
        bits: int = QUANTISATION_BITS,
        training_vectors: int = TRAINING_VECTORS,
    ) -> VaFile:
        """Build a VA-file by converting each component x to floor(``scale`` * x) and quantising it to ``bits`` bits.

        Only vectors with ``dimension`` components, all non-null and finite, are included. Zero vectors, duplicate
        rows and rows with a null id are retained, and other columns are ignored. Raises ``ValueError`` if components
        are too large for a squared distance to fit in a bigint. The grid is fitted on at most ``training_vectors``
        rows, which affects only how many full vectors are fetched, never the clustering.
        """
        if dimension < 1 or not 2 <= bits <= 8:
            raise ValueError("A vector needs a component, and a cell from 2 to 8 bits")
        ship_package(df.sparkSession)
        limit = math.isqrt(2**62 // dimension) // 2
        is_valid = (F.size("vector") == dimension) & F.forall(
            "vector", lambda value: F.abs(value) < math.inf
        )
        valid_df = df.select(
            *alias_columns(vec_id=key, vector=F.col(vector_col).cast("array<double>"))
        ).filter(is_valid)

        def to_fixed_point(vectors: pa.Array) -> np.ndarray:
            return (
                np.floor(_to_matrix(vectors, dimension) * scale)
                .clip(-limit, limit)
                .astype(np.int64)
            )

        sample = to_fixed_point(
            bounded_sample(valid_df, training_vectors, "vec_id", "vector").toArrow()[
                "vector"
            ]
        )
        grid = QuantisationGrid.fit(
            sample if len(sample) else np.zeros((1, dimension), np.int64), bits, limit
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                codes = grid.encode(vectors := to_fixed_point(batch["vector"]))
                packed = to_binary_array(
                    codes.ravel(), np.arange(len(batch) + 1) * codes.shape[1]
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "vector": _to_list_array(vectors, np.int32),
                        "code": packed,
                    }
                )

        encoded_df = valid_df.mapInArrow(
            encode_batches,
            f"vec_id {valid_df.dtypes[0][1]}, vector array<int>, code binary",
        )
        max_magnitude = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
        entries_df, metrics = stage_and_measure(encoded_df, largest=max_magnitude)
        if metrics["largest"] == limit:
            raise ValueError(
                f"Scaled components must be smaller than {limit}; choose a lower scale"
            )
        return cls(entries_df, grid)

    def seeds(self, num_clusters: int, seed: int) -> np.ndarray:
        """Return up to ``num_clusters`` initial centroids: the vectors whose ids have the lowest ``seeded_digest``."""
        seeds_df = self.entries.orderBy(seeded_digest(seed, "vec_id"), "vector").limit(
            num_clusters
        )
        return _to_matrix(seeds_df.toArrow()["vector"], len(self.grid.edges)).astype(
            np.int64
        )

    def moved(self, centroids: np.ndarray) -> np.ndarray:
        """Recompute each centroid as the floored mean of its assigned vectors. Empty clusters keep their centroid."""
        grid = self.grid

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Append a constant 1 to each vector so that the last column accumulates the count.
            totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
            for batch in _split_batches(batches):
                vectors = np.pad(
                    _to_matrix(batch["vector"], centroids.shape[1]),
                    ((0, 0), (0, 1)),
                    constant_values=1,
                )
                np.add.at(
                    totals,
                    _find_nearest_centroids(grid, batch, centroids)[0],
                    vectors.astype(np.int64),
                )
            nonzero_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"place": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
            )

        partial_sums_df = self.entries.select("vector", "code").mapInArrow(
            compute_partial_sums, "place long, total long"
        )
        merged_sums = (
            partial_sums_df.groupBy("place")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        totals.ravel()[merged_sums["place"].to_numpy()] = merged_sums[
            "total"
        ].to_numpy()
        sums, counts = totals[:, :-1], totals[:, -1:]
        return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)

    def assigned(self, centroids: np.ndarray) -> DataFrame:
        """Assign each vector to its nearest centroid (lowest index on ties), returning ``Clustering.members``."""
        grid = self.grid

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                cluster_ids, candidate_counts = _find_nearest_centroids(
                    grid, batch, centroids
                )
                distances = squared_distances(
                    _to_matrix(batch["vector"], centroids.shape[1]),
                    centroids[cluster_ids],
                )
                assignments = {
                    "cluster": cluster_ids.astype(np.int32),
                    "distance": distances,
                    "measured": candidate_counts,
                }
                yield pa.record_batch({"vec_id": batch["vec_id"], **assignments})

        id_type = self.entries.dtypes[0][1]
        return self.entries.mapInArrow(
            assign_clusters,
            f"vec_id {id_type}, cluster int, distance long, measured long",
        )


def k_means(
    va_file: VaFile, num_clusters: int, max_iterations: int, seed: int = 0
) -> Clustering:
    """Run k-means until convergence or ``max_iterations``, then assign every vector to its final cluster.

    With fewer than ``num_clusters`` vectors, each is an initial centroid; empty input yields two empty tables. Among
    duplicate centroids, the first gets the vectors. Sums are computed map-side, so skewed cluster sizes are safe.
    """
    if num_clusters < 1:
        raise ValueError("There must be at least one cluster")
    return _run_k_means(va_file, va_file.seeds(num_clusters, seed), max_iterations)


def resume_k_means(
    va_file: VaFile, clusters_df: DataFrame, max_iterations: int = 0
) -> Clustering:
    """Resume k-means from a previous run's clusters, using any vectors with the same dimension and scale.

    With ``max_iterations=0`` the centroids are fixed, so new vectors are assigned to the existing clusters. Size and
    inertia cover only the vectors in ``va_file``, and are 0 if it is empty. An empty ``clusters_df`` is an error.
    """
    previous_clusters = (
        clusters_df.select("cluster", "centroid").toArrow().sort_by("cluster")
    )
    dimension = len(va_file.grid.edges)
    if set(pc.list_value_length(previous_clusters["centroid"]).to_pylist()) != {
        dimension
    }:
        raise ValueError(
            f"There must be at least one centroid, and each needs {dimension} components"
        )
    if previous_clusters["cluster"].to_pylist() != list(range(len(previous_clusters))):
        raise ValueError("The clusters must be numbered from 0, without gaps")
    return _run_k_means(
        va_file,
        _to_matrix(previous_clusters["centroid"], dimension).astype(np.int64),
        max_iterations,
    )


def _run_k_means(
    va_file: VaFile, centroids: np.ndarray, max_iterations: int
) -> Clustering:
    for _ in range(max_iterations):
        previous_centroids = centroids
        centroids = va_file.moved(centroids)
        if np.array_equal(previous_centroids, centroids):
            break
    members_df = stage(va_file.assigned(centroids))
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _to_list_array(centroids, np.int64),
        }
    )
    stats_df = members_df.groupBy("cluster").agg(
        *alias_columns(size=F.count("*"), inertia=F.sum("distance"))
    )
    clusters_df = members_df.sparkSession.createDataFrame(centroid_table).join(
        stats_df, "cluster", "left"
    )
    return Clustering(
        members_df,
        stage(
            clusters_df.withColumns(
                {name: F.zeroifnull(name) for name in ("size", "inertia")}
            )
        ),
    )


def _find_nearest_centroids(
    grid: QuantisationGrid, batch: pa.RecordBatch, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes = flatten_bytes(batch["code"])[0].reshape(len(batch), -1)
    return grid.nearest(
        codes,
        centroids,
        lambda indices: _to_matrix(batch["vector"].take(indices), centroids.shape[1]),
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), BATCH_ROWS)
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), dimension)


def _to_list_array(matrix: np.ndarray, dtype: type) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(dtype).ravel())
