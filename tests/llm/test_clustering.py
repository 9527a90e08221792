"""Tests for VA-file k-means against a brute-force reference implementation."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import jobs
from tablewright.llm.clustering import VaFile, k_means, resume_k_means
from tablewright.llm.clustering.grid import QuantisationGrid, mean_centroid
from tests.llm.support import make_df, read_sample_rows
from tests.support.compare import assert_same_rows, get_query_plan

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def pairwise_squared_distances(vectors, centroids):
    return ((np.array(vectors)[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def brute_force_kmeans(rows, num_clusters, num_iterations, seed):
    vec_ids, vectors = zip(
        *(
            (vec_id, [math.floor(256 * value) for value in vector])
            for vec_id, vector in rows
        )
    )
    digests = [
        sha256(f"{seed}:{'' if vec_id is None else vec_id}") for vec_id in vec_ids
    ]
    centroids = [vector for _, vector in sorted(zip(digests, vectors))[:num_clusters]]
    for _ in range(num_iterations):
        labels = pairwise_squared_distances(vectors, centroids).argmin(axis=1)
        for cluster in set(labels):
            cluster_vectors = [
                vector for vector, label in zip(vectors, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(cluster_vectors) for values in zip(*cluster_vectors)
            ]
    distances = pairwise_squared_distances(vectors, centroids)
    return (
        list(
            zip(
                vec_ids,
                distances.argmin(axis=1).tolist(),
                distances.min(axis=1).tolist(),
            )
        ),
        centroids,
    )


@pytest.mark.parametrize("bits", [2, 3, 6, 8])
@pytest.mark.parametrize("spread", [2, 1000])
def test_distance_bounds_hold_and_ties_resolve_to_first_centroid(bits, spread):
    vectors = np.random.default_rng(bits).integers(-spread, spread, (500, 5))
    grid = QuantisationGrid.fit(vectors[:20] // 2, bits, limit=2**20)
    centroids = vectors[[0, 1, 2, 1, 3, 4]]
    distances = pairwise_squared_distances(vectors, centroids)
    codes = grid.encode(vectors)
    lower, upper = grid.intervals(codes, centroids)
    relative_distances = distances - pairwise_squared_distances(
        vectors, [mean_centroid(centroids)]
    )
    assert (
        codes.shape == (500, math.ceil(5 * bits / 8))
        and (lower <= relative_distances).all()
        and (relative_distances <= upper).all()
    )
    assert (
        grid.nearest(codes, centroids, vectors.__getitem__)[0].tolist()
        == distances.argmin(axis=1).tolist()
    )


def test_clustered_data_needs_few_full_vector_fetches():
    rng, fetched = np.random.default_rng(1), []
    centroids = rng.integers(-200, 200, (40, 64))
    vectors = centroids[rng.integers(0, 40, 2000)] + rng.integers(-150, 150, (2000, 64))
    grid = QuantisationGrid.fit(vectors, 4, limit=2**20)
    labels, _ = grid.nearest(
        grid.encode(vectors),
        centroids,
        lambda indices: fetched.extend(indices) or vectors[indices],
    )
    assert (
        labels.tolist()
        == pairwise_squared_distances(vectors, centroids).argmin(axis=1).tolist()
        and len(fetched) < 20
    )


def test_grid_cells_are_narrower_than_equal_frequency_bins():
    values = np.rint(
        np.random.default_rng(4).normal(scale=1000, size=(10_000, 1))
    ).astype(np.int64)
    grid = QuantisationGrid.fit(values, 6, limit=2**20)
    equal_frequency_width = np.diff(np.quantile(values, np.linspace(0, 1, 63))).mean()
    assert (
        np.diff(grid.edges[0])[grid.decode(grid.encode(values))].mean()
        < 0.75 * equal_frequency_width
    )


def test_resumes_from_saved_clusters_and_assigns_new_vectors(spark, output_dir):
    rows = list(enumerate(np.random.default_rng(5).normal(size=(200, 2)).tolist()))
    va_file = VaFile.build(make_df(spark, rows, VECTOR_SCHEMA).coalesce(2), 2)
    k_means(va_file, 4, 1).clusters.write.parquet(output_dir)
    saved_df = spark.read.parquet(output_dir)
    assert_same_rows(
        resume_k_means(va_file, saved_df, 1).members.drop("measured"),
        brute_force_kmeans(rows, 4, 2, 0)[0],
    )
    (distances,) = pairwise_squared_distances(
        [[2560, -256]], brute_force_kmeans(rows, 4, 1, 0)[1]
    )
    assigned_df = resume_k_means(
        VaFile.build(make_df(spark, [(900, [10.0, -1.0])], VECTOR_SCHEMA), 2), saved_df
    ).members
    assert_same_rows(
        assigned_df.drop("measured"), [(900, distances.argmin(), distances.min())]
    )
    for invalid_df in (
        saved_df.limit(0),
        saved_df.filter("cluster > 0"),
        saved_df.selectExpr("cluster", "array(1L) AS centroid"),
    ):
        with pytest.raises(ValueError, match="must be"):
            resume_k_means(va_file, invalid_df)


def test_handles_invalid_vectors_skew_and_column_name_collisions(spark):
    rng = np.random.default_rng(2)
    valid_rows = [
        (vec_id, [0.5, -0.5, 0.001] if vec_id % 3 else rng.normal(size=3).tolist())
        for vec_id in range(3000)
    ]
    valid_rows += [
        valid_rows[0],
        (None, [1.0, 2.0, 3.0]),
        (1, [0.0, -0.0, 0.0]),
        (-7, [1e5, -1e5, -1e-9]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
        [1.0] * 4,
    ]
    vectors_df = make_df(
        spark,
        [(*row, "x") for row in [*valid_rows, *enumerate(invalid_vectors)]],
        "code long, v array<double>, vector string",
    )
    va_file = VaFile.build(vectors_df, 3, "code", "v", bits=3, training_vectors=50)
    (members_df, clusters_df), (expected, centroids) = k_means(
        va_file, 9, 3, seed=5
    ), brute_force_kmeans(valid_rows, 9, 3, 5)
    assert_same_rows(members_df.drop("measured"), expected)
    cluster_sizes = Counter(cluster for _, cluster, _ in expected)
    assert_same_rows(
        clusters_df.drop("inertia"),
        [(*row, cluster_sizes[row[0]]) for row in enumerate(centroids)],
    )
    assert len(cluster_sizes) < 9 and "Exchange" not in get_query_plan(
        va_file.assigned(np.array(centroids))
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.25]), (2, [-0.25])]])
def test_fewer_vectors_than_k_yields_one_cluster_per_vector(spark, rows):
    members_df, clusters_df = k_means(
        VaFile.build(make_df(spark, rows, VECTOR_SCHEMA), 1), 40, 5
    )
    assert_same_rows(
        members_df.select("vec_id", "distance"), [(vec_id, 0) for vec_id, _ in rows]
    )
    assert clusters_df.count() == len(rows)


def test_build_raises_when_distances_would_overflow(spark):
    with pytest.raises(ValueError, match="lower scale"):
        VaFile.build(make_df(spark, [(1, [1.0, -1e30])], VECTOR_SCHEMA), 2)


def test_job_matches_brute_force(spark, sample_dir):
    members, centroids = brute_force_kmeans(
        read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"), 40, 5, 2
    )
    inertia = Counter()
    for _, cluster, distance in members:
        inertia[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], inertia.total(), digests[row[1]]) for row in members
    ]
    assert_same_rows(jobs.embedding_clusters(spark, sample_dir), expected)
