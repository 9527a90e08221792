"""Tests for inverted multi-index nearest-neighbour search against a brute-force reference."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.llm import jobs
from tablewright.llm.neighbours import MultiIndex, VectorIndex, recall
from tablewright.llm.neighbours.quantiser import Quantiser
from tablewright.llm.neighbours.reranking import TILE_KEYS, assign_tiles
from tests.llm.support import make_df, read_sample_rows
from tests.support.compare import assert_same_rows, rows_of

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, queries, k):
    for query_id, query in queries:
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        )


def test_traverse_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(12)
    quantiser = Quantiser(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    distances = [
        math.dist(query, [*first_half, *second_half])
        for first_half in quantiser.first
        for second_half in quantiser.second
    ]
    assert list(quantiser.traverse(query)) == np.argsort(distances).tolist()
    assert quantiser.cells_of(query[None]) == [np.argmin(distances)]


def test_duplicate_vectors_do_not_produce_duplicate_centroids():
    distinct_vectors = np.random.default_rng(16).normal(size=(40, 4))
    quantiser = Quantiser.fit(np.concatenate([np.ones((100, 4)), distinct_vectors]), 8)
    assert (
        len(np.unique(quantiser.first, axis=0))
        == len(np.unique(quantiser.second, axis=0))
        == 8
    )


@pytest.mark.parametrize(
    "candidates, training_vectors", [(None, 100), (10**6, 100), (10**6, 2)]
)
def test_exhaustive_search_is_exact_when_cell_spans_many_blocks(
    spark, candidates, training_vectors
):
    rng = np.random.default_rng(13)
    rows = [
        (vec_id, [1.0, 2.0, 3.0] if vec_id % 3 == 0 else rng.normal(size=3).tolist())
        for vec_id in range(600)
    ]
    index = MultiIndex.build(
        make_df(spark, rows, VECTOR_SCHEMA), training_vectors=training_vectors
    )
    index = replace(index, block_entries=40, batch_queries=4)
    assert_same_rows(
        index.search(make_df(spark, rows[:12], VECTOR_SCHEMA), 10, candidates),
        brute_force_knn(rows, rows[:12], 10),
    )


def test_duplicate_vectors_do_not_exhaust_candidate_budget(spark):
    duplicates = [(vec_id, [1.0, 1.0]) for vec_id in [0, 0, *range(400)]]
    rows = [*duplicates, (400, [5.0, 5.0]), (401, [2.9, 2.9]), (402, [3.1, 3.1])]
    index = MultiIndex.build(make_df(spark, rows[:-2], VECTOR_SCHEMA)).with_rows(
        make_df(spark, rows[-2:], VECTOR_SCHEMA)
    )
    queries = [rows[0], rows[4], rows[300], rows[-2]]
    assert_same_rows(
        index.search(make_df(spark, queries, VECTOR_SCHEMA), 3, 10),
        brute_force_knn(rows, queries, 3),
    )


def test_probes_of_hot_block_are_split_across_tiles(spark):
    probes_df = spark.range(1010).select(
        F.expr("if(id < 1000, 0L, 1L) AS block"), F.xxhash64("id").alias("query_hash")
    )
    batches_df, blocks_df = assign_tiles(probes_df, spark.range(50).toDF("block"), 100)
    tile_sizes = {
        (block, batch): count
        for block, batch, count in rows_of(batches_df.groupBy(TILE_KEYS).count())
    }
    assert (
        len(tile_sizes) == 11
        and sum(tile_sizes.values()) == 1010
        and max(tile_sizes.values()) < 150
    )
    assert_same_rows(blocks_df, list(tile_sizes))


def test_clustered_vectors_reach_high_recall_with_few_candidates(spark):
    rng = np.random.default_rng(14)
    vectors = rng.normal(size=(60, 16))[rng.integers(0, 60, 5000)] + rng.normal(
        0, 0.2, (5000, 16)
    )
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = MultiIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    num_candidates = index.candidates_for(10, 0.98)
    assert num_candidates < 500
    assert (
        recall(
            index.search(queries_df, 10, num_candidates),
            index.search(queries_df, 10, None),
        )
        > 0.93
    )


def test_handles_invalid_vectors_duplicate_rows_and_column_name_collisions(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, -1.0]), (3, [0.0, -1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (*row, "x")
        for row in [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    ]
    vectors_df = make_df(spark, rows, "cell bigint, id array<double>, vector string")
    index = MultiIndex.build(vectors_df, "cell", "id")
    result_df = index.search(
        vectors_df, 10, index.candidates_for(10, 0.9), "cell", "id"
    )
    assert_same_rows(result_df, brute_force_knn(valid_rows, valid_rows[:3], 10))


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rows_2d = [(vec_id, [1.0, vec_id]) for vec_id in range(5)]
    rows_3d = [(vec_id, [1.0, 2.0, vec_id]) for vec_id in range(5, 8)]
    vectors_df = make_df(spark, rows_2d + rows_3d, VECTOR_SCHEMA)
    expected = [
        *brute_force_knn(rows_2d, rows_2d, 10),
        *brute_force_knn(rows_3d, rows_3d, 10),
    ]
    assert_same_rows(
        VectorIndex.build(vectors_df).search(vectors_df, 10, 0.9), expected
    )
    with pytest.raises(ValueError, match="different lengths"):
        MultiIndex.build(vectors_df)


def test_ranking_is_exact_for_differences_below_dot_product_precision(spark):
    rows = list(
        enumerate((1e9 + np.random.default_rng(17).normal(size=(200, 4))).tolist())
    )
    result_df = MultiIndex.build(make_df(spark, rows, VECTOR_SCHEMA)).search(
        make_df(spark, rows[:20], VECTOR_SCHEMA), 3, None
    )
    assert_same_rows(result_df, brute_force_knn(rows, rows[:20], 3))


def test_empty_table_returns_no_neighbours(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert VectorIndex.build(empty_df).search(empty_df, 10, 0.9).isEmpty()


@pytest.mark.parametrize("indexed_first", [0, 200])
def test_saved_index_can_be_loaded_and_extended(spark, output_dir, indexed_first):
    rows = list(enumerate(np.random.default_rng(15).normal(size=(300, 5)).tolist()))
    original_index = MultiIndex.build(
        make_df(spark, rows[:indexed_first], VECTOR_SCHEMA)
    )
    original_index.save(spark, output_dir)
    loaded_index = MultiIndex.load(spark, output_dir)
    assert np.array_equal(loaded_index.cell_sizes, original_index.cell_sizes)
    assert np.array_equal(
        loaded_index.quantiser.second, original_index.quantiser.second
    )
    extended_index = loaded_index.with_rows(
        make_df(spark, [*rows[indexed_first:], (300, None)], VECTOR_SCHEMA)
    )
    with pytest.raises(ValueError, match="of length 5"):
        extended_index.with_rows(make_df(spark, [(301, [1.0, 2.0])], VECTOR_SCHEMA))
    assert_same_rows(
        extended_index.search(make_df(spark, rows[195:205], VECTOR_SCHEMA), 3, 300),
        brute_force_knn(rows, rows[195:205], 3),
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        extended_index.save(spark, output_dir)


def test_job_meets_recall_target_with_exact_distances(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(
            rows, [row for row in rows if row[0] % 100 == 0], 10
        )
    }
    actual = rows_of(jobs.nearest_neighbours(spark, sample_dir))
    vectors_by_id = dict(rows)
    assert len(actual) == len(ground_truth) and sum(
        (query_id, vec_id) in ground_truth for query_id, _, vec_id, _ in actual
    ) >= 0.9 * len(ground_truth)
    assert_same_rows(
        actual,
        [
            (*row[:3], math.dist(vectors_by_id[row[0]], vectors_by_id[row[2]]))
            for row in actual
        ],
    )
