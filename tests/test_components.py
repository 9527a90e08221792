"""Tests for connected components."""

import random

from tablewright.operators.components import find_component_roots
from tablewright.sources.scratch import stage
from tests.support.compare import assert_same_rows


def test_finds_roots_of_shuffled_path_and_star_with_high_id_center(spark):
    path = random.Random(5).sample(range(-500, 500), 100)
    pairs = [*zip(path, path[1:]), *((2000, node) for node in range(1000, 1300))]
    edges = stage(
        spark.createDataFrame(
            [(max(pair), min(pair)) for pair in pairs], "node bigint, other bigint"
        )
    )
    expected = [(node, min(path)) for node in sorted(path)[1:]] + [
        (node, 1000) for node in [*range(1001, 1300), 2000]
    ]
    assert_same_rows(find_component_roots(edges), expected)
