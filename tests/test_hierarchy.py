"""Tests for hierarchy traversal on graphs too costly for level-by-level recursion: long chains, long cycles, stars."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.operators.hierarchy import find_detached, roll_up, trace_to_roots
from tests.support.compare import assert_same_rows


def make_parent_chain(nodes, first_parent):
    return dict(zip(nodes, [first_parent, *nodes]))


def tangle(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, -1, *range(200)]) for node in range(200)}


HIERARCHY_CASES = {
    "deep chain": make_parent_chain(range(257), None)
    | make_parent_chain(range(300, 364), 999),
    "low ids under a long cycle": make_parent_chain(range(500, 537), 536)
    | make_parent_chain(range(70, 0, -1), 510),
    "cycles of two, four and one": make_parent_chain([1, 2], 2)
    | make_parent_chain([3, 4, 5, 6], 6)
    | {7: 7, 8: 7},
    "star": {0: None} | {node: 0 for node in range(1, 300)},
    "tangle": tangle(5),
}


def trace_ancestors(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]]


@pytest.mark.parametrize("parents", HIERARCHY_CASES.values(), ids=HIERARCHY_CASES)
def test_hierarchy_operators_match_naive_traversal(spark, parents):
    levels = []
    detached = []
    sizes = Counter()
    heights = Counter()
    for node in parents:
        path, end = trace_ancestors(parents, node)
        if end is None:
            levels.append((node, path[-1], len(path) - 1))
            for distance, ancestor in enumerate(path):
                sizes[ancestor] += 1
                heights[ancestor] = max(heights[ancestor], distance)
        elif end in path:
            detached.append(
                (
                    node,
                    "in_cycle" if end == node else "under_cycle",
                    min(path[path.index(end) :]),
                )
            )
        else:
            detached.append((node, "orphaned", end))

    edges = spark.createDataFrame(
        pa.table({"node": [*parents], "parent": [*parents.values()]})
    )
    edges = edges.withColumn("size", F.lit(1))
    assert_same_rows(trace_to_roots(edges), levels)
    assert_same_rows(find_detached(edges), detached)
    assert_same_rows(
        roll_up(edges, ["size"]).select("node", "size", "height"),
        [(node, sizes[node], heights[node]) for node in sizes],
    )
