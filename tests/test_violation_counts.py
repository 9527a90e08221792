"""Tests for constraint violation counts on tables that exceed the per-task key limit."""

import pytest

from tablewright.operators import aggregates, constraints
from tablewright.operators.constraints import Constraints, ForeignKey, count_violations
from tests.support.compare import assert_same_rows, get_shuffle_partition_counts


@pytest.mark.parametrize("size", [1200, 2400])
def test_duplicate_check_scales_shuffle_partitions_with_table_size(
    spark, monkeypatch, size
):
    monkeypatch.setattr(aggregates, "TASK_KEYS", 100)
    monkeypatch.setattr(constraints, "SMALL_PARENT_ROWS", 100)
    foreign_keys = (ForeignKey("a", "parent", "id"), ForeignKey("b", "parent", "id"))
    rules = Constraints(
        "id",
        required=("a",),
        checks=("id >= 5",),
        foreign_keys=foreign_keys,
        unique=(("a", "b"),),
    )
    # Each (a, b) key appears twice. The first key contains a null, and the last violates both foreign keys.
    df = spark.range(size).selectExpr("id", "nullif(id DIV 2, 0) AS a", "id DIV 2 AS b")
    counts_df = count_violations(df, rules, {"parent": spark.range(size // 2 - 1)})
    assert max(get_shuffle_partition_counts(counts_df), default=0) >= size / 100
    assert_same_rows(counts_df, [(size, 2, 5, size // 2 - 1, 2)])
