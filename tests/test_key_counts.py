"""Tests for exact key counts on tables that exceed the per-task key limit."""

import pytest

from tablewright.operators import aggregates
from tablewright.operators.profiling import exact_key_counts
from tests.support.compare import assert_same_rows, get_shuffle_partition_counts


@pytest.mark.parametrize("size", [1200, 2400])
def test_exact_key_counts_scales_shuffle_partitions_with_table_size(
    spark, monkeypatch, size
):
    monkeypatch.setattr(aggregates, "TASK_KEYS", 100)
    df = spark.range(size).selectExpr(
        "nullif(id DIV 4, 0) AS a", "if(id % 2 = 0, NULL, 'x') AS b"
    )
    counts_df = exact_key_counts(df, [("a",), ("b",), ("a", "b")])
    partition_counts = get_shuffle_partition_counts(counts_df)
    assert len(partition_counts) == 2 and min(partition_counts) >= size / 100
    assert_same_rows(
        counts_df,
        [
            ("a", size, size // 4, 4.0),
            ("b", size, 2, size / 2),
            ("a,b", size, size // 2, 2.0),
        ],
    )
