"""Tests that loads and backups of large tables avoid unnecessary shuffles and I/O."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright.operators import aggregates
from tablewright.operators.constraints import (
    Constraints,
    ForeignKey,
    with_row_violation,
)
from tablewright.sources.snapshots import back_up, restore
from tablewright.sources.store import TableStore
from tests.support.compare import assert_same_rows, get_query_plan


def test_snapshot_is_compressed_and_restorable(spark, output_dir):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "id AS enrollment_id", "'2024-Fall' AS semester"
    )
    back_up(spark, {"a": df}, output_dir)
    (file,) = Path(TableStore(spark, output_dir).version().folders("a")[0]).glob(
        "part-*"
    )
    assert file.stat().st_size < len(gzip.decompress(file.read_bytes())) / 5
    assert_same_rows(restore(spark, output_dir).read("a"), df)


def test_foreign_key_check_against_large_parent_does_not_shuffle_child_rows(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    constraints = Constraints(
        "id", foreign_keys=(ForeignKey("parent_id", "parent", "id"),)
    )
    child_df = spark.createDataFrame(
        [(1, 7), (2, None), (3, -1), (4, -1), (5, 7)], "id long, parent_id long"
    )
    validated_df = with_row_violation(
        child_df, constraints, {"parent": spark.range(300_000)}
    )
    assert not re.search(r"\bExchange\b", get_query_plan(validated_df))
    rejected_rows = [(3, -1, "foreign_key"), (4, -1, "foreign_key")]
    assert_same_rows(
        validated_df, [(1, 7, None), (2, None, None), (5, 7, None), *rejected_rows]
    )


@pytest.mark.parametrize(
    "key", ["id", "id % 3", "if(id % 3 = 0, 0, id DIV 2)", "if(id % 3 = 0, NULL, id)"]
)
def test_high_cardinality_aggregation_is_exact_for_any_key_distribution(
    spark, monkeypatch, key
):
    monkeypatch.setattr(aggregates, "TASK_KEYS", 200)
    monkeypatch.setattr(aggregates, "SAMPLE_PER_TASK", 20)
    df = spark.range(3000).selectExpr("id", f"{key} AS key")
    totals_df = aggregates.aggregate_high_cardinality(
        df, ["key"], 3000, total=F.sum("id")
    )
    assert_same_rows(totals_df, df.groupBy("key").agg(F.sum("id")))


def test_hot_key_is_excluded_from_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "TASK_KEYS", 200)
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    shuffled_dfs = []
    original = type(df).repartition
    monkeypatch.setattr(
        type(df),
        "repartition",
        lambda *args: shuffled_dfs.append(original(*args)) or shuffled_dfs[-1],
    )
    aggregates.aggregate_high_cardinality(df, ["key"], 3000, rows=F.count("*"))
    partition_sizes = [
        row["count"]
        for row in shuffled_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 200
