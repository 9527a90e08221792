"""Tests for loading tables that exceed the per-task row limit."""

from tablewright.operators import aggregates, constraints
from tablewright.operators.constraints import Constraints, find_duplicate_keys
from tablewright.plans.maintenance.loads import load_database
from tablewright.sources import store
from tablewright.sources.scratch import stage_and_measure
from tests.support.compare import assert_same_rows, get_shuffle_partition_counts

CONSTRAINTS = Constraints("id", unique=(("email",),))


def test_duplicate_detection_bounds_partition_size(spark, monkeypatch):
    partition_counts = []

    def stage_and_measure_spy(df, **metrics):
        partition_counts.extend(get_shuffle_partition_counts(df))
        return stage_and_measure(df, **metrics)

    monkeypatch.setattr(aggregates, "TASK_KEYS", 100)
    monkeypatch.setattr(constraints, "stage_and_measure", stage_and_measure_spy)
    input_df = spark.range(1200).selectExpr(
        "id", "if(id < 400, 0, nullif(least(id, 1198), 500)) AS email"
    )
    duplicates = find_duplicate_keys(input_df, CONSTRAINTS)
    assert max(partition_counts, default=0) >= 24
    assert (duplicates.keys, duplicates.hashes.count()) == ([1], 2)


def test_large_table_is_written_without_sorting_by_destination(
    spark, monkeypatch, output_dir
):
    monkeypatch.setattr(store, "SORTED_ROUTE_ROWS", 3)
    table_store = store.TableStore(spark, output_dir)
    for size in (5, 4):
        raw_tables = {"a": spark.range(size).selectExpr("id", "least(id, 2) AS email")}
        counts_df = load_database(table_store, raw_tables, {"a": CONSTRAINTS})
        assert not any(
            "routed_to=" in folder for folder in table_store.version().folders("a")
        )
        assert_same_rows(
            counts_df,
            [("a", "loaded", 3, 0, 2), ("a", "unique", size - 3, 3, size - 1)],
        )
        assert_same_rows(table_store.read("a"), [(0, 0), (1, 1), (2, 2)])
        assert_same_rows(
            table_store.read("a_quarantine"),
            [(key, 2, "unique") for key in range(3, size)],
        )
