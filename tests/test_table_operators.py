"""Tests for the merge, comparison and reshaping operators, using standalone DataFrames."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators import merge
from tablewright.operators.compare import derive_audit_trail, diff_by_key, fingerprint
from tablewright.operators.reshape import build_pivot_aggregates, unpivot
from tablewright.sources.scratch import stage
from tests.support.compare import assert_same_rows


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        [(1, "a", 10), (2, "b", None), (5, None, 30)],
        "id bigint, code string, score bigint",
    )


@pytest.fixture
def batch(spark):
    rows = [
        (1, 9, "c", 1),
        (2, 1, "b", 2),
        (3, 8, "c", None),
        (3, 8, "c", None),
        (0, 7, "d", 4),
    ]
    return spark.createDataFrame(
        rows, "seq bigint, id bigint, code string, score bigint"
    )


MERGE_CASES = {
    "ignore": (
        lambda target_df, batch_df: merge.insert_ignore(
            target_df, batch_df, "id", "code"
        ),
        [(1, "a", 10), (2, "b", None), (5, None, 30), (6, "d", 4), (7, "c", 1)],
    ),
    "replace": (
        lambda target_df, batch_df: merge.insert_replace(
            target_df, batch_df, ["id", "code"]
        ),
        [(1, "b", 2), (5, None, 30), (7, "d", 4), (8, "c", None)],
    ),
    "upsert": (
        lambda target_df, batch_df: merge.upsert(
            target_df, batch_df, "id", "code", ["score"]
        ),
        [(1, "a", 10), (2, "b", 2), (5, None, 30), (6, "d", 4), (7, "c", None)],
    ),
}


@pytest.mark.parametrize("apply, expected", MERGE_CASES.values(), ids=MERGE_CASES)
def test_merge_is_idempotent(table, batch, apply, expected):
    merged_df = stage(apply(table, batch).select(table.columns))
    assert_same_rows(merged_df, expected)
    assert_same_rows(apply(merged_df, batch).select(table.columns), expected)


def test_updates_use_original_values_and_null_predicates_leave_rows_unchanged(table):
    is_high_score = F.col("score") > 20
    swapped_df = merge.update_where(
        table, is_high_score, id=F.col("score"), score=F.col("id")
    )
    assert_same_rows(swapped_df, [(1, "a", 10), (2, "b", None), (30, None, 5)])
    assert_same_rows(
        merge.delete_where(table, is_high_score).select("id"), [(1,), (2,)]
    )


def test_defaults_fill_omitted_columns_but_not_nulls(table):
    filled_df = merge.with_defaults(
        table.filter("id = 2"), score=F.lit(0), state=F.lit("new")
    )
    assert_same_rows(filled_df, [(2, "b", None, "new")])


def test_diff_by_key_reports_extra_missing_and_changed_rows(spark, table):
    replica_df = spark.createDataFrame(
        [(1, "a", 10), (1, "A", 10), (5, "", None), (6, "z", 0)], table.schema
    )
    assert_same_rows(
        diff_by_key(table, replica_df, "id"),
        [
            (1, "extra", 1, 2, "code"),
            (2, "missing", 1, 0, None),
            (5, "changed", 1, 1, "code,score"),
            (6, "extra", 0, 1, None),
        ],
    )
    assert diff_by_key(table, table, "id").isEmpty()


def test_audit_trail_includes_changes_to_and_from_null(spark, table):
    after_df = spark.createDataFrame(
        [(1, "a", 10), (5, "e", None), (6, None, None)], table.schema
    )
    assert_same_rows(
        derive_audit_trail(table, after_df, "id"),
        [
            (2, "DELETE", "id", "2", None),
            (2, "DELETE", "code", "b", None),
            (5, "UPDATE", "code", None, "e"),
            (5, "UPDATE", "score", "30", None),
            (6, "INSERT", "id", None, "6"),
        ],
    )


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def compute_fingerprint(*rows):
        df = spark.createDataFrame(list(rows), "a string, b string")
        return df.agg(*fingerprint(df)).first()

    assert compute_fingerprint(("x", None), ("y", "z")) == compute_fingerprint(
        ("y", "z"), ("x", None)
    )
    assert compute_fingerprint(("x", None)) != compute_fingerprint((None, "x"))


def test_pivot_reverses_unpivot(table):
    wide_df = table.select("id", "score", (F.col("id") * 2).alias("double"))
    long_df = unpivot(
        wide_df, ["id"], {"Score": "score", "Double": "double"}, "measure", "value"
    )
    aggs = build_pivot_aggregates(
        {name: F.col("measure") == name for name in ("Score", "Double")}, "value", F.max
    )
    assert long_df.count() == 6
    assert_same_rows(long_df.groupBy("id").agg(*aggs.values()), wide_df)
