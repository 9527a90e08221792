"""Tests that sliced windows and ranks exactly match Spark's native single-task windows and keep slices balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.functions.ordering import desc, as_sort_keys
from tablewright.operators.ranking import tile, with_ranks
from tablewright.operators.windows import (
    SlicedWindow,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_bounded_window,
)
from tests.support.compare import assert_same_rows

ROWS = 6000
WINDOW_CASES = {
    "whole table": ([], ["id"]),
    "mixed directions": ([], ["label", desc("moment"), "id"]),
    "descending text": ([], [desc("label"), desc("id")]),
    "hot group": (["key"], [desc("amount"), "id"]),
    "hot null group": (["label", "key"], ["moment", "id"]),
    "no hot group": (["cold"], ["id"]),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which `key`, `label` and `moment` each have one value on a third of the rows.

    Labels are either null or contain special characters.
    """
    return spark.range(ROWS).selectExpr(
        "id",
        "if(id % 3 = 0, 7, id % 50) AS key",
        "id % 500 AS cold",
        r"if(pmod(hash(id), 3) = 0, NULL, concat('\'\\\"$', '{x}😀', id % 9)) AS label",
        "cast('2025-03-09 02:30:00.0000' || if(id % 3 = 1, 0, nullif(id % 97, 5)) AS timestamp_ntz) AS moment",
        "if(id BETWEEN 0 AND 400 OR id % 11 = 0, NULL, pmod(hash(id, 1), 2000) - 500) AS amount",
    )


@pytest.mark.parametrize("before", [False, True])
@pytest.mark.parametrize(
    "partition_by, order_by", WINDOW_CASES.values(), ids=WINDOW_CASES
)
def test_running_aggregates_match_native_window(rows, partition_by, order_by, before):
    aggregates = {
        "n": running_count(),
        "total": running_sum("amount"),
        "low": running_min("label"),
    }
    aggregates["high"] = running_max(F.struct("amount", "id"))
    native_window = Window.partitionBy(*partition_by).orderBy(
        *[key.column() for key in as_sort_keys(order_by)]
    )
    native_window = native_window.rowsBetween(
        Window.unboundedPreceding, -1 if before else 0
    )
    window = SlicedWindow.fit(rows, order_by, partition_by)
    assert_same_rows(
        window.running(rows, before=before, **aggregates).select("id", *aggregates),
        rows.select(
            "id",
            *[
                agg.aggregate(agg.value).over(native_window)
                for agg in aggregates.values()
            ],
        ),
    )


@pytest.mark.parametrize(
    "shape", ["mixed directions", "hot null group", "no hot group"]
)
def test_preceding_values_match_native_lag(rows, shape):
    partition_by, order_by = WINDOW_CASES[shape]
    native_window = Window.partitionBy(*partition_by).orderBy(
        *[key.column() for key in as_sort_keys(order_by)]
    )
    assert_same_rows(
        SlicedWindow.fit(rows, order_by, partition_by)
        .preceding(rows, "amount", ["a", "b"])
        .select("id", "a", "b"),
        rows.select(
            "id",
            F.lag("amount").over(native_window),
            F.lag("amount", 2).over(native_window),
        ),
    )


@pytest.mark.parametrize(
    "partition_by, order_by", WINDOW_CASES.values(), ids=WINDOW_CASES
)
def test_slices_stay_below_per_task_row_limit(rows, partition_by, order_by):
    window = SlicedWindow.fit(rows, order_by, partition_by)
    max_slice_rows = (
        window.sliced(rows)
        .groupBy(window.slice_column)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < ROWS / 8


def test_small_window_partitions_are_not_split(rows):
    assert not SlicedWindow.fit(rows, ["id"], ["cold"]).has_cuts


def test_slice_boundaries_fitted_on_other_rows_do_not_affect_results(rows):
    window = SlicedWindow.fit(rows.filter("id BETWEEN 2000 AND 2600"), ["id"])
    sparse_df = rows.filter("id % 200 = 0")
    assert_same_rows(
        window.running(sparse_df, n=running_count()).select("id", "n"),
        [(200 * n, n + 1) for n in range(30)],
    )


def test_supports_thousands_of_slices(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1000"})
    df = spark.range(100_000)
    window = SlicedWindow.fit(df, [desc("id")])
    configure({"spark.sql.shuffle.partitions": "8"})
    assert window.sliced(df).select(window.slice_column).distinct().count() == 4096
    assert window.running(df, n=running_count()).filter("id + n <> 100000").isEmpty()


@pytest.mark.parametrize("block_rows", [2, 7, None])
def test_bounded_window_spans_block_boundaries(spark, block_rows):
    def build_columns(window):
        rolling_sum = F.sum("id").over(window.rowsBetween(-2, 0))
        return {
            "far": F.lag("id", 5).over(window),
            "next": F.lead("id", 3).over(window),
            "recent": rolling_sum,
        }

    df = spark.range(100).selectExpr("id", "id % 2 AS side", "id div 2 + 1 AS position")
    assert_same_rows(
        with_bounded_window(
            df,
            "position",
            build_columns,
            back=5,
            ahead=3,
            partition_by=["side"],
            block_rows=block_rows,
        ),
        df.withColumns(build_columns(Window.partitionBy("side").orderBy("position"))),
    )


@pytest.mark.parametrize("kind", ["bigint", "decimal(4,0)"])
@pytest.mark.parametrize("partition_by", [[], ["label"]])
def test_ranks_match_native_window(rows, kind, partition_by):
    typed_df = rows.withColumn("amount", F.col("amount").cast(kind))
    native_window = Window.partitionBy(*partition_by).orderBy(F.desc("amount"))
    assert_same_rows(
        with_ranks(
            typed_df, typed_df, desc("amount"), partition_by, a="rank", b="dense_rank"
        ).select("id", "a", "b"),
        typed_df.select(
            "id", F.rank().over(native_window), F.dense_rank().over(native_window)
        ),
    )


@pytest.mark.parametrize("tiles", [1, 4, 10])
def test_tile_matches_ntile_for_every_table_size(spark, tiles):
    df = spark.range(1, 25).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS position"
    )
    assert_same_rows(
        df.withColumn("tile", tile("position", "size", tiles)),
        df.withColumn(
            "tile", F.ntile(tiles).over(Window.partitionBy("size").orderBy("position"))
        ),
    )
