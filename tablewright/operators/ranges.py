"""Integer sets stored as tables of disjoint, inclusive ranges from ``first`` to ``last``.

Delivered log offsets are nearly consecutive, so the range count grows with the number of gaps rather than the log
size. Ranges never cross block boundaries (about a million integers per block), and a task sorts one block at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions.columns import is_true, alias_columns

RANGE_SCHEMA = "first bigint, last bigint"
BLOCK_BITS = 20


def get_block_id(column: str) -> Column:
    """Return the ID of the block containing each value of ``column``."""
    return F.shiftright(column, BLOCK_BITS)


def find_numbers_in_ranges(ranges: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return the distinct values of the single-column ``numbers`` that fall within any range.

    The inputs are unioned and sorted instead of joined, so the cost depends on their combined size
    regardless of how many ranges a block has.
    """
    matched = _union_with_running_max(ranges, numbers).filter(
        "is_number AND first <= reach"
    )
    return matched.select(F.col("first").alias(numbers.columns[0]))


def merge_into_ranges(ranges: DataFrame, numbers: DataFrame) -> DataFrame:
    """Add the values of the single-column ``numbers`` and merge adjacent or overlapping ranges. Nulls are ignored."""
    is_range_start = ~is_true(F.col("first") - F.col("reach") <= 1)
    range_start = F.max(F.when(is_range_start, F.col("first"))).over(
        _block_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    grouped = (
        _union_with_running_max(ranges, numbers)
        .withColumn("start", range_start)
        .groupBy("block", "start")
    )
    return grouped.agg(F.max("last").alias("last")).select(
        F.col("start").alias("first"), "last"
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("block").orderBy("first", "is_number")


def _union_with_running_max(ranges: DataFrame, numbers: DataFrame) -> DataFrame:
    """Union the ranges and distinct numbers, adding ``reach``: the maximum ``last`` of preceding rows in the block."""
    points = (
        numbers.toDF("first")
        .dropna()
        .distinct()
        .select("first", *alias_columns(last="first", is_number=F.lit(True)))
    )
    combined = ranges.select("first", "last", F.lit(False).alias("is_number")).union(
        points
    )
    running_max = F.max("last").over(
        _block_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return combined.withColumn("block", get_block_id("first")).withColumn(
        "reach", running_max
    )
