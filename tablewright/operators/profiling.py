"""Profiling statistics for keys and raw values. Each function reads only the requested columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.text import value_type, parse_bigint
from tablewright.operators.aggregates import aggregate_high_cardinality
from tablewright.operators.joins import union_all

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14


def _aggregate_to_rows(
    df: DataFrame, agg_exprs_by_row: Sequence[Sequence[Column]]
) -> DataFrame:
    return df.agg(
        F.array(*[F.struct(*exprs) for exprs in agg_exprs_by_row]).alias("rows")
    ).select(F.inline("rows"))


def exact_key_counts(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Count the rows, distinct values and rows per value of each composite key. Null counts as a value."""
    row_count = df.count()

    def profile_key(key: Sequence[str]) -> DataFrame:
        agg_exprs = alias_columns(
            row_count=F.zeroifnull(F.sum("_rows")), distinct_keys=F.count("*")
        )
        value_counts = aggregate_high_cardinality(
            df, key, row_count, _rows=F.count("*")
        )
        return value_counts.agg(F.lit(",".join(key)).alias("key_columns"), *agg_exprs)

    return union_all(map(profile_key, keys)).withColumn(
        "rows_per_key", F.try_divide("row_count", "distinct_keys")
    )


def estimated_key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and approximate distinct counts for each column. Only sketches are shuffled."""
    agg_exprs_by_row = [
        alias_columns(
            column_name=F.lit(name),
            row_count=F.count("*"),
            null_count=F.count_if(F.isnull(name)),
            approx_distinct=F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_BITS)),
        )
        for name in columns
    ]
    return _aggregate_to_rows(df, agg_exprs_by_row)


def type_profile(df: DataFrame, column: str) -> DataFrame:
    """Count a string column's values by inferred type, with the minimum and maximum of the integer values."""
    integer_value = parse_bigint(column)
    return df.groupBy(value_type(column).alias("value_type")).agg(
        *alias_columns(
            value_count=F.count("*"),
            min_integer=F.min(integer_value),
            max_integer=F.max(integer_value),
        )
    )
