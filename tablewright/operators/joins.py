"""Common join and union patterns used in reports.

None of them forces a broadcast: Spark broadcasts a side when its measured size allows, and otherwise
shuffles with adaptive skew handling. Child rows are reduced to one per key before being joined to a parent.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_of, alias_columns


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_parent_flag(
    df: DataFrame, column: str, parent_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add a non-null flag for whether ``column`` exists in ``parent_keys``, a single column of unique keys."""
    joined = df.join(
        parent_keys.toDF(flag_column), F.col(column) == F.col(flag_column), "left"
    )
    return joined.withColumn(flag_column, F.isnotnull(flag_column))


def with_child_summary(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    zero: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add aggregates over each parent's children. Childless parents get null, or 0 for columns in ``zero``.

    Each child table is aggregated before the join, so chaining calls over several tables never causes fan-out.
    """
    joined = parents.join(
        children.groupBy(key).agg(*alias_columns(**measures)), key, "left"
    )
    return joined.withColumns({name: F.coalesce(name, F.lit(0)) for name in zero})


def find_childless_parents(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Return the parent rows that no child row references."""
    return parents.join(children.select(key).distinct(), key, "left_anti")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(
    label_column: str, tables: Mapping[object, DataFrame]
) -> DataFrame:
    """Union tables, prepending a ``label_column`` that identifies each row's source table."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in tables.items()
    )
