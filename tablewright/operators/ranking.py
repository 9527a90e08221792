"""Ranking with ties, NTILE bucketing and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.numeric import truncated_quotient
from tablewright.functions.ordering import Order, SortKey, as_sort_keys
from tablewright.operators.joins import join_null_safe
from tablewright.operators.windows import SlicedWindow, running_count, running_sum
from tablewright.sources.scratch import stage


def _is_low_cardinality_type(data_type: DataType) -> bool:
    return isinstance(data_type, DecimalType) and data_type.precision <= 5


def value_ranks(
    df: DataFrame, sort_key: SortKey, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rank the distinct values in each group, treating null as the lowest value.

    Returns one row per group and value with ``rank`` (1 plus preceding rows), ``dense_rank`` (1 plus preceding
    distinct values) and ``rows_through`` (cumulative row count, including ties). Only counts are shuffled and sorted.
    """
    counts = df.groupBy(*partition_by, sort_key.name).agg(F.count("*").alias("_ties"))
    if _is_low_cardinality_type(df.schema[sort_key.name].dataType):
        window = SlicedWindow([sort_key], partition_by)
    else:
        counts = stage(counts)
        window = SlicedWindow.fit(counts, [sort_key], partition_by)
    ranks = window.running(
        counts, dense_rank=running_count(), rows_through=running_sum("_ties")
    )
    return ranks.withColumn("rank", F.col("rows_through") - F.col("_ties") + 1).drop(
        "_ties"
    )


def with_ranks(
    df: DataFrame,
    source: DataFrame,
    sort_key: SortKey,
    partition_by: Sequence[str] = (),
    **aliases: str,
) -> DataFrame:
    """Join the ``value_ranks`` of ``source`` onto ``df``. For example, ``place="rank"`` adds ``rank`` as ``place``."""
    join_keys = [*partition_by, sort_key.name]
    ranks = value_ranks(source, sort_key, partition_by)
    selected_ranks = ranks.select(
        *join_keys,
        *[F.col(rank_column).alias(alias) for alias, rank_column in aliases.items()],
    )
    return join_null_safe(df, stage(selected_ranks), join_keys, "left")


def top_values(
    df: DataFrame,
    sort_key: SortKey,
    partition_by: Sequence[str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return all rows with one of their group's top ``k`` distinct values, with the dense rank in ``rank_column``."""
    join_keys = [*partition_by, sort_key.name]
    top_ranks = value_ranks(df, sort_key, partition_by).filter(F.col("dense_rank") <= k)
    return join_null_safe(
        df,
        stage(top_ranks.select(*join_keys, F.col("dense_rank").alias(rank_column))),
        join_keys,
    )


def top_rows(df: DataFrame, order_by: Order, k: int, rank_column: str) -> DataFrame:
    """Return the top ``k`` rows overall, numbered in ``rank_column``. Each task emits only its local top ``k``."""
    sort_columns = [key.column() for key in as_sort_keys(order_by)]
    return (
        df.orderBy(*sort_columns)
        .limit(k)
        .withColumn(
            rank_column,
            F.row_number().over(Window.orderBy(*sort_columns)).cast("bigint"),
        )
    )


def tile(row_number: ColumnOrName, row_count: ColumnOrName, num_tiles: int) -> Column:
    """Return each row's 1-based tile number, like SQL NTILE. Tiles are nearly equal in size, with larger ones first."""
    index = as_column(row_number) - 1
    row_count = as_column(row_count)
    base_size = truncated_quotient(row_count, num_tiles)
    num_large_tiles = row_count % num_tiles
    in_large_tile = index < num_large_tiles * (base_size + 1)
    return 1 + F.when(
        in_large_tile, truncated_quotient(index, base_size + 1)
    ).otherwise(truncated_quotient(index - num_large_tiles, base_size))
