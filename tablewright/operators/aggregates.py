"""Helpers for joining aggregates back to rows, high-cardinality grouping and string aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column, alias_columns
from tablewright.operators.joins import join_null_safe
from tablewright.sources.scratch import stage

# Approximate number of keys a task holds in memory, and number of rows sampled per task to detect hot keys.
TASK_KEYS = 500_000
SAMPLE_PER_TASK = 1000


def with_global_aggregates(
    df: DataFrame, source: DataFrame, **measures: Column
) -> DataFrame:
    """Add aggregates over all of ``source`` to every row using a single scalar subquery."""
    global_aggs = source.agg(F.struct(*alias_columns(**measures))).scalar()
    return df.withColumn("_overall", global_aggs).select(*df.columns, "_overall.*")


def aggregate_by_key(df: DataFrame, key: str, **measures: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to skewed data.

    Spark's skew join optimisation applies only if both sides come directly from a shuffle. Grouping by a struct of
    the key forces that shuffle, whereas the plain key would let the join reuse the aggregate's partitioning.
    """
    return (
        df.groupBy(F.struct(key).alias("_key"))
        .agg(*alias_columns(**measures))
        .select("_key.*", *measures)
    )


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], row_count: int, /, **measures: Column
) -> DataFrame:
    """Aggregate by potentially near-unique keys with bounded memory per task.

    With a plain ``groupBy``, each task holds every key in its input split. This first repartitions by key into
    partitions of about ``TASK_KEYS`` rows, based on ``row_count``, which may be an overestimate. Low-cardinality keys
    and hot keys use map-side partial aggregation instead. Sampling only selects the strategy; the result is exact.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*alias_columns(**measures))

    if row_count <= TASK_KEYS:
        return aggregate(df)
    key_hash = F.xxhash64(*keys)
    cardinality, hot_hashes = _sample_keys(df, key_hash)
    if cardinality <= TASK_KEYS:
        return aggregate(df)
    n_partitions = max(
        math.ceil(row_count / TASK_KEYS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot = key_hash.isin(hot_hashes) if hot_hashes else F.lit(False)
    return aggregate(df.filter(~is_hot).repartition(n_partitions, *keys)).unionByName(
        aggregate(df.filter(is_hot))
    )


def _sample_keys(df: DataFrame, key_hash: Column) -> tuple[float, list[int]]:
    """Return a high estimate of key cardinality and the hashes of keys that fill over a quarter of a partition."""
    fraction = min(1.0, SAMPLE_PER_TASK / TASK_KEYS)
    sampled = df.sample(fraction, seed=0).groupBy(key_hash.alias("hash")).count()
    freq = F.col("count")
    # Each key sampled exactly once may represent up to 1 / fraction distinct keys.
    cardinality = F.count("*") + F.count_if(freq == 1) * (1 / fraction - 1)
    return tuple(
        sampled.agg(
            cardinality,
            F.collect_list(F.when(freq > fraction * TASK_KEYS / 4, F.col("hash"))),
        ).first()
    )


def with_group_stats(
    df: DataFrame, source: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Add per-group aggregates from ``source`` to every row. Null keys form their own group.

    An unordered window would send a whole group to one task. This pre-aggregates the groups and joins them
    back, which also avoids shuffling ``df`` when there are few enough groups to broadcast.
    """
    return join_null_safe(
        df, stage(source.groupBy(*keys).agg(*alias_columns(**measures))), keys, "left"
    )


def concat_sorted(value: ColumnOrName, separator: str, times: ColumnOrName) -> Column:
    """Concatenate a group's non-null strings in code point order, each repeated ``times``; null if there are none.

    Expects one row per distinct value along with its count, so a task handles only the group's distinct values
    and the output string rather than all of its rows.
    """
    entry = F.struct(*alias_columns(text=value, times=as_column(times).cast("int")))
    entries = F.sort_array(F.collect_list(F.when(F.isnotnull(value), entry)))
    runs = F.transform(
        entries,
        lambda x: F.concat(
            x["text"], F.repeat(F.concat(F.lit(separator), x["text"]), x["times"] - 1)
        ),
    )
    return F.when(F.count(value) > 0, F.array_join(runs, separator))


def concat_sorted_distinct(value: ColumnOrName, separator: str) -> Column:
    """Concatenate a group's distinct non-null strings in code point order; null if there are none."""
    return F.when(
        F.count(value) > 0, F.array_join(F.sort_array(F.collect_set(value)), separator)
    )
