"""First-writer-wins conflict resolution across multiple unique keys.

A row is accepted unless an earlier accepted row shares one of its keys, so rejected rows never block others. With one
key this reduces to a minimum per key value. With several, the outcome can depend on a chain of conflicts: row A is
rejected for sharing an id with row B, unless B was itself rejected for sharing an email with row C.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import any_null
from tablewright.operators.aggregates import aggregate_by_key
from tablewright.operators.components import find_component_roots
from tablewright.operators.joins import union_all
from tablewright.operators.windows import with_row_number
from tablewright.sources.scratch import release_staged, stage, stage_and_count

# Maximum number of rows from one conflict chain that a task processes per pass.
CHAIN_ROWS = 2**20


def key_value(columns: Sequence[str]) -> Column:
    """Return the key columns as a struct, or null if any of them is null. Null keys never conflict."""
    return F.when(~any_null(*columns), F.struct(*columns))


def resolve_key_conflicts(candidates: DataFrame) -> DataFrame:
    """Return the accepted rows. ``turn`` is a unique ordering column, and every other column is a key.

    Each pass accepts the rows that come first on all their keys and rejects those that conflict with them. It uses
    only min aggregations and joins, however many rows share a key value. If a pass fails to halve the pending rows,
    the remainder consists of conflict chains, which are resolved sequentially.
    """
    keys = [name for name in candidates.columns if name != "turn"]
    pending = stage(candidates)
    n_pending = math.inf
    accepted = []
    while n_pending:
        accepted.append(stage(_filter_first_on_all_keys(pending, keys)))
        previous, (pending, n_remaining) = pending, stage_and_count(
            _drop_conflicting_rows(pending, accepted[-1], keys)
        )
        release_staged(previous)
        if n_remaining > n_pending / 2:
            accepted.append(
                pending.join(
                    _resolve_conflict_chains(pending, keys), "turn", "left_semi"
                )
            )
            break
        n_pending = n_remaining
    return union_all(accepted).select(candidates.columns)


def _filter_first_on_all_keys(pending: DataFrame, keys: Sequence[str]) -> DataFrame:
    df = pending
    for key in keys:
        first_per_key = aggregate_by_key(pending, key, first=F.min("turn"))
        df = (
            df.join(first_per_key, key, "left")
            .filter("first IS NULL OR first = turn")
            .drop("first")
        )
    return df


def _drop_conflicting_rows(
    pending: DataFrame, accepted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows that share a key with an accepted row (including that row itself) and rows whose keys are all null."""
    for key in keys:
        pending = pending.join(accepted.select(key), key, "left_anti")
    return pending.dropna("all", subset=keys)


def _resolve_conflict_chains(pending: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the accepted ``turn`` values, scanning each connected component (``lane``) in order, chunk by chunk."""
    df = numbered = stage(with_row_number(pending, "number", ["turn"]))
    for key in keys:
        # Encode each key value as the row number of its first occurrence.
        first_per_key = aggregate_by_key(numbered, key, first=F.min("number"))
        df = (
            df.join(first_per_key, key, "left")
            .withColumn(key, F.col("first"))
            .drop("first")
        )
    df = stage(df)
    edges = df.select(
        F.col("number").alias("node"), F.explode(F.array(*keys)).alias("other")
    ).filter("other < node")
    roots = find_component_roots(stage(edges.distinct())).toDF("number", "root")
    with_component = stage(
        df.join(roots, "number", "left").withColumn(
            "lane", F.coalesce("root", "number")
        )
    )
    remaining, n_rows = stage_and_count(
        with_row_number(with_component, "place", ["number"], ["lane"])
    )
    release_staged(numbered, df, with_component)
    accepted = []
    while n_rows:
        chunk = remaining.filter(F.col("place") <= CHAIN_ROWS * (len(accepted) + 1))
        sorted_chunk = chunk.repartition("lane").sortWithinPartitions("lane", "place")
        accepted.append(
            stage(
                sorted_chunk.mapInArrow(_make_conflict_resolver(keys), remaining.schema)
            )
        )
        previous, (remaining, n_rows) = remaining, stage_and_count(
            _drop_conflicting_rows(remaining, accepted[-1], keys)
        )
        release_staged(previous)
    return union_all(accepted).select("turn")


def _make_conflict_resolver(
    keys: Sequence[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. The closure is pickled by value, so executors need not import this package."""

    def filter_accepted_rows(batches):
        current_component, seen_keys = None, set()
        for batch in batches:
            accept_mask = []
            for component, *values in zip(
                *(batch[name].to_pylist() for name in ("lane", *keys))
            ):
                if component != current_component:
                    current_component, seen_keys = component, set()
                row_keys = [
                    value * len(keys) + index
                    for index, value in enumerate(values)
                    if value is not None
                ]
                accept_mask.append(seen_keys.isdisjoint(row_keys))
                if accept_mask[-1]:
                    seen_keys.update(row_keys)
            yield batch.filter(pa.array(accept_mask, pa.bool_()))

    return filter_accepted_rows
