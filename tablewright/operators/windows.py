"""Skew-tolerant window functions that stay parallel when a group, or the whole table, is too large for one task.

A standard Spark window processes each group in one task. ``SlicedWindow`` samples the rows once, detects
skewed groups and range-partitions them into slices by sort order. Each slice is windowed independently,
then merged with the aggregate of the preceding slices. Sampling affects only the slice boundaries, never
the result, and the boundaries are literals in the plan, so slicing is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column, alias_columns
from tablewright.functions.numeric import truncated_quotient
from tablewright.functions.ordering import (
    Order,
    SortKey,
    as_sort_keys,
    composite_sort_key,
)
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import checkpoint

SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 20
# Caps the size of the collected sample and the broadcast slice totals, regardless of input size.
MAX_SLICES = 2**15


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum that ignores nulls and is null until the first non-null value."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
    )


def running_count() -> RunningAggregate:
    """Build a running row count."""
    return running_sum(F.lit(1))


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Build a running minimum that ignores nulls."""
    return RunningAggregate(as_column(value), F.min, F.least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum that ignores nulls. For structs starting with the sort column, this is the latest."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


class SlicedWindow:
    """An ordered window that splits skewed groups. Build it with ``fit`` unless all groups are known to be small.

    ``order_by`` should be unique within a group. Null keys form their own group, and without
    ``partition_by`` the whole table is one group.
    """

    def __init__(self, order_by: Order, partition_by: Sequence[str] = ()):
        self.order_by = as_sort_keys(order_by)
        self.partition_by = list(partition_by)
        self.slice_column = f"_slice_{uuid4().hex[:8]}"
        self._hash_column, self._hot_column = (
            f"{self.slice_column}_hash",
            f"{self.slice_column}_hot",
        )
        self._hot_groups: list[int] = []
        self._cuts: list[str] = []

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        order_by: Order,
        partition_by: Sequence[str] = (),
        rows: int | None = None,
    ) -> SlicedWindow:
        """Choose slice boundaries from a sample of ``df``. They can be reused for any table with similar keys.

        This evaluates ``df``, so pass a plain scan or a staged table, and its row count as ``rows`` if known.
        """
        window = cls(order_by, partition_by)
        sample = window._sorted_sample(df, df.count() if rows is None else rows)
        sizes = Counter(group for group, _ in sample)
        hot_rows = [
            (group, position)
            for group, position in sample
            if sizes[group] > 2 * SAMPLED_ROWS_PER_SLICE
        ]
        if hot_rows:
            num_slices = min(
                2 ** round(math.log2(len(hot_rows) / SAMPLED_ROWS_PER_SLICE)),
                MAX_SLICES,
            )
            window._hot_groups = sorted({group for group, _ in hot_rows})
            window._cuts = [
                hot_rows[index * len(hot_rows) // num_slices][1]
                for index in range(1, num_slices)
            ]
        return window

    @property
    def has_cuts(self) -> bool:
        """Whether any group was too large for one task and is split into slices."""
        return bool(self._cuts)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``slice_column``, which identifies a row's group and slice, and two helper columns.

        Multiple ``running`` calls on the result share a single shuffle and sort.
        """
        if self.slice_column in df.columns:
            return df
        numbered = (
            self._with_slice_number(df)
            if self._cuts
            else df.withColumn("_number", F.lit(0))
        )
        # Wrapping the keys in a struct stops Spark from reusing an existing partitioning by group alone. The hash
        # sorts faster than the struct, and the flag lets a filter on hot rows be pushed down through the window.
        slice_key = F.struct(*self.partition_by, "_number")
        added = {
            self.slice_column: slice_key,
            self._hash_column: F.xxhash64(slice_key),
            self._hot_column: self._is_hot(),
        }
        return numbered.select(*df.columns, *alias_columns(**added))

    def running(
        self, df: DataFrame, *, before: bool = False, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates within each group, excluding the current row if ``before`` is set.

        Slice totals are computed eagerly, so ``df`` must be deterministic.
        """
        rows = self.sliced(df)
        frame = self._within_slice().rowsBetween(
            Window.unboundedPreceding, -1 if before else 0
        )
        result = rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(frame)
                for name, agg in aggregates.items()
            }
        )
        if self._cuts:
            prefix_totals = F.broadcast(self._totals_before_slices(rows, aggregates))
            result = result.join(prefix_totals, self.slice_column, "left").withColumns(
                {
                    name: agg.merge(F.col(f"_earlier_{name}"), F.col(name))
                    for name, agg in aggregates.items()
                }
            )
        return result.select(*dict.fromkeys([*df.columns, *aggregates]))

    def preceding(self, df: DataFrame, value: str, names: Sequence[str]) -> DataFrame:
        """Add lags of ``value`` at offsets 1, 2 and so on, one per entry in a short list of ``names``.

        The rows just before each slice are broadcast, so this needs no extra shuffle on ``sliced`` input.
        """
        rows = self.sliced(df)
        window = self._within_slice()
        lags = {
            name: F.lag(value, offset).over(window)
            for offset, name in enumerate(names, 1)
        }
        result = rows.withColumns({**lags, "_place": F.row_number().over(window)})
        if self._cuts:
            row_number = F.col("_place")
            boundary_rows = F.broadcast(
                self._rows_before_slices(rows, value, len(names))
            )
            result = result.join(boundary_rows, self.slice_column, "left").withColumns(
                {
                    name: F.when(row_number > offset, F.col(name)).otherwise(
                        F.get("_handed", offset - row_number)
                    )
                    for offset, name in enumerate(names, 1)
                }
            )
        return result.select(*df.columns, *names)

    def without_ties(self, df: DataFrame) -> DataFrame:
        """Deduplicate each group on the sort key, reusing the window's shuffle."""
        sort_key = F.struct(*[key.name for key in self.order_by])
        is_tie = sort_key.eqNullSafe(F.lag(sort_key).over(self._within_slice()))
        return (
            self.sliced(df)
            .withColumn("_is_tie", is_tie)
            .filter("NOT _is_tie")
            .select(*df.columns)
        )

    def _within_slice(self) -> WindowSpec:
        by_slice = Window.partitionBy(
            self._hash_column, self.slice_column, self._hot_column
        )
        return by_slice.orderBy(*[key.column() for key in self.order_by])

    def _position(self, df: DataFrame) -> Column:
        return composite_sort_key(df, [*self.partition_by, *self.order_by])

    def _group_hash(self) -> str:
        return f"xxhash64({', '.join(['0', *(f'`{name}`' for name in self.partition_by)])})"

    def _is_hot(self) -> Column:
        hashes = ", ".join(f"{group}L" for group in self._hot_groups)
        return F.expr(f"{self._group_hash()} IN ({hashes})" if hashes else "false")

    def _sorted_sample(self, df: DataFrame, rows: int) -> list[tuple[int, str]]:
        """Collect a bounded, sorted sample of (group hash, JSON-encoded sort key) pairs."""
        sample_size = (
            min(shuffle_partitions(df.sparkSession) * SLICES_PER_PARTITION, MAX_SLICES)
            * SAMPLED_ROWS_PER_SLICE
        )
        sample = df.sample(fraction=min(1.0, sample_size / max(rows, 1)), seed=0)
        keys = sample.select(
            *alias_columns(
                group=F.expr(self._group_hash()), _position=self._position(df)
            )
        )
        as_json = F.to_json(
            "_position", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        )
        return (
            keys.orderBy("_position")
            .limit(2 * sample_size)
            .select("group", as_json)
            .collect()
        )

    def _with_slice_number(self, df: DataFrame) -> DataFrame:
        """Assign hot rows a slice number by binary search over the boundaries, one projection per step; others get 0."""
        rows = df.select(
            "*",
            *alias_columns(
                _position=F.when(self._is_hot(), self._position(df)), _number=F.lit(0)
            ),
        )
        boundaries_type = f"array<{rows.schema['_position'].dataType.simpleString()}>"
        stride = len(self._cuts) + 1
        while stride > 1:
            # Hex-encode the sampled values to avoid quoting and Spark's variable substitution.
            literal = (
                f"[{','.join(self._cuts[stride // 2 - 1 :: stride])}]".encode().hex()
            )
            boundary = (
                f"get(from_json(string(X'{literal}'), '{boundaries_type}'), _number)"
            )
            rows = rows.withColumn(
                "_number", F.expr(f"_number * 2 + if(_position >= {boundary}, 1, 0)")
            )
            stride //= 2
        return rows

    def _rows_before_slices(self, rows: DataFrame, value: str, count: int) -> DataFrame:
        """Return the last ``count`` values before each slice, latest first. Tasks shuffle only that many per slice."""
        reverse_order = [
            SortKey(key.name, not key.descending).column() for key in self.order_by
        ]
        reverse_rank = F.row_number().over(
            Window.partitionBy(self._hash_column, self.slice_column).orderBy(
                *reverse_order
            )
        )
        tails = rows.filter(self._hot_column).select(
            self.slice_column, value, reverse_rank.alias("_from_end")
        )
        slice_key = F.col(self.slice_column)
        by_group = Window.partitionBy(*[slice_key[name] for name in self.partition_by])
        window = by_group.orderBy(slice_key["_number"], F.desc("_from_end"))
        lags = F.array(
            *[F.lag(value, offset).over(window) for offset in range(1, count + 1)]
        )
        tails = tails.filter(F.col("_from_end") <= count).withColumn("_before", lags)
        return checkpoint(
            tails.groupBy(self.slice_column).agg(
                F.max_by("_before", "_from_end").alias("_handed")
            )
        )

    def _totals_before_slices(
        self, rows: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the rows preceding each slice in its group. Returns at most two rows per boundary at any scale."""
        prefix_aggs = {f"_earlier_{name}": agg for name, agg in aggregates.items()}
        per_slice = [
            agg.aggregate(agg.value).alias(name) for name, agg in prefix_aggs.items()
        ]
        totals = (
            rows.filter(self._hot_column).groupBy(self.slice_column).agg(*per_slice)
        )
        slice_key = F.col(self.slice_column)
        frame = Window.partitionBy(
            *[slice_key[name] for name in self.partition_by]
        ).orderBy(slice_key["_number"])
        frame = frame.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals = {
            name: agg.aggregate(F.col(name)).over(frame)
            for name, agg in prefix_aggs.items()
        }
        return checkpoint(totals.withColumns(prefix_totals))


def with_row_number(
    df: DataFrame, name: str, order_by: Order, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Stage ``df`` first if it is expensive to compute."""
    return SlicedWindow.fit(df, order_by, partition_by).running(
        df, **{name: running_count()}
    )


def with_bounded_window(
    df: DataFrame,
    row_number: str,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    back: int = 0,
    ahead: int = 0,
    partition_by: Sequence[str] = (),
    block_rows: int | None = None,
) -> DataFrame:
    """Add lags, leads and sliding aggregates over at most ``back`` preceding and ``ahead`` following rows.

    ``columns`` builds the expressions from a window spec. Rows are partitioned into blocks by their gapless
    ``row_number``, and rows near a boundary are replicated to the blocks whose frames include them.
    """
    block_rows = block_rows or max(4096, 16 * (back + ahead))
    position = F.col(row_number)
    first_block, own_block, last_block = (
        truncated_quotient(position + offset, block_rows)
        for offset in (-ahead, 0, back)
    )
    window = Window.partitionBy(*partition_by, "_block").orderBy(position)
    return (
        df.withColumn("_block", F.explode(F.sequence(first_block, last_block)))
        .withColumns(dict(columns(window)))
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )
