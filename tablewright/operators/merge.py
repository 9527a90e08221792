"""Bulk inserts, updates, deletes and upserts. Each takes the current table and returns the updated one.

A batch's ``seq`` column defines statement order. The batch is deduplicated to one row per key before it is
joined to the table, so neither duplicate rows nor a heavily skewed key has any effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import is_true, alias_columns
from tablewright.operators.aggregates import with_global_aggregates
from tablewright.operators.joins import union_all
from tablewright.operators.transactions import DELETE, INSERT, DML_OPERATIONS, UPDATE
from tablewright.operators.windows import SlicedWindow, running_count
from tablewright.sources.scratch import stage, stage_and_count


def update_where(
    table: DataFrame, condition: Column, /, **assignments: Column
) -> DataFrame:
    """Update the rows where ``condition`` is true. All expressions are evaluated against the original row."""
    return table.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true. Rows where it is null are kept."""
    return table.filter(~is_true(condition))


def with_defaults(df: DataFrame, /, **defaults: Column) -> DataFrame:
    """Add missing columns with their default values. Existing columns are unchanged, including their nulls."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: str,
    taken: DataFrame,
    high_water_mark: int | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys in a deterministic order.

    Keys start above both the maximum key in ``taken`` and ``high_water_mark``, or at 1 if neither exists.
    """
    df, row_count = stage_and_count(df.drop(key))
    numbered = SlicedWindow.fit(df, [order_by], rows=row_count).running(
        df, **{key: running_count()}
    )
    numbered = with_global_aggregates(
        numbered,
        taken,
        _highest=F.zeroifnull(F.greatest(F.max(key), F.lit(high_water_mark))),
    )
    return numbered.withColumn(key, F.col(key) + F.col("_highest")).drop("_highest")


def _pick_per_key(batch: DataFrame, key: str, agg_func) -> DataFrame:
    payload = F.struct(*[name for name in batch.columns if name != key])
    # Wrap seq in a struct so that a null sorts lowest instead of being ignored.
    return (
        batch.groupBy(key)
        .agg(agg_func(payload, F.struct("seq")).alias("_row"))
        .select(key, "_row.*")
    )


def first_per_key(batch: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``seq``."""
    return _pick_per_key(batch, key, F.min_by)


def last_per_key(batch: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``seq``."""
    return _pick_per_key(batch, key, F.max_by)


def _anti_join(batch: DataFrame, table: DataFrame, join_key: str) -> DataFrame:
    return batch.join(table.select(join_key).distinct(), join_key, "left_anti")


def insert_ignore(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    unique_column: str,
    high_water_mark: int | None = None,
) -> DataFrame:
    """Insert the first batch row for each ``unique_column`` value not in the table, assigning it a new key.

    The result includes the batch's ``seq``, null for existing rows. ``unique_column`` must not be null in the batch.
    """
    new_rows = _anti_join(first_per_key(batch, unique_column), table, unique_column)
    return union_all([table, assign_keys(new_rows, key, "seq", table, high_water_mark)])


def insert_replace(
    table: DataFrame, batch: DataFrame, unique_columns: Sequence[str]
) -> DataFrame:
    """Insert every batch row, replacing earlier rows that conflict on any one of ``unique_columns``.

    Replaced rows are never restored, so a row is kept if and only if no later batch row conflicts with it,
    and no ordered replay is needed. The result includes the batch's ``seq``, null for existing rows.
    """
    merged = union_all([table, batch.distinct()])
    columns = merged.columns
    for column in unique_columns:
        latest = stage(batch.groupBy(column).agg(F.max("seq").alias("_latest")))
        merged = (
            merged.join(latest, column, "left")
            .filter("_latest IS NULL OR _latest = seq")
            .select(columns)
        )
    return merged


def upsert(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    unique_column: str,
    writable: Sequence[str],
    high_water_mark: int | None = None,
    action_column: str = "action",
    taken: DataFrame | None = None,
) -> DataFrame:
    """Insert each batch row, or update the ``writable`` columns if its ``unique_column`` value already exists.

    New rows are assigned keys in order of first appearance. The result's ``action_column`` is 'inserted',
    'updated' or 'untouched'. ``unique_column`` must not be null in the batch. ``table`` may be a subset of the
    target as long as it contains every row matching the batch; in that case, pass the full table as ``taken``.
    """
    insert_only_columns = [
        name for name in batch.columns if name not in (key, unique_column, *writable)
    ]
    agg_exprs = alias_columns(
        _first=F.min_by(F.struct(*insert_only_columns), "seq"),
        _last=F.max_by(F.struct(*writable), "seq"),
    )
    deduplicated = stage(batch.groupBy(unique_column).agg(*agg_exprs))

    is_matched = F.isnotnull("_last")
    existing = table.join(deduplicated.drop("_first"), unique_column, "left")
    existing = update_where(
        existing, is_matched, **{name: F.col(f"_last.{name}") for name in writable}
    )
    existing = existing.select(
        *table.columns,
        F.when(is_matched, "updated").otherwise("untouched").alias(action_column),
    )

    new_rows = _anti_join(deduplicated, table, unique_column).select(
        unique_column, "_first.*", "_last.*"
    )
    inserted = assign_keys(
        new_rows, key, "seq", table if taken is None else taken, high_water_mark
    ).drop("seq")
    return union_all([existing, inserted.withColumn(action_column, F.lit("inserted"))])


def update_from(
    table: DataFrame,
    updates: DataFrame,
    key: str,
    writable: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Overwrite the ``writable`` columns with each key's latest update, only in rows that satisfy ``where``.

    The result's ``update_count`` column is the number of updates matching each row, or 0 if it was not updated.
    """
    agg_exprs = alias_columns(
        _last=F.max_by(F.struct(*writable), "seq"), update_count=F.count("*")
    )
    joined = table.join(updates.groupBy(key).agg(*agg_exprs), key, "left")
    should_update = (
        F.isnotnull("_last") if where is None else F.isnotnull("_last") & where
    )
    updated = update_where(
        joined, should_update, **{name: F.col(f"_last.{name}") for name in writable}
    )
    return updated.select(
        *table.columns,
        F.when(should_update, F.col("update_count")).otherwise(0).alias("update_count"),
    )


def apply_latest_statements(
    table: DataFrame, log: DataFrame, key: str, writable: Sequence[str]
) -> DataFrame:
    """Apply only the latest INSERT, UPDATE or DELETE for each key in ``log``.

    An INSERT sets all columns present in the log, adding the row if needed. An UPDATE sets the ``writable`` columns.
    """
    changes = log.filter(F.col("op").isin(*DML_OPERATIONS) & F.isnotnull(key))
    latest = last_per_key(changes, key).select(key, F.struct("*").alias("_new"))
    merged = table.withColumn("_is_stored", F.lit(True)).join(latest, key, "full")
    op = F.col("_new.op")
    new_values = {
        name: F.col("_new")[name]
        for name in table.columns
        if name in log.columns and name != key
    }
    merged = update_where(merged, op == INSERT, **new_values)
    merged = update_where(
        merged, op == UPDATE, **{name: new_values[name] for name in writable}
    )
    return delete_where(
        merged, (op == DELETE) | (op == UPDATE) & F.isnull("_is_stored")
    ).select(table.columns)


def with_unique_conflicts(
    batch: DataFrame, table: DataFrame, key: str, unique_columns: Sequence[str]
) -> DataFrame:
    """Annotate each batch row with its conflicts on the composite unique key ``unique_columns``.

    Adds ``stored_clash``, the lowest conflicting key in the table, and ``batch_clash``, the lowest conflicting
    key in the batch if it is less than the row's own. Each is null if there is no such conflict.
    """
    keys = union_all(
        [
            table.select(*unique_columns, F.col(key).alias("stored_clash")),
            batch.select(*unique_columns, F.col(key).alias("_arrived")),
        ]
    )
    agg_exprs = alias_columns(
        stored_clash=F.min("stored_clash"),
        batch_clash=F.min("_arrived"),
        _rows=F.count("*"),
    )
    conflicts = (
        keys.groupBy(*unique_columns)
        .agg(*agg_exprs)
        .filter("_rows > 1 AND batch_clash IS NOT NULL")
        .drop("_rows")
    )
    earlier_key = F.when(F.col("batch_clash") < F.col(key), F.col("batch_clash"))
    return batch.join(stage(conflicts), list(unique_columns), "left").select(
        *batch.columns, "stored_clash", earlier_key.alias("batch_clash")
    )
