"""Reconciliation of two copies of a table. Comparisons are null-safe and ignore row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label, alias_columns
from tablewright.operators.joins import union_with_label
from tablewright.operators.reshape import unpivot


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns, cast to decimal so that summing it cannot overflow."""
    # xxhash64 skips nulls, so include a null flag for each column.
    return F.xxhash64(*df.columns, *[F.isnull(name) for name in df.columns]).cast(
        "decimal(28,0)"
    )


def fingerprint(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count (``rows``) and a partitioning-independent ``checksum``."""
    return alias_columns(rows=F.count("*"), checksum=F.sum(row_hash(df)).cast("string"))


def _union_source_and_copy(source: DataFrame, copy: DataFrame) -> DataFrame:
    return union_with_label("_in_source", {True: source, False: copy})


def _count_rows_per_side() -> list[Column]:
    return alias_columns(
        source_rows=F.count_if("_in_source"), copy_rows=F.count_if(~F.col("_in_source"))
    )


def row_multiplicities(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return each distinct row with its count on each side as ``source_rows`` and ``copy_rows``."""
    return (
        _union_source_and_copy(source, copy)
        .groupBy(*source.columns)
        .agg(*_count_rows_per_side())
    )


def diff_by_key(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Return the keys that are 'missing', 'extra' or 'changed' in ``copy``. ``key`` must be unique in ``source``.

    ``changed_columns`` lists the columns that differ among a key's rows; a column absent from one side is treated as
    null there. This uses a single aggregation, so heavily duplicated keys in the copy cost no more than other keys.
    """

    def has_mismatch(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    columns = dict.fromkeys([*source.columns, *copy.columns])
    changed = F.concat_ws(
        ",", *[F.when(has_mismatch(name), name) for name in columns if name != key]
    )
    by_key = (
        _union_source_and_copy(source, copy)
        .groupBy(key)
        .agg(*_count_rows_per_side(), changed.alias("changed_columns"))
    )
    count_diff = F.col("copy_rows") - F.col("source_rows")
    has_changed = F.col("changed_columns") != ""
    diff_type = first_matching_label(
        {"missing": count_diff < 0, "extra": count_diff > 0, "changed": has_changed}
    )
    return by_key.select(
        key,
        diff_type.alias("problem"),
        "source_rows",
        "copy_rows",
        F.when(has_changed, F.col("changed_columns")).alias("changed_columns"),
    ).filter(F.isnotnull("problem"))


def derive_audit_trail(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Derive an audit trail from two versions of a table, with one row per changed value.

    Returns the key, ``action`` (INSERT, UPDATE or DELETE), ``column_name``, and ``old_value`` and
    ``new_value`` as strings. Only inserts and deletes produce a row for the key column.
    """
    row = F.struct(*before.columns)
    joined = before.select(key, row.alias("old")).join(
        after.select(key, row.alias("new")), key, "full"
    )
    action = first_matching_label(
        {"INSERT": F.isnull("old"), "DELETE": F.isnull("new")}, otherwise="UPDATE"
    )
    changed = joined.filter(~F.equal_null("old", "new")).withColumn("action", action)
    cells = {
        name: F.struct(
            *[
                F.col(side)[name].cast("string").alias(f"{side}_value")
                for side in ("old", "new")
            ]
        )
        for name in before.columns
    }
    unpivoted = (
        unpivot(changed, [key, "action"], cells, "column_name", "cell")
        .select("*", "cell.*")
        .drop("cell")
    )
    return unpivoted.filter(~F.equal_null("old_value", "new_value"))
