"""Back up a database as text, verify the restored data, and diff two copies of a database."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns, map_column_values
from tablewright.operators.compare import diff_by_key, row_multiplicities
from tablewright.operators.constraints import (
    ConstraintError,
    Constraints,
    count_violations,
)
from tablewright.operators.joins import union_with_label
from tablewright.operators.merge import apply_latest_statements
from tablewright.plans.changes.rules import (
    STUDENT_COLUMNS,
    WRITABLE_COLUMNS,
    write_student_changes,
)
from tablewright.plans.university import CONSTRAINTS
from tablewright.sources.rewrites import make_semi_join_filter
from tablewright.sources.scratch import new_output_path
from tablewright.sources.snapshots import back_up_folder, restore
from tablewright.sources.store import TableStore, UnknownTableError
from tablewright.sources.tables import read_stored, read_table, table_names

_log = logging.getLogger(__name__)


def verify_copy(source: DataFrame, restored: DataFrame) -> DataFrame:
    """Compare a restored table with its source row by row and return a single-row summary."""
    restored_rows = F.col("copy_rows")
    null_count = sum(F.isnull(name).cast("int") for name in restored.columns)
    char_count = sum(
        (
            F.zeroifnull(F.length(name))
            for name, dtype in restored.dtypes
            if dtype == "string"
        ),
        F.lit(0),
    )
    counts = {
        "source_rows": F.col("source_rows"),
        "restored_rows": restored_rows,
        "null_cells": null_count * restored_rows,
        "text_chars": char_count * restored_rows,
        "differing_rows": F.abs(F.col("source_rows") - restored_rows),
    }
    totals = row_multiplicities(source, restored).agg(
        *alias_columns(
            **{name: F.zeroifnull(F.sum(count)) for name, count in counts.items()}
        )
    )
    return totals.withColumn(
        "verified",
        (F.col("differing_rows") == 0) & F.lit(source.dtypes == restored.dtypes),
    )


def backup_restore_verify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: str = "university",
) -> DataFrame:
    """Back up the university tables as a text snapshot, restore it and compare the result with the source.

    The snapshot is written to ``snapshots/<snapshot>`` and the restored tables to ``restored`` under ``output_dir``.
    """
    output_dir = output_dir or new_output_path(spark, "backup")
    snapshot_dir = f"{output_dir}/snapshots/{snapshot}"
    tables = back_up_folder(spark, data_dir, CONSTRAINTS, snapshot_dir)
    restored = restore(spark, snapshot_dir, f"{output_dir}/restored")
    return union_with_label(
        "table_name",
        {name: verify_copy(tables[name], restored.read(name)) for name in tables},
    )


def back_up_and_verify(
    spark: SparkSession,
    data_dir: str,
    constraints: Mapping[str, Constraints],
    backup_dir: str,
) -> None:
    """Back up a database to ``<backup_dir>/snapshot`` and restore it to ``<backup_dir>/restored``.

    Fails unless the restored tables match the source row counts and checksums and satisfy all their constraints.
    """
    back_up_folder(spark, data_dir, constraints, f"{backup_dir}/snapshot")
    restored = restore(spark, f"{backup_dir}/snapshot", f"{backup_dir}/restored")
    tables = {name: restored.read(name) for name in constraints}
    counts = {
        name: count_violations(tables[name], rules, tables)
        for name, rules in constraints.items()
    }
    violations = union_with_label("name", counts).filter(
        "null_rows + check_rows + duplicate_rows + orphan_rows > 0"
    )
    if invalid_tables := sorted(row["name"] for row in violations.collect()):
        raise ConstraintError(
            f"The restored copy breaks constraints of {', '.join(invalid_tables)}"
        )


def _read_table_pairs(
    spark: SparkSession, live_dir: str, restored_dir: str, names: Sequence[str]
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Read the named tables (all if none are named) from both folders, treating a table missing from one as empty."""
    live, restored = (
        {
            name: read_stored(spark, folder, name)
            for name in table_names(spark, folder)
            if name in names or not names
        }
        for folder in (live_dir, restored_dir)
    )
    tables = restored | live
    if not tables or set(names) - set(tables):
        raise UnknownTableError(
            f"Neither folder has {', '.join(sorted(set(names) - set(tables))) or 'any table'}"
        )
    return {
        name: (live.get(name, df.limit(0)), restored.get(name, df.limit(0)))
        for name, df in sorted(tables.items())
    }


def diff_folders(
    spark: SparkSession, live_dir: str, restored_dir: str, names: Sequence[str] = ()
) -> DataFrame:
    """List the rows that differ between two data folders, by ``table_name`` and ``row_id`` (each table's first column).

    ``difference`` is 'only_live', 'only_restored' or 'changed', and ``changed_columns`` lists the differing columns.
    A duplicated id is reported as present only on the side that has more rows for it. Ids are cast to string unless
    they have the same type in all tables.
    """
    labels = {"missing": "only_live", "extra": "only_restored", "changed": "changed"}
    diffs = {}
    for name, (live, restored) in _read_table_pairs(
        spark, live_dir, restored_dir, names
    ).items():
        diff_columns = alias_columns(
            row_id=live.columns[0], difference=map_column_values("problem", labels)
        )
        diffs[name] = diff_by_key(live, restored, live.columns[0]).select(
            *diff_columns, "changed_columns"
        )
    if len({df.schema["row_id"].dataType for df in diffs.values()}) > 1:
        diffs = {
            name: df.withColumn("row_id", F.col("row_id").cast("string"))
            for name, df in diffs.items()
        }
    return union_with_label("table_name", diffs)


def folder_row_counts(
    spark: SparkSession, live_dir: str, restored_dir: str, names: Sequence[str] = ()
) -> DataFrame:
    """Count each table's ``live_rows`` and ``restored_rows`` in two data folders."""
    aggregates = alias_columns(
        live_rows=F.count_if("is_live"), restored_rows=F.count_if(~F.col("is_live"))
    )
    counts = {
        name: union_with_label(
            "is_live", {True: live.select(), False: restored.select()}
        ).agg(*aggregates)
        for name, (live, restored) in _read_table_pairs(
            spark, live_dir, restored_dir, names
        ).items()
    }
    return union_with_label("table_name", counts)


def backup_drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the rows that restoring a backup taken before the logged changes would delete, reinsert or update.

    Writes the ``snapshot``, ``live`` and ``restored`` folders under ``output_dir`` and publishes a ``row_counts``
    table there with the live and restored counts. Only the latest statement for each student is applied.
    """
    store = TableStore(spark, output_dir)
    snapshot_dir, live_dir, restored_dir = (
        f"{store.folder}/{name}" for name in ("snapshot", "live", "restored")
    )
    tables = back_up_folder(
        spark, data_dir, ("department", "course", "student"), snapshot_dir
    )
    log = read_table(spark, data_dir, "student_change").select(
        "seq", "op", *STUDENT_COLUMNS
    )
    with TableStore(spark, live_dir).publish() as draft:
        draft.drop("student")
        for name in ("department", "course"):
            draft.replace(name, tables[name])
        apply_changes = partial(
            apply_latest_statements,
            log=log,
            key="student_id",
            writable=WRITABLE_COLUMNS,
        )
        write_student_changes(
            draft,
            tables["student"],
            make_semi_join_filter("student_id", log),
            apply_changes,
            tables["student"],
        )
    restore(spark, snapshot_dir, restored_dir)
    counts = store.replace(
        "row_counts", folder_row_counts(spark, live_dir, restored_dir)
    )
    _log.info("Rows on both sides: %s", counts.collect())
    return diff_folders(spark, live_dir, restored_dir)
