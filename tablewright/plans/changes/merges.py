"""Merge a batch of inserts into the student table with one of three conflict policies: ignore, replace or upsert.

The batch is every INSERT in the input log, regardless of transaction outcome. Each job reads the student table from
its output directory, falling back to the input table, and publishes a new version of ``student``, rewriting only the
files with conflicting rows. Rows the job already merged in any earlier batch are skipped. New keys are assigned in
log order and never reused, and new rows get the table's defaults.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import union_all
from tablewright.operators.merge import insert_ignore, insert_replace, upsert
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.transactions import INSERT
from tablewright.plans.changes.rules import (
    STUDENT_COLUMNS,
    WRITABLE_COLUMNS,
    BatchStatusColumn,
    write_student_changes,
)
from tablewright.sources.deliveries import apply_unseen
from tablewright.sources.history import get_key_high_water_mark
from tablewright.sources.rewrites import make_semi_join_filter
from tablewright.sources.store import Draft, TableStore, Version
from tablewright.sources.tables import read_current, read_table

MergeWriter = Callable[[Draft, DataFrame, DataFrame], None]
ACTION_COLUMN = BatchStatusColumn("action", otherwise="untouched")


def _merge(
    store: TableStore,
    data_dir: str,
    job: str,
    required_columns: list[str],
    write: MergeWriter,
) -> Version:
    """Call ``write`` with the students and the unprocessed inserts that have no nulls in ``required_columns``."""

    def merge_inserts(draft: Draft, log: DataFrame) -> None:
        inserts = (
            log.filter(F.col("op") == INSERT)
            .select("seq", *STUDENT_COLUMNS)
            .dropna(subset=required_columns)
        )
        write(
            draft,
            read_current(draft, data_dir, "student"),
            draft.with_defaults("student", inserts),
        )

    return apply_unseen(
        store,
        "student",
        job,
        read_table(store.spark, data_dir, "student_change"),
        merge_inserts,
    )


def _with_source_seq(merged: DataFrame) -> DataFrame:
    """Set ``source_seq`` to the ``seq`` of the statement that inserted each row, in this batch or an earlier one."""
    fallback_columns = ["source_seq"] if "source_seq" in merged.columns else []
    return merged.withColumn("source_seq", F.coalesce("seq", *fallback_columns)).drop(
        "seq"
    )


def student_insert_ignore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert students with new ids, silently skipping rows with missing required fields or a duplicate email."""

    def write(draft: Draft, students: DataFrame, batch: DataFrame) -> None:
        merged = insert_ignore(
            students,
            batch,
            "student_id",
            "email",
            get_key_high_water_mark(draft, "student"),
        )
        inserted = _with_source_seq(merged.filter(F.isnotnull("seq")))
        write_student_changes(
            draft,
            students,
            lambda df: df.limit(0),
            lambda df: union_all([df, inserted]),
        )

    version = _merge(
        TableStore(spark, output_dir),
        data_dir,
        "ignore",
        ["first_name", "last_name", "email"],
        write,
    )
    return select_report_columns(
        version.read("student"), *STUDENT_COLUMNS, "source_seq"
    )


def student_insert_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert students, replacing all earlier rows with the same id or email."""
    unique_columns = ["student_id", "email"]

    def write(draft: Draft, students: DataFrame, batch: DataFrame) -> None:
        def find_conflicts(df: DataFrame) -> DataFrame:
            return union_all(
                make_semi_join_filter(column, batch)(df) for column in unique_columns
            )

        write_student_changes(
            draft,
            students,
            find_conflicts,
            lambda df: _with_source_seq(insert_replace(df, batch, unique_columns)),
            students,
        )

    version = _merge(
        TableStore(spark, output_dir), data_dir, "replace", unique_columns, write
    )
    return select_report_columns(
        version.read("student"), *STUDENT_COLUMNS, "source_seq"
    )


def student_upsert_by_email(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert students by email, updating names and GPA on a match.

    ``action`` records what the latest batch did to each student.
    """

    def write(draft: Draft, students: DataFrame, batch: DataFrame) -> None:
        def upsert_batch(df: DataFrame) -> DataFrame:
            high_water_mark = get_key_high_water_mark(draft, "student")
            df = upsert(
                df.drop(ACTION_COLUMN.column),
                batch,
                "student_id",
                "email",
                WRITABLE_COLUMNS,
                high_water_mark,
                taken=students,
            )
            return ACTION_COLUMN.stamped(draft, df)

        write_student_changes(
            draft, students, make_semi_join_filter("email", batch), upsert_batch
        )

    version = _merge(
        TableStore(spark, output_dir), data_dir, "upsert", ["email"], write
    )
    return select_report_columns(
        version.read("student"),
        *STUDENT_COLUMNS,
        ACTION_COLUMN.of_latest_batch(version),
    )
