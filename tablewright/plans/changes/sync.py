"""Sync the student table in incremental batches, archiving the audit log before each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.operators.joins import union_all
from tablewright.operators.merge import upsert
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.transactions import INSERT, UPDATE
from tablewright.operators.windows import SlicedWindow, running_max, with_row_number
from tablewright.plans.changes.rules import (
    STUDENT_COLUMNS,
    WRITABLE_COLUMNS,
    write_student_changes,
)
from tablewright.sources.deliveries import apply_unseen_to_draft
from tablewright.sources.history import (
    apply_once,
    get_key_high_water_mark,
    update_key_high_water_mark,
)
from tablewright.sources.rewrites import make_semi_join_filter
from tablewright.sources.scratch import release_staged, stage, stage_and_count
from tablewright.sources.store import Draft, TableStore, Version
from tablewright.sources.tables import read_stored, read_table

AUDIT_LOG = "sync_audit_log"
AUDIT_ARCHIVE = "sync_audit_archive"
# The dates on which a new batch begins.
BATCH_STARTS = ("2025-10-01", "2025-11-01", "2025-12-01")


def batch_number(batch_starts: tuple[str, ...]) -> Column:
    """Return the 1-based batch number for a log row's ``changed_at``."""
    started_flags = [
        (F.col("changed_at") >= F.lit(start_date).cast("timestamp_ntz")).cast("int")
        for start_date in batch_starts
    ]
    return sum(started_flags, F.lit(1))


def _entries(
    statements: DataFrame,
    row_count: int,
    students_before: DataFrame,
    students_after: DataFrame,
) -> DataFrame:
    """Build one audit entry per statement and student matched by email, with the old and new GPA."""
    email_window = SlicedWindow.fit(statements, ["seq"], ["email"], rows=row_count)
    with_previous = email_window.running(
        statements, before=True, previous=running_max(F.struct("seq", "gpa"))
    )
    stored_gpas = students_before.select("student_id", F.struct("gpa").alias("stored"))
    student_lookup = students_after.select("student_id", "email").join(
        stored_gpas, "student_id", "left"
    )
    is_first = F.isnull("previous")
    audit_columns = alias_columns(
        action=F.when(is_first & F.isnull("stored"), INSERT).otherwise(UPDATE),
        old_gpa=F.when(is_first, F.col("stored.gpa")).otherwise(F.col("previous.gpa")),
        new_gpa="gpa",
    )
    return (
        with_previous.drop("student_id")
        .join(student_lookup, "email")
        .select("seq", "student_id", *audit_columns)
    )


def sync_batch(store: TableStore, inserts: DataFrame, batch_id: int) -> Version:
    """Upsert one batch into the student table by email, logging one entry per statement and matched student.

    Existing audit entries are archived first, and ``log_id`` continues from its high-water mark. Students and audit
    entries are published atomically. Reapplying a batch is a no-op, and statements already seen in an earlier batch
    are skipped.
    """
    inserts = inserts.select("seq", *STUDENT_COLUMNS).dropna(subset="email")

    def merge_and_log(draft: Draft, unseen: DataFrame) -> None:
        statements, row_count = stage_and_count(
            draft.with_defaults("student", unseen.distinct())
        )
        students_before = draft.read("student")
        high_water_mark = get_key_high_water_mark(draft, "student")

        def upsert_batch(df: DataFrame) -> DataFrame:
            return upsert(
                df,
                statements,
                "student_id",
                "email",
                WRITABLE_COLUMNS,
                high_water_mark,
                "_action",
                students_before,
            ).drop("_action")

        students_after = write_student_changes(
            draft,
            students_before,
            make_semi_join_filter("email", statements),
            upsert_batch,
        )
        entries = stage(
            _entries(statements, row_count, students_before, students_after)
        )
        log_id = (
            F.col("number") + (get_key_high_water_mark(draft, AUDIT_LOG) or 0)
        ).alias("log_id")
        numbered = with_row_number(entries, "number", ["seq", "student_id"])
        audit_rows = numbered.select(
            log_id, F.lit(batch_id).cast("long").alias("batch"), *entries.columns
        )
        if AUDIT_LOG in draft.table_names:
            draft.move_rows(AUDIT_LOG, AUDIT_ARCHIVE)
        update_key_high_water_mark(
            draft, AUDIT_LOG, draft.append(AUDIT_LOG, audit_rows), "log_id"
        )
        release_staged(statements, entries)

    def apply_batch(draft: Draft) -> None:
        apply_unseen_to_draft(
            draft,
            "student",
            "sync",
            inserts,
            lambda unseen: merge_and_log(draft, unseen),
        )

    return apply_once(store, "student", f"sync {batch_id}", inserts, apply_batch)


def student_batch_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: tuple[str, ...] = BATCH_STARTS,
) -> DataFrame:
    """Upsert the logged inserts into the student table by month, and return all current and archived audit entries."""
    store = TableStore(spark, output_dir)
    store.create_if_absent("student", lambda: read_stored(spark, data_dir, "student"))
    inserts = read_table(spark, data_dir, "student_change").filter(
        F.col("op") == INSERT
    )
    for batch_id in range(1, len(batch_starts) + 2):
        sync_batch(
            store, inserts.filter(batch_number(batch_starts) == batch_id), batch_id
        )
    version = store.version()
    return select_report_columns(
        union_all(
            version.read(name)
            for name in (AUDIT_ARCHIVE, AUDIT_LOG)
            if name in version.table_names
        )
    )
