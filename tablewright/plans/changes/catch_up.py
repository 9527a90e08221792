"""Incrementally update the student table from a statement log delivered in overlapping batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.operators.replay import replay
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.windows import with_row_number
from tablewright.plans.changes.rules import WRITABLE_COLUMNS, write_replayed
from tablewright.plans.changes.sync import BATCH_STARTS, batch_number
from tablewright.session import run_concurrently
from tablewright.sources.deliveries import (
    TransactionalDelivery,
    read_pending_statements,
)
from tablewright.sources.history import (
    get_key_high_water_mark,
    last_run,
    update_key_high_water_mark,
    record_run,
)
from tablewright.sources.scratch import release_staged
from tablewright.sources.store import Draft, TableStore, Version
from tablewright.sources.tables import read_stored, read_table

AUDIT_LOG = "applied_statement"
_JOB = "catch_up"
# The source redelivers each month's rows this many deliveries later.
REDELIVERY_LAG = 2


def apply_delivery(
    store: TableStore, log: DataFrame, run_number: int | None = None
) -> Version:
    """Ingest one log delivery and apply the statements that become due to the student table.

    A statement is due once the rows received across all deliveries show it was committed and not rolled back. Each is
    attempted once, in ``seq`` order within the run, and never reverted. No validation rules apply. Statements that meet
    their row-existence precondition are appended to ``applied_statement`` with the runs that received and applied them.
    Students, audit entries and open transactions are published atomically. A delivery with no new rows is a no-op.
    ``run_number`` defaults to the last run number plus one.
    """
    version = store.version()
    run_number = _next_run(version) if run_number is None else run_number
    with _build_delivery(version, log, run_number) as delivery:
        if delivery.has_news:
            with store.publish() as draft:
                _apply_due_statements(
                    draft, version.read("student"), delivery, run_number
                )
    return store.version()


def apply_delivery_to_draft(draft: Draft, students: DataFrame, log: DataFrame) -> None:
    """Apply a delivery like ``apply_delivery``, but to a draft published by the caller, such as a streaming job."""
    run_number = _next_run(draft)
    with _build_delivery(draft, log, run_number) as delivery:
        if delivery.has_news:
            _apply_due_statements(draft, students, delivery, run_number)


def _next_run(version: Version) -> int:
    return last_run(version, "student", _JOB) + 1


def _build_delivery(
    version: Version, log: DataFrame, run_number: int
) -> TransactionalDelivery:
    return TransactionalDelivery(
        version,
        "student",
        _JOB,
        log.withColumn("received_run", F.lit(run_number).cast("long")),
    )


def _apply_due_statements(
    draft: Draft, students: DataFrame, delivery: TransactionalDelivery, run_number: int
) -> None:
    replayed = replay(
        students,
        draft.with_defaults("student", delivery.due),
        "student_id",
        WRITABLE_COLUMNS,
    )
    record_run(draft, "student", _JOB, run_number)
    run_concurrently(
        draft.spark,
        lambda: write_replayed(draft, students, replayed),
        lambda: _append_audit_entries(
            draft, replayed.filter(F.isnull("refusal")), run_number
        ),
        lambda: delivery.record(draft),
    )
    release_staged(replayed)


def _append_audit_entries(draft: Draft, applied: DataFrame, run_number: int) -> None:
    entries = with_row_number(applied, "number", ["seq"]).select(
        "seq",
        (F.col("number") + (get_key_high_water_mark(draft, AUDIT_LOG) or 0)).alias(
            "log_id"
        ),
        *["txn_id", "op", "student_id", "received_run"],
        *alias_columns(
            applied_run=F.lit(run_number).cast("long"),
            old_gpa="old.gpa",
            new_gpa="new.gpa",
        ),
    )
    update_key_high_water_mark(
        draft, AUDIT_LOG, draft.append(AUDIT_LOG, entries), "log_id"
    )


def _init_student_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TableStore:
    store = TableStore(spark, output_dir)
    store.create_if_absent("student", lambda: read_stored(spark, data_dir, "student"))
    return store


def student_log_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the input log to the student table as the next delivery, and return the open transactions.

    After the first run, the log is the only required input. Each result row has the count, ``seq`` range and earliest
    timestamp of a transaction's pending statements, and the run that first received one of them.
    """
    version = apply_delivery(
        _init_student_store(spark, data_dir, output_dir),
        read_table(spark, data_dir, "student_change"),
    )
    aggregates = alias_columns(
        statements=F.count("*"),
        first_seq=F.min("seq"),
        last_seq=F.max("seq"),
        opened_at=F.min("changed_at"),
        since_run=F.min("received_run"),
    )
    return (
        read_pending_statements(version, "student", _JOB)
        .filter("outcome = 'open'")
        .groupBy("txn_id")
        .agg(*aggregates)
    )


def student_log_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: tuple[str, ...] = BATCH_STARTS,
) -> DataFrame:
    """Apply the log in monthly batches, redelivering each batch two runs later, and return the audit log."""
    store = _init_student_store(spark, data_dir, output_dir)
    log = read_table(spark, data_dir, "student_change")
    for run_number in range(1, len(batch_starts) + 2):
        apply_delivery(
            store,
            log.filter(
                batch_number(batch_starts).isin(run_number, run_number - REDELIVERY_LAG)
            ),
            run_number,
        )
    return select_report_columns(store.read(AUDIT_LOG))
