"""Replay the student statement log in order, with transaction handling, validation and audit logging."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.operators.constraints import raise_if_rejected
from tablewright.operators.joins import union_all, with_parent_flag
from tablewright.operators.merge import assign_keys
from tablewright.operators.replay import (
    NO_ROW,
    reject_where,
    reject_unique_violations,
    replay,
)
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.transactions import (
    DELETE,
    INSERT,
    UPDATE,
    filter_committed_changes,
    with_transaction_outcome,
)
from tablewright.plans.changes.rules import (
    STUDENT_COLUMNS,
    WRITABLE_COLUMNS,
    build_audit_entries,
    validate_statements,
    latest_entries,
    write_replayed,
)
from tablewright.plans.university import GPA_DROP_LIMIT, GPA_IN_RANGE
from tablewright.session import run_concurrently
from tablewright.sources.deliveries import TransactionalDelivery
from tablewright.sources.history import (
    get_key_high_water_mark,
    update_key_high_water_mark,
)
from tablewright.sources.scratch import release_staged, stage
from tablewright.sources.store import Draft, TableStore
from tablewright.sources.tables import read_current, read_table

Validator = Callable[[Draft, str, TransactionalDelivery], DataFrame]
# Audit tables: one for changes applied to a stored table, the other for a read-only replay of the input log.
AUDIT_LOG = "audit_log"
REPLAYED_AUDIT_LOG = "replayed_audit_log"


def statement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged row change as committed, rolled back to a savepoint, rolled back or still open."""
    outcomes = with_transaction_outcome(read_table(spark, data_dir, "student_change"))
    return outcomes.select("seq", "txn_id", "op", "student_id", "outcome")


def _validate_changes(
    draft: Draft, data_dir: str, delivery: TransactionalDelivery
) -> DataFrame:
    return validate_statements(
        delivery.due, read_current(draft, data_dir, "department")
    )


def _validate_changes_strictly(
    draft: Draft, data_dir: str, delivery: TransactionalDelivery
) -> DataFrame:
    students = read_current(draft, data_dir, "student")
    op = F.col("op")
    enrolled_ids, statements = run_concurrently(
        draft.spark,
        lambda: stage(
            read_current(draft, data_dir, "enrollment").select("student_id").distinct()
        ),
        lambda: _validate_changes(draft, data_dir, delivery),
    )
    statements = with_parent_flag(statements, "student_id", enrolled_ids, "is_enrolled")
    statements = reject_where(
        statements, "still_enrolled", (op == DELETE) & F.col("is_enrolled")
    )
    statements = stage(statements.drop("is_enrolled"))

    needs_key = (op == INSERT) & F.isnull("student_id") & F.isnull("refusal")
    used_ids = union_all(
        df.select("student_id")
        for df in (students, enrolled_ids, delivery.rows, delivery.waiting_before)
    )
    keyed_inserts = assign_keys(
        statements.filter(needs_key),
        "student_id",
        "seq",
        used_ids,
        get_key_high_water_mark(draft, "student"),
    )
    statements = union_all([statements.filter(~needs_key), stage(keyed_inserts)])
    return reject_unique_violations(
        students, statements, "student_id", "email", "duplicate_email"
    )


def _replay_into(
    draft: Draft,
    data_dir: str,
    delivery: TransactionalDelivery,
    validator: Validator,
    all_or_nothing: bool,
) -> None:
    students = read_current(draft, data_dir, "student")
    statements = draft.with_defaults("student", validator(draft, data_dir, delivery))
    replayed = replay(
        students, statements, "student_id", WRITABLE_COLUMNS, GPA_DROP_LIMIT
    )
    if all_or_nothing:
        raise_if_rejected(replayed.filter(F.col("refusal") != NO_ROW), "refusal")

    def write_audit_log() -> None:
        entries = build_audit_entries(
            replayed, get_key_high_water_mark(draft, AUDIT_LOG) or 0
        )
        update_key_high_water_mark(
            draft, AUDIT_LOG, draft.append(AUDIT_LOG, entries), "log_id"
        )

    run_concurrently(
        draft.spark,
        lambda: write_replayed(draft, students, replayed),
        write_audit_log,
        lambda: draft.append(
            "student_change_quarantine",
            replayed.dropna(subset="refusal").drop("old", "new"),
        ),
        lambda: delivery.record(draft),
    )
    release_staged(replayed)


def _apply(
    store: TableStore, data_dir: str, validator: Validator, all_or_nothing: bool
) -> DataFrame:
    """Replay newly committed statements, and publish the table, audit log and rejected statements as one version."""
    log = read_table(store.spark, data_dir, "student_change")
    with TransactionalDelivery(store.version(), "student", "replay", log) as delivery:
        if delivery.has_news:
            with store.publish() as draft:
                _replay_into(draft, data_dir, delivery, validator, all_or_nothing)
    return select_report_columns(store.read("student"), *STUDENT_COLUMNS)


def student_change_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Apply the log's committed statements to the student table, rejecting those that fail validation.

    Uses the tables in ``output_dir``, falling back to the input tables. Atomically publishes ``student`` and appends
    to ``audit_log`` and ``student_change_quarantine``. Log deliveries may overlap and be split at any point: each
    statement is attempted once, in the run that sees it committed, and is stored as pending until then.
    With ``all_or_nothing``, any rule violation raises ``ConstraintError`` and nothing is written.
    """
    return _apply(
        TableStore(spark, output_dir), data_dir, _validate_changes, all_or_nothing
    )


def student_change_apply_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Apply the log like ``student_change_apply``, but enforce all table constraints.

    Rejects inserts with a duplicate email and deletes of enrolled students. An insert without an id gets one above
    every id ever seen in the table or the log, so no later statement matches it by accident. As with a database
    sequence, rejected inserts leave gaps in the generated ids.
    """
    return _apply(
        TableStore(spark, output_dir),
        data_dir,
        _validate_changes_strictly,
        all_or_nothing,
    )


def _unguarded_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = filter_committed_changes(read_table(spark, data_dir, "student_change"))
    return build_audit_entries(
        replay(
            read_table(spark, data_dir, "student"),
            changes,
            "student_id",
            WRITABLE_COLUMNS,
        )
    )


def student_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log old and new values for every committed student insert, delete and update, excluding no-op updates.

    Publishes ``replayed_audit_log`` and ``audit_latest``, a report of its ten latest entries. No validation rules
    apply. Does not modify the ``student`` and ``audit_log`` tables that other jobs maintain in the same directory.
    """
    with TableStore(spark, output_dir).publish() as draft:
        audit_log = draft.replace(
            REPLAYED_AUDIT_LOG, _unguarded_audit_entries(spark, data_dir)
        )
        draft.replace("audit_latest", latest_entries(audit_log))
    return audit_log


def recent_audit_entries(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest student audit entries with their new values, falling back to the old values.

    Reads only the stored audit log if ``data_dir`` has one. Otherwise builds it by replaying the statement log.
    """
    store = TableStore(spark, data_dir)
    table_name = next(filter(store.has, (AUDIT_LOG, REPLAYED_AUDIT_LOG)), None)
    return latest_entries(
        (
            store.read(table_name)
            if table_name
            else _unguarded_audit_entries(spark, data_dir)
        ),
        count,
    )


def gpa_update_guard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Validate every logged GPA update in order, rejecting out-of-range values and drops of more than 1.5.

    Publishes accepted updates as ``gpa_update`` and quarantines the rest. With ``all_or_nothing``, any
    rejection raises ``ConstraintError`` and nothing is written to the output.
    """
    students = read_table(spark, data_dir, "student").select("student_id", "gpa")
    updates = read_table(spark, data_dir, "student_change").filter(
        F.col("op") == UPDATE
    )
    updates = reject_where(
        updates.select("seq", "op", *students.columns),
        "out_of_range",
        ~F.expr(GPA_IN_RANGE),
    )
    replayed = replay(students, updates, "student_id", ["gpa"], GPA_DROP_LIMIT).replace(
        NO_ROW, "no_student", "refusal"
    )
    if all_or_nothing:
        raise_if_rejected(replayed, "refusal")
    results = replayed.select(
        "seq", "student_id", *alias_columns(old_gpa="old.gpa", new_gpa="gpa"), "refusal"
    )
    with TableStore(spark, output_dir).publish() as draft:
        draft.route("gpa_update", results, "refusal")
    outcome = F.coalesce("refusal", F.lit("accepted"))
    return select_report_columns(
        draft.read_with_quarantine("gpa_update"),
        "seq",
        "student_id",
        "old_gpa",
        "new_gpa",
        outcome=outcome,
    )
