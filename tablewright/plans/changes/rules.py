"""Validation rules, write helpers and audit log formatting for student changes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import any_null, first_matching_label, alias_columns
from tablewright.functions.text import fill_template
from tablewright.operators.joins import union_all, with_parent_flag
from tablewright.operators.replay import apply_replayed_statements
from tablewright.operators.transactions import INSERT, UPDATE
from tablewright.operators.windows import with_row_number
from tablewright.plans.university import GPA_IN_RANGE
from tablewright.sources.history import last_run, update_key_high_water_mark, record_run
from tablewright.sources.rewrites import Transform, make_semi_join_filter, write_change
from tablewright.sources.store import Draft, Version

WRITABLE_COLUMNS = ("first_name", "last_name", "gpa")
STUDENT_COLUMNS = ("student_id", "first_name", "last_name", "email", "gpa", "dept_id")

# Audit log templates for a student row. Inserts also include the department.
AUDIT_TEXT = "name={first_name} {last_name}, gpa={gpa}"
INSERT_AUDIT_TEXT = "name={first_name} {last_name}, dept={dept_id}, gpa={gpa}"


class BatchStatusColumn(NamedTuple):
    """A stored status column that records what a job's latest batch did to each row.

    Files the batch did not rewrite still hold stale statuses, so a second column tracks the batch number.
    """

    column: str
    otherwise: object

    def stamped(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Record the next batch number and tag the rows of ``df`` with it."""
        record_run(
            draft,
            "student",
            self._batch,
            batch_id := last_run(draft, "student", self._batch) + 1,
        )
        return df.withColumn(self._batch, F.lit(batch_id))

    def of_latest_batch(self, version: Version) -> Column:
        """Return the status for rows tagged by the latest batch, and ``otherwise`` for all other rows."""
        is_current = F.col(self._batch) == last_run(version, "student", self._batch)
        return (
            F.when(is_current, F.col(self.column))
            .otherwise(self.otherwise)
            .alias(self.column)
        )

    @property
    def _batch(self) -> str:
        return f"{self.column}_batch"


def validate_statements(statements: DataFrame, departments: DataFrame) -> DataFrame:
    """Add a ``refusal`` column with the first rule each statement's values violate, or null if they are valid."""
    out_of_range = ~F.expr(GPA_IN_RANGE)
    insert_rules = {
        "gpa_out_of_range": out_of_range,
        "empty_first_name": F.trim("first_name") == "",
        "unknown_department": ~F.col("_has_department"),
        "missing_value": any_null("first_name", "last_name", "email"),
    }
    update_rules = {
        "gpa_out_of_range": out_of_range,
        "missing_value": any_null("first_name", "last_name"),
    }
    op = F.col("op")
    rejection_reason = F.when(op == INSERT, first_matching_label(insert_rules)).when(
        op == UPDATE, first_matching_label(update_rules)
    )
    flagged = with_parent_flag(
        statements, "dept_id", departments.select("dept_id"), "_has_department"
    )
    return flagged.select(*statements.columns, rejection_reason.alias("refusal"))


def write_student_changes(
    draft: Draft,
    students: DataFrame,
    find_affected: Transform,
    transform: Transform,
    *previous_dfs: DataFrame,
) -> DataFrame:
    """Write a change to ``students`` using ``write_change``, and return the full table.

    Advances the key high-water mark so that ids in the table or in ``previous_dfs`` are never reassigned.
    """
    write_change(draft, "student", students, find_affected, transform)
    updated_students = draft.read("student")
    update_key_high_water_mark(
        draft,
        "student",
        union_all(df.select("student_id") for df in (updated_students, *previous_dfs)),
        "student_id",
    )
    return updated_students


def write_replayed(draft: Draft, students: DataFrame, replayed: DataFrame) -> None:
    """Apply the statements accepted by ``replay``, rewriting only the files that contain affected students."""
    applied = replayed.filter(F.isnull("refusal"))
    find_affected = make_semi_join_filter("student_id", applied)
    write_student_changes(
        draft,
        students,
        find_affected,
        lambda df: apply_replayed_statements(df, replayed, "student_id"),
        applied,
    )


def _format_audit_text(template: str, struct_column: str) -> Column:
    values = {
        name: f"{struct_column}.{name}" for name in (*WRITABLE_COLUMNS, "dept_id")
    }
    return F.when(
        F.isnotnull(struct_column), fill_template(template, null_as="NULL", **values)
    )


def build_audit_entries(replayed: DataFrame, last_log_id: int = 0) -> DataFrame:
    """Build audit entries for the applied statements that changed a row, with ids starting after ``last_log_id``."""
    changes = replayed.filter(F.isnull("refusal") & ~F.equal_null("old", "new"))
    new_values = F.when(
        F.col("op") == INSERT, _format_audit_text(INSERT_AUDIT_TEXT, "new")
    ).otherwise(_format_audit_text(AUDIT_TEXT, "new"))
    audit_columns = alias_columns(
        action="op",
        record_id="student_id",
        old_values=_format_audit_text(AUDIT_TEXT, "old"),
        new_values=new_values,
        logged_at="changed_at",
    )
    log_id = (F.col("number") + last_log_id).alias("log_id")
    return with_row_number(changes, "number", ["seq"]).select(
        "seq", log_id, *audit_columns
    )


def latest_entries(audit_log: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest audit entries with their new values, falling back to the old values."""
    details = F.coalesce("new_values", "old_values").alias("details")
    latest = audit_log.orderBy(F.desc("log_id")).limit(count)
    return latest.select("log_id", "action", "record_id", details, "logged_at")
