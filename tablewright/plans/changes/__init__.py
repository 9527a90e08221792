"""Jobs that apply a statement log to the student table."""

from tablewright.plans.changes.backfill import (
    student_schema_migration,
    student_status_backfill,
)
from tablewright.plans.changes.catch_up import (
    student_log_catch_up,
    student_log_delivery,
)
from tablewright.plans.changes.log import (
    gpa_update_guard,
    recent_audit_entries,
    statement_outcomes,
    student_audit_log,
    student_change_apply,
    student_change_apply_strict,
)
from tablewright.plans.changes.merges import (
    student_insert_ignore,
    student_insert_replace,
    student_upsert_by_email,
)
from tablewright.plans.changes.sync import student_batch_sync
from tablewright.plans.changes.views import (
    student_join_view_update,
    student_view_write_through,
)

__all__ = [
    "gpa_update_guard",
    "recent_audit_entries",
    "statement_outcomes",
    "student_audit_log",
    "student_batch_sync",
    "student_change_apply",
    "student_change_apply_strict",
    "student_insert_ignore",
    "student_insert_replace",
    "student_join_view_update",
    "student_log_catch_up",
    "student_log_delivery",
    "student_schema_migration",
    "student_status_backfill",
    "student_upsert_by_email",
    "student_view_write_through",
]
