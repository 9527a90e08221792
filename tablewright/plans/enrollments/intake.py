"""Incremental load of new enrollments into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label, alias_columns
from tablewright.operators.constraints import raise_if_rejected
from tablewright.operators.merge import with_unique_conflicts, with_defaults
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table


def reject_duplicate_enrollments(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Set ``refusal`` and ``clashes_with`` where a student-course pair duplicates an existing or earlier batch row."""
    conflicts = with_unique_conflicts(
        batch, existing, "enrollment_id", ["student_id", "course_id"]
    )
    reasons = {
        "already_enrolled": F.isnotnull("stored_clash"),
        "repeated_in_batch": F.isnotnull("batch_clash"),
    }
    rejection_columns = alias_columns(
        refusal=first_matching_label(reasons),
        clashes_with=F.coalesce("stored_clash", "batch_clash"),
    )
    return conflicts.select(*batch.columns, *rejection_columns)


def enrollment_duplicate_guard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_from: str = "2025-01-01",
    all_or_nothing: bool = False,
) -> DataFrame:
    """Append enrollments dated ``batch_from`` or later to the earlier ones, rejecting duplicate student-course pairs.

    Rejected rows are quarantined. Reruns are idempotent: rows already in the table or its quarantine are skipped.
    Returns the outcome of every row in the batch. With ``all_or_nothing``, any rejection raises
    ``ConstraintError`` and nothing is written.
    """
    enrollments = read_table(spark, data_dir, "enrollment")
    is_historical = F.isnotnull("enroll_date") & (
        F.col("enroll_date") < F.lit(batch_from).cast("date")
    )
    existing = enrollments.filter(is_historical)
    batch = enrollments.filter(~is_historical)
    with TableStore(spark, output_dir).publish() as txn:
        if table_exists := "enrollment" in txn.table_names:
            already_processed = txn.read_with_quarantine("enrollment").filter(
                ~is_historical
            )
            existing, batch = txn.read("enrollment"), batch.join(
                already_processed, "enrollment_id", "left_anti"
            )
        validated = reject_duplicate_enrollments(batch, existing)
        if all_or_nothing:
            raise_if_rejected(validated, "refusal")
        if not table_exists:
            txn.replace("enrollment", existing)
        txn.route("enrollment", validated, "refusal", "clashes_with", append=True)
    # Database loads write their rejected rows to the same quarantine table, with the reason in broken_rule.
    processed = with_defaults(
        txn.read_with_quarantine("enrollment").filter(~is_historical),
        broken_rule=F.lit(None),
    )
    outcome = F.coalesce("refusal", "broken_rule", F.lit("accepted")).alias("outcome")
    return processed.select(
        "enrollment_id", "student_id", "course_id", outcome, "clashes_with"
    )
