"""Streaming jobs that consume the student change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import fill_template
from tablewright.operators.merge import last_per_key
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.transactions import DELETE, INSERT, DML_OPERATIONS
from tablewright.plans.changes.catch_up import AUDIT_LOG, apply_delivery_to_draft
from tablewright.plans.changes.rules import (
    INSERT_AUDIT_TEXT,
    STUDENT_COLUMNS,
    WRITABLE_COLUMNS,
    validate_statements,
)
from tablewright.sources.deliveries import apply_unseen_to_draft
from tablewright.sources.store import Draft, TableStore
from tablewright.sources.tables import read_current, read_table
from tablewright.streaming.runner import Pace, read_incremental_stream, run_stream


def stream_guarded_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate incoming student inserts, appending valid rows to ``new_student`` and quarantining the rest.

    Accepted rows include their audit text. Duplicates can arrive arbitrarily late, so deduplication cannot use a
    watermark. Instead, processed ``seq`` values are committed with each batch as ranges, so the state grows only
    with the number of gaps in the log.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        def validate_and_route(unseen_df: DataFrame) -> None:
            inserts_df = unseen_df.filter(F.col("op") == INSERT).distinct()
            validated_df = validate_statements(
                inserts_df, read_table(spark, data_dir, "department")
            )
            audit_text = F.when(
                F.isnull("refusal"), fill_template(INSERT_AUDIT_TEXT, null_as="NULL")
            )
            draft.route(
                "new_student",
                validated_df.withColumn("new_values", audit_text),
                "refusal",
                append=True,
            )

        # Mark non-insert statements as processed too; otherwise each would leave a gap in the seq ranges.
        apply_unseen_to_draft(
            draft, "new_student", "ingest", batch_df, validate_and_route
        )

    store = TableStore(spark, output_dir)
    change_log_df = read_incremental_stream(store, data_dir, "student_change", pace)
    run_stream(
        change_log_df.select("seq", "op", *STUDENT_COLUMNS, "changed_at"),
        store,
        write_batch,
        pace,
    )
    outcome = F.coalesce("refusal", F.lit("accepted")).alias("outcome")
    return (
        store.version()
        .read_with_quarantine("new_student")
        .select("seq", "student_id", outcome, "new_values")
    )


def stream_log_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply committed change log statements to the student table exactly once and return the audit log.

    Each micro-batch is treated as one delivery (see ``apply_delivery``), so a transaction can span any number of batches.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        apply_delivery_to_draft(
            draft, read_current(draft, data_dir, "student"), batch_df
        )

    store = TableStore(spark, output_dir)
    run_stream(
        read_incremental_stream(store, data_dir, "student_change", pace),
        store,
        write_batch,
        pace,
    )
    return select_report_columns(store.read(AUDIT_LOG))


def read_current_students(store: TableStore) -> DataFrame:
    """Return the latest record per student written by ``stream_student_upsert``, excluding deleted students."""
    latest_df = last_per_key(store.read("student_state"), "student_id").filter(
        F.col("op") != DELETE
    )
    return select_report_columns(
        latest_df,
        "student_id",
        *WRITABLE_COLUMNS,
        last_seq="seq",
        updated_at="changed_at",
    )


def stream_student_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    merge_every: int = 16,
) -> DataFrame:
    """Upsert incoming changes into ``student_state``, keeping the record with the highest ``seq`` per student.

    The table is merge-on-read: each batch appends only the changed students, and readers select the latest record.
    It is compacted every ``merge_every`` batches. Deletes are kept as tombstones so that a late-arriving change
    cannot restore a deleted student.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        if "student_state" not in draft.table_names:
            # Initial snapshot rows have a null seq, so any change takes precedence over them.
            snapshot_df = read_table(spark, data_dir, "student").withColumn(
                "op", F.lit(INSERT)
            )
            draft.replace("student_state", snapshot_df.to(batch_df.schema))
        draft.append("student_state", last_per_key(batch_df, "student_id"))
        if len(draft.folders("student_state")) > merge_every:
            draft.replace(
                "student_state", last_per_key(draft.read("student_state"), "student_id")
            )

    store = TableStore(spark, output_dir)
    change_log_df = read_incremental_stream(store, data_dir, "student_change", pace)
    changes_df = change_log_df.filter(
        F.col("op").isin(*DML_OPERATIONS) & F.isnotnull("student_id")
    )
    states_df = changes_df.select(
        "student_id", *WRITABLE_COLUMNS, "seq", "op", "changed_at"
    )
    run_stream(states_df, store, write_batch, pace, most_writes=merge_every)
    return read_current_students(store)
