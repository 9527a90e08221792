"""Streaming deduplication of enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.operators.joins import union_all, with_parent_flag
from tablewright.sources.store import Draft, TableStore, quarantine_table_name
from tablewright.streaming.runner import Pace, read_incremental_stream, run_stream

ENROLLMENT_KEY = ["student_id", "course_id"]


def _insert_new_enrollments(batch: DataFrame, draft: Draft) -> None:
    """Insert one row per (student, course) key first seen in this batch, and quarantine the duplicates.

    The batch contains the incoming rows plus one row per key with its running count in ``ever_seen``.
    """
    batch.persist()
    try:
        is_new = F.count("enrollment_id") == F.max("ever_seen")
        keys_df = batch.groupBy(*ENROLLMENT_KEY).agg(
            *alias_columns(first_id=F.min("enrollment_id"), is_new=is_new)
        )
        incoming_df = batch.filter(F.isnull("ever_seen")).drop("ever_seen")
        flagged_df = with_parent_flag(
            incoming_df,
            "enrollment_id",
            keys_df.filter("is_new").select("first_id"),
            "is_first",
        )
        reject_reason = F.when(~F.col("is_first"), "already_enrolled").alias("refusal")
        draft.route(
            "enrollment",
            flagged_df.select(*incoming_df.columns, reject_reason),
            "refusal",
            append=True,
        )
    finally:
        batch.unpersist()


def stream_enrollment_guard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate incoming enrollments by student and course, and count the rejected duplicates.

    The state store holds a count per key, so a batch never reads the stored table. Unlike ``dropDuplicates``,
    counting uses partial aggregation for hot keys and retains the rejected rows for quarantine.
    """
    store = TableStore(spark, output_dir)
    incoming_df = read_incremental_stream(store, data_dir, "enrollment", pace)
    counts_df = incoming_df.groupBy(*ENROLLMENT_KEY).agg(
        F.count("*").alias("ever_seen")
    )
    run_stream(
        union_all([incoming_df, counts_df]),
        store,
        _insert_new_enrollments,
        pace,
        output_mode="update",
    )

    current = store.version()
    rejected_counts_df = (
        current.read(quarantine_table_name("enrollment"))
        .groupBy(*ENROLLMENT_KEY)
        .count()
    )
    accepted_df = current.read("enrollment").join(
        rejected_counts_df, ENROLLMENT_KEY, "left"
    )
    return accepted_df.select(
        *ENROLLMENT_KEY,
        "enrollment_id",
        "semester",
        F.zeroifnull("count").alias("refused_count"),
    )
