"""Atomic registration of a student's courses for a semester."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.operators.constraints import raise_if_rejected, with_row_violation
from tablewright.operators.joins import join_null_safe
from tablewright.plans.university import CONSTRAINTS
from tablewright.sources.scratch import release_staged, stage
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table, read_tables

REQUEST_KEY = ["student_id", "semester"]
ENROLLMENT_KEY = ["student_id", "course_id"]


def _make_request_resolver() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function, nested so it is pickled by value and executors don't need this package."""

    def filter_accepted_requests(batches):
        current_student_id, enrolled_courses = None, set()
        for batch in batches:
            accepted_mask = []
            for student_id, courses in zip(
                batch["student_id"].to_pylist(), batch["courses"].to_pylist()
            ):
                if student_id != current_student_id:
                    current_student_id = student_id
                    enrolled_courses = set()
                accepted_mask.append(enrolled_courses.isdisjoint(courses))
                if accepted_mask[-1]:
                    enrolled_courses.update(courses)
            yield batch.filter(pa.array(accepted_mask, pa.bool_()))

    return filter_accepted_requests


def _find_first_conflicts(enrollments: DataFrame, requests: DataFrame) -> DataFrame:
    """Find each request's first row that duplicates a course in the same request or an earlier committed one.

    Only duplicated student-course pairs are considered. Requests that are valid in isolation are then accepted in
    order, so memory is bounded by the size of the course catalog regardless of how many rows a student has.
    """
    duplicate_keys = stage(
        enrollments.groupBy(ENROLLMENT_KEY)
        .count()
        .filter("count > 1")
        .select(ENROLLMENT_KEY)
    )
    duplicates = join_null_safe(
        enrollments.select("enrollment_id", "semester", *ENROLLMENT_KEY).join(
            duplicate_keys, ENROLLMENT_KEY
        ),
        requests,
        REQUEST_KEY,
    )
    duplicates = stage(
        duplicates.select(
            "enrollment_id",
            "request_id",
            *ENROLLMENT_KEY,
            F.isnull("fault").alias("is_valid"),
        )
    )
    is_eligible = F.bool_and("is_valid") & (F.count("*") == 1)
    request_courses = stage(
        duplicates.groupBy("request_id", *ENROLLMENT_KEY).agg(
            *alias_columns(first_id=F.min("enrollment_id"), is_sound=is_eligible)
        )
    )
    eligible_courses = request_courses.join(
        request_courses.filter("NOT is_sound"), "request_id", "left_anti"
    )
    candidates = eligible_courses.groupBy("student_id", "request_id").agg(
        F.collect_list("course_id").alias("courses")
    )
    sorted_candidates = candidates.repartition("student_id").sortWithinPartitions(
        "student_id", "request_id"
    )
    accepted = sorted_candidates.mapInArrow(_make_request_resolver(), candidates.schema)
    accepted_courses = accepted.select(
        "student_id",
        *alias_columns(course_id=F.explode("courses"), owner_id="request_id"),
    )
    joined = duplicates.join(request_courses, ["request_id", *ENROLLMENT_KEY]).join(
        accepted_courses, ENROLLMENT_KEY, "left"
    )
    conflicts = joined.filter("enrollment_id > first_id OR owner_id < request_id")
    return conflicts.groupBy("request_id").agg(F.min("enrollment_id").alias("clash_id"))


def enrollment_atomic_registration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Register each student's courses for a semester as one atomic request, and return every request's outcome.

    Starting from no enrollments, requests are processed in order of their lowest enrollment ID. An invalid row or
    a course the student is already enrolled in aborts the request. Atomically replaces ``enrollment``, its quarantine
    and the ``registration`` report. With ``all_or_nothing``, any violation raises ``ConstraintError`` instead.
    """
    enrollments = read_table(spark, data_dir, "enrollment")
    parent_tables = read_tables(spark, data_dir, ["student", "course"])
    validated = with_row_violation(
        enrollments, CONSTRAINTS["enrollment"], parent_tables
    )
    first_violation = F.min(
        F.when(F.isnotnull("broken_rule"), F.struct("enrollment_id", "broken_rule"))
    )
    aggregates = alias_columns(
        request_id=F.min("enrollment_id"), row_count=F.count("*"), fault=first_violation
    )
    requests = stage(validated.groupBy(REQUEST_KEY).agg(*aggregates))
    failed_id = F.least("clash_id", "fault.enrollment_id")
    outcome_columns = alias_columns(
        outcome=F.when(failed_id.isNull(), "committed").otherwise("aborted"),
        failed_id=failed_id,
        reason=F.when(failed_id == F.col("clash_id"), "already_enrolled").otherwise(
            F.col("fault.broken_rule")
        ),
    )
    checked_requests = requests.join(
        _find_first_conflicts(enrollments, requests), "request_id", "left"
    )
    outcomes = stage(
        checked_requests.select(
            "request_id", *REQUEST_KEY, "row_count", *outcome_columns
        )
    )
    if all_or_nothing:
        raise_if_rejected(outcomes, "reason")
    aborted = outcomes.dropna(subset="reason").select(
        *REQUEST_KEY, F.col("reason").alias("refusal"), "request_id"
    )
    with TableStore(spark, output_dir).publish() as txn:
        txn.route(
            "enrollment",
            join_null_safe(enrollments, aborted, REQUEST_KEY, "left"),
            "refusal",
            "request_id",
        )
        report = txn.replace("registration", outcomes)
    release_staged(requests, outcomes)
    return report
