"""Table copies with layouts optimized for specific access patterns, and the queries that use them.

Each layout is published with its table, so any later session that attaches the folder benefits too.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.text import ascii_lower
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.transactions import INSERT
from tablewright.plans.university import HONOR_GPA, STRONG_GPA
from tablewright.session import for_each_concurrently, shuffle_partitions
from tablewright.sources.buckets import BucketLayout, join_bucketed, look_up_bucketed
from tablewright.sources.catalog import attach
from tablewright.sources.layout import replace_ordered
from tablewright.sources.scratch import stage
from tablewright.sources.store import Draft, Layout, TableStore
from tablewright.sources.tables import read_table

BY_EMAIL = "student_by_email_key"
EMAIL_KEY = f"translate(email, '{ascii_uppercase}', '{ascii_lowercase}') AS email_key"


def student_clustered_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a projection of the high-GPA students sorted by department and GPA, and return the honor students."""
    high_gpa_students = read_table(spark, data_dir, "student").filter(
        F.col("gpa") >= STRONG_GPA
    )
    projected = high_gpa_students.select(
        "student_id", "dept_id", "gpa", "first_name", "last_name"
    )
    with TableStore(spark, output_dir).publish() as draft:
        stored = replace_ordered(
            draft,
            "strong_student",
            projected,
            Layout(order_by=("dept_id", "gpa", "student_id")),
        )
    return select_report_columns(stored.filter(F.col("gpa") >= HONOR_GPA))


def email_key() -> Column:
    """Return ``email`` with its ASCII letters lowercased, aliased as ``email_key``."""
    return F.expr(EMAIL_KEY)


def write_by_email(
    draft: Draft, students: DataFrame, buckets: int | None = None
) -> None:
    """Write the students bucketed by case-folded email, defaulting to one bucket per shuffle partition."""
    keyed_students = students.select("*", email_key())
    layout = BucketLayout.fit(
        keyed_students, "email_key", buckets or shuffle_partitions(draft.spark)
    )
    draft.replace_bucketed(BY_EMAIL, keyed_students, layout)


def write_by_student(
    draft: Draft,
    students: DataFrame,
    enrollments: DataFrame,
    buckets: int | None = None,
    suffix: str = "",
) -> None:
    """Write ``student`` and ``enrollment`` co-bucketed by ``student_id``, appending ``suffix`` to the table names."""
    layout = BucketLayout.fit(
        enrollments, "student_id", buckets or shuffle_partitions(draft.spark)
    )
    tables = {f"student{suffix}": students, f"enrollment{suffix}": enrollments}
    for_each_concurrently(
        draft.spark,
        tables,
        lambda name: draft.replace_bucketed(name, tables[name], layout),
    )


def email_lookup_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the students bucketed by case-folded email, then look up the email of every insert in the change log.

    The table is ``student_by_email_key``, attached to database ``by_email``. Batch lookups do not shuffle it,
    and ``students_with_email`` reads only one of its buckets.
    """
    store = TableStore(spark, output_dir)
    with store.publish() as draft:
        write_by_email(draft, read_table(spark, data_dir, "student"), buckets)
    attach(spark, "by_email", store.folder, [BY_EMAIL])
    inserts = read_table(spark, data_dir, "student_change").filter(
        F.col("op") == INSERT
    )
    lookup_keys = stage(inserts.select("seq", email_key()).distinct())
    matches = look_up_bucketed(
        spark.table(f"by_email.{BY_EMAIL}"), draft.buckets(BY_EMAIL), lookup_keys
    )
    return select_report_columns(
        matches, "seq", "student_id", "email_key", stored_email="email"
    )


def students_with_email(spark: SparkSession, folder: str, email: str) -> DataFrame:
    """Look up one address in the email-bucketed student table in ``folder``. Works from any session."""
    attach(spark, "by_email", folder, [BY_EMAIL])
    matches = spark.table(f"by_email.{BY_EMAIL}").filter(
        F.col("email_key") == ascii_lower(F.lit(email))
    )
    # Spark only prunes buckets if the plan uses the bucketing. distinct() ensures that without a shuffle,
    # and the rows are already unique.
    return matches.drop("is_hot").distinct()


def enrollment_join_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket students and enrollments by student, then aggregate enrollments by student and course department.

    The tables are ``student_bucketed`` and ``enrollment_bucketed``, attached to database ``by_student``.
    """
    store = TableStore(spark, output_dir)
    names = ("student", "enrollment")
    with store.publish() as draft:
        write_by_student(
            draft,
            *(read_table(spark, data_dir, name) for name in names),
            buckets,
            "_bucketed",
        )
    attach(spark, "by_student", store.folder, [f"{name}_bucketed" for name in names])

    students, enrollments = (
        spark.table(f"by_student.{name}_bucketed") for name in names
    )
    students = students.withColumnRenamed("dept_id", "student_dept_id")
    courses = read_table(spark, data_dir, "course").withColumnRenamed(
        "dept_id", "course_dept_id"
    )
    joined = join_bucketed(enrollments, students, "student_id").join(
        courses, "course_id"
    )
    aggregates = alias_columns(
        enrollment_count=F.count("*"),
        student_count=F.count_distinct("student_id"),
        total_credits=F.sum("credits"),
    )
    return joined.groupBy("student_dept_id", "course_dept_id").agg(*aggregates)
