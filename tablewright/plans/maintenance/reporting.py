"""Publish a reporting database that any session can reopen from its folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.database import Routine, declare_routines, declare_statistics, reopen
from tablewright.operators.transactions import INSERT
from tablewright.plans.departments.routines import DEPARTMENT_STATISTICS
from tablewright.plans.maintenance.layouts import (
    BY_EMAIL,
    EMAIL_KEY,
    email_key,
    write_by_email,
    write_by_student,
)
from tablewright.session import run_concurrently
from tablewright.sources.buckets import look_up_bucketed
from tablewright.sources.copies import Copy, declare_copy
from tablewright.sources.scratch import stage
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_stored, read_table

COUNTED_KEYS = {
    "department": ["dept_id"],
    "student": ["student_id", "dept_id"],
    "enrollment": ["student_id", "course_id"],
    BY_EMAIL: ["email_key", "dept_id"],
}
# Use a bucketed join for non-skewed student ids and a broadcast join for hot keys (at most two per bucket).
STUDENT_ENROLLMENT = Routine(
    "student_enrollment",
    """
    SELECT e.* EXCEPT (is_hot), s.* EXCEPT (student_id, is_hot)
    FROM {db}enrollment e JOIN {db}student s ON s.student_id = e.student_id
    WHERE NOT e.is_hot AND NOT s.is_hot
    UNION ALL
    SELECT /*+ BROADCAST(s) */ e.* EXCEPT (is_hot), s.* EXCEPT (student_id, is_hot)
    FROM {db}enrollment e JOIN {db}student s ON s.student_id = e.student_id
    WHERE e.is_hot AND s.is_hot
    """,
)
DEPARTMENT_REPORT = """
    SELECT figures.*, coalesce(enrollments, 0) AS enrollments, coalesce(reapplied_students, 0) AS reapplied_students
    FROM {db}department d
    JOIN LATERAL department_statistics(d.dept_id) figures
    LEFT JOIN (SELECT dept_id, count(*) AS enrollments FROM {db}student_enrollment GROUP BY dept_id) taken
        ON taken.dept_id = d.dept_id
    LEFT JOIN (SELECT dept_id, count(*) AS reapplied_students FROM {reapplied} GROUP BY dept_id) again
        ON again.dept_id = d.dept_id
"""


def publish_reporting_database(
    store: TableStore, data_dir: str, buckets: int | None = None
) -> None:
    """Publish the department, student and enrollment reporting tables and their routines as a single version.

    Students and enrollments are bucketed by ``student_id``, and a second copy of the students by case-folded email.
    Later writes maintain all of these, and ``tablewright.database.reopen`` needs only the folder to use them.
    """
    tables = {
        name: read_stored(store.spark, data_dir, name)
        for name in ("department", "student", "enrollment")
    }
    with store.publish() as draft:
        run_concurrently(
            store.spark,
            lambda: draft.replace("department", tables["department"]),
            lambda: write_by_student(
                draft, tables["student"], tables["enrollment"], buckets
            ),
            lambda: write_by_email(draft, tables["student"], buckets),
        )
        declare_copy(
            draft,
            BY_EMAIL,
            Copy("student", ["*", EMAIL_KEY]).spelled_out(tables["student"]),
        )
        for name, columns in COUNTED_KEYS.items():
            declare_statistics(draft, name, columns)
        declare_routines(draft, [DEPARTMENT_STATISTICS, STUDENT_ENROLLMENT])


def report_departments(
    spark: SparkSession, folder: str, log: DataFrame, database: str = "reporting"
) -> DataFrame:
    """Open a reporting database and summarize each department, counting students whose email ``log`` reinserts."""
    reporting_db = reopen(spark, folder, database)
    emails = stage(log.filter(F.col("op") == INSERT).select(email_key()).distinct())
    reapplied = look_up_bucketed(
        spark.table(f"{database}.{BY_EMAIL}"), reporting_db.buckets(BY_EMAIL), emails
    )
    return spark.sql(
        DEPARTMENT_REPORT.replace("{db}", f"{database}."), reapplied=reapplied
    )


def reporting_database_reopen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish a reporting database, reopen it using only its folder, and run the department report in SQL.

    The database stays registered in the session as ``reporting``.
    """
    store = TableStore(spark, output_dir)
    publish_reporting_database(store, data_dir, buckets)
    return report_departments(
        spark, store.folder, read_table(spark, data_dir, "student_change")
    )
