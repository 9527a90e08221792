"""Update a reporting database in place instead of republishing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.database import delete_rows, load_batch, migrate, reopen, update_rows
from tablewright.operators.constraints import Constraints
from tablewright.operators.joins import with_child_summary
from tablewright.operators.transactions import INSERT
from tablewright.plans.changes.rules import STUDENT_COLUMNS
from tablewright.plans.maintenance.layouts import BY_EMAIL
from tablewright.plans.maintenance.reporting import publish_reporting_database
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table


def reporting_database_upkeep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Insert students, trim emails and delete withdrawals in a bucketed database, then read its email lookup table.

    The database is published first if the folder has none. Logged inserts with a new id are loaded, and the rest
    are quarantined. The email-bucketed copy is kept in sync automatically. Returns its ``student_id``,
    ``email_key`` and ``dept_id``, with the number of remaining ``enrollments`` for each student.
    """
    store = TableStore(spark, output_dir)
    if not store.has(BY_EMAIL):
        publish_reporting_database(store, data_dir, buckets)
    inserts = read_table(spark, data_dir, "student_change").filter(
        F.col("op") == INSERT
    )
    migrate(store, "student", "key the students", rules=Constraints("student_id"))
    load_batch(store, "student", inserts.select("seq", *STUDENT_COLUMNS), feed="upkeep")
    update_rows(
        store,
        "student",
        "trim emails",
        "email != trim(email)",
        {"email": "trim(email)"},
    )
    delete_rows(
        store, "enrollment", "drop withdrawn", "semester = '2025-Fall' AND grade = 'W'"
    )

    reopen(spark, store.folder, "kept_up", statistics=False)
    students = spark.table(f"kept_up.{BY_EMAIL}").select(
        "student_id", "email_key", "dept_id"
    )
    enrollments = spark.table("kept_up.student_enrollment")
    return with_child_summary(
        students,
        enrollments,
        "student_id",
        zero=["enrollments"],
        enrollments=F.count("*"),
    )
