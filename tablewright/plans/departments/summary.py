"""Materialized per-department summary, updated only by an explicit refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.operators.joins import union_with_label
from tablewright.operators.merge import update_from
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.transactions import UPDATE
from tablewright.plans.university import department_names, mean_gpa
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table


def refresh_summary(
    store: TableStore, students: DataFrame, departments: DataFrame
) -> DataFrame:
    """Run a full refresh of ``department_summary`` and return the written table."""
    aggregates = alias_columns(
        student_count=F.count("*"), avg_gpa=mean_gpa(), max_gpa=F.max("gpa")
    )
    return store.replace(
        "department_summary",
        departments.join(students.groupBy("dept_id").agg(*aggregates), "dept_id"),
    )


def department_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the department summary, refresh it with the change log's GPA updates, and return both versions."""
    store = TableStore(spark, output_dir)
    departments = department_names(spark, data_dir)
    students = read_table(spark, data_dir, "student")
    updates = read_table(spark, data_dir, "student_change").filter(
        F.col("op") == UPDATE
    )
    before = refresh_summary(store, students, departments)
    after = refresh_summary(
        store, update_from(students, updates, "student_id", ["gpa"]), departments
    )
    return select_report_columns(union_with_label("version", {1: before, 2: after}))
