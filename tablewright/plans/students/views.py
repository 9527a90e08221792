"""Named views and SQL functions that expose student data to downstream queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns, map_column_values
from tablewright.functions.text import full_name
from tablewright.operators.joins import union_with_label
from tablewright.operators.ranking import top_rows
from tablewright.operators.reshape import select_report_columns
from tablewright.plans.university import (
    HONOR_GPA,
    LETTER_GRADE,
    MERIT_ORDER,
    PASS_FAIL,
    SCHOLARSHIP_AMOUNT,
    SCHOLARSHIP_TYPE,
    STANDING,
    department_names,
    mean_gpa,
    students_with_department,
)
from tablewright.sources.catalog import publish_view
from tablewright.sources.tables import read_table

PUBLIC_COLUMNS = ("student_id", "first_name", "last_name")
# Department-specific honor titles, keyed by department id.
HONOR_TITLES = {1: "CS Honor Student", 2: "Math Honor Student"}


def register_grade_functions(spark: SparkSession) -> None:
    """Register ``letter_grade``, ``pass_fail`` and ``academic_standing`` as session-scoped SQL functions."""
    binners = {
        "letter_grade": LETTER_GRADE,
        "pass_fail": PASS_FAIL,
        "academic_standing": STANDING,
    }
    for name, binner in binners.items():
        binner.register(spark, name, "decimal(3,2)")


def student_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL grade functions and return each student's letter grade, pass/fail, standing and honor title."""
    register_grade_functions(spark)
    students = read_table(spark, data_dir, "student").join(
        department_names(spark, data_dir), "dept_id", "left"
    )
    return select_report_columns(
        students,
        "student_id",
        department=F.coalesce("dept_name", F.lit("No Department")),
        gpa="gpa",
        letter_grade=F.expr("letter_grade(gpa)"),
        pass_fail=F.expr("pass_fail(gpa)"),
        standing=F.expr("academic_standing(gpa)"),
        honor_title=F.when(
            F.col("gpa") >= HONOR_GPA,
            map_column_values("dept_id", HONOR_TITLES, "Honor Student"),
        ),
    )


def scholarship_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each student's scholarship as the ``student_scholarship`` view, and aggregate the cost by type."""
    award_columns = alias_columns(
        scholarship_amount=SCHOLARSHIP_AMOUNT("gpa"),
        scholarship_type=SCHOLARSHIP_TYPE("gpa"),
    )
    students = read_table(spark, data_dir, "student")
    return (
        publish_view(
            "student_scholarship",
            students.select(*PUBLIC_COLUMNS, "gpa", *award_columns),
        )
        .filter(F.isnotnull("scholarship_type"))
        .groupBy("scholarship_type")
        .agg(
            *alias_columns(
                recipients=F.count("*"),
                total_cost=F.sum("scholarship_amount"),
                avg_gpa=mean_gpa(),
            )
        )
    )


def honor_roll_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish view ``honor_roll`` and, on top of it, view ``honor_roll_top_three`` with its best students."""
    honor_students = students_with_department(spark, data_dir).filter(
        F.col("gpa") >= HONOR_GPA
    )
    honor_roll = publish_view(
        "honor_roll", honor_students.select(*PUBLIC_COLUMNS, "gpa", "dept_name")
    )
    top_three = top_rows(honor_roll, MERIT_ORDER, 3, "place")
    return publish_view(
        "honor_roll_top_three",
        select_report_columns(
            top_three,
            "student_id",
            "place",
            "first_name",
            "last_name",
            "gpa",
            "dept_name",
        ),
    )


def _enrollments_with_course(spark: SparkSession, data_dir: str) -> DataFrame:
    courses = read_table(spark, data_dir, "course").drop("dept_id")
    return read_table(spark, data_dir, "enrollment").join(courses, "course_id")


def transcript_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``transcript`` view: each enrollment joined to its course, student and the student's department."""
    students = students_with_department(spark, data_dir).withColumn(
        "student_name", full_name()
    )
    enrollments = _enrollments_with_course(spark, data_dir).join(students, "student_id")
    student_columns = ("student_id", "student_name", "dept_name")
    course_columns = ("course_name", "credits", "grade", "semester")
    return publish_view(
        "transcript",
        enrollments.select("enrollment_id", *student_columns, *course_columns),
    )


def role_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``student_public``, ``student_advisor`` and ``student_registrar`` views, and return their union.

    Each view exposes only the columns intended for its audience; none includes email or birth date.
    """
    students = read_table(spark, data_dir, "student")
    enrollments = _enrollments_with_course(spark, data_dir).join(students, "student_id")
    dfs_by_audience = {
        "public": students.select(*PUBLIC_COLUMNS),
        "advisor": students_with_department(spark, data_dir).select(
            *PUBLIC_COLUMNS, "gpa", "dept_name"
        ),
        "registrar": enrollments.select(
            *PUBLIC_COLUMNS, "course_name", "grade", "semester"
        ),
    }
    views = {
        audience: publish_view(f"student_{audience}", df)
        for audience, df in dfs_by_audience.items()
    }
    return select_report_columns(union_with_label("audience", views))
