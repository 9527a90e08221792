"""Course enrollment reports. Enrollments are aggregated before joining to courses or students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.numeric import rounded_percent
from tablewright.functions.text import full_name
from tablewright.operators.aggregates import concat_sorted, with_global_aggregates
from tablewright.operators.joins import with_child_summary
from tablewright.operators.reshape import select_report_columns
from tablewright.plans.university import department_names
from tablewright.sources.tables import read_table

POPULAR_THRESHOLD = 3
LISTING_THRESHOLD = 2


def course_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every course with its department, enrollment count and sorted list of grades."""
    departments = department_names(spark, data_dir).withColumnRenamed(
        "dept_name", "offered_by"
    )
    courses = with_child_summary(
        read_table(spark, data_dir, "course").join(departments, "dept_id", "left"),
        read_table(spark, data_dir, "enrollment").groupBy("course_id", "grade").count(),
        "course_id",
        zero=["enrolled"],
        enrolled=F.sum("count"),
        grade_list=concat_sorted("grade", "", times="count"),
    )
    columns = [
        "course_id",
        "course_name",
        "offered_by",
        "credits",
        "enrolled",
        "grade_list",
    ]
    return select_report_columns(
        courses, *columns, is_popular=F.col("enrolled") >= POPULAR_THRESHOLD
    )


def student_course_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the course count, total credits and course names for each student with at least two enrollments."""
    enrollment_count = F.col("count")
    aggregates = {
        "num_courses": F.sum(enrollment_count),
        "total_credits": F.sum(F.col("credits") * enrollment_count),
        "courses": concat_sorted("course_name", ", ", enrollment_count),
    }
    student_courses = (
        read_table(spark, data_dir, "enrollment")
        .groupBy("student_id", "course_id")
        .count()
    )
    course_loads = (
        student_courses.join(read_table(spark, data_dir, "course"), "course_id")
        # Each student now has at most one row per course, so map-side aggregation would not shrink the lists.
        .repartition("student_id")
        .groupBy("student_id")
        .agg(*alias_columns(**aggregates))
        .filter(F.col("num_courses") >= LISTING_THRESHOLD)
    )
    students = read_table(spark, data_dir, "student").select(
        "student_id", full_name().alias("student_name")
    )
    return students.join(course_loads, "student_id")


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each grade's count and percentage. The denominator includes ungraded enrollments."""
    enrollments = read_table(spark, data_dir, "enrollment")
    counts = (
        enrollments.dropna(subset="grade")
        .groupBy("grade")
        .agg(F.count("*").alias("grade_count"))
    )
    counts = with_global_aggregates(counts, enrollments, total=F.count("*"))
    return select_report_columns(
        counts,
        "grade",
        "grade_count",
        percentage=rounded_percent("grade_count", "total", 1),
    )
