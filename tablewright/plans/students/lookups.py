"""Existence checks, subquery lookups and set operations on the university tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label, alias_columns
from tablewright.operators.joins import find_childless_parents, union_with_label
from tablewright.operators.reshape import select_report_columns
from tablewright.plans.university import compared_semesters, instructors
from tablewright.sources.tables import read_table, read_tables


def students_with_top_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolled students with at least one A, or with no grade other than A. Null grades are ignored."""
    is_a = F.col("grade") == "A"
    flags = alias_columns(has_a=F.count_if(is_a) > 0, all_a=F.count_if(~is_a) == 0)
    qualifying = (
        read_table(spark, data_dir, "enrollment")
        .groupBy("student_id")
        .agg(*flags)
        .filter("has_a OR all_a")
    )
    students = read_table(spark, data_dir, "student").join(qualifying, "student_id")
    return select_report_columns(
        students, "student_id", "first_name", "last_name", "gpa", "has_a", "all_a"
    )


def unmatched_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students and courses without enrollments, and the departments without students."""
    tables = read_tables(
        spark, data_dir, ["student", "course", "department", "enrollment"]
    )

    def find_unmatched(
        parent: str, child: str, key: str, name_column: str
    ) -> DataFrame:
        return find_childless_parents(tables[parent], tables[child], key).select(
            *alias_columns(entity_id=key, name=name_column)
        )

    unmatched_by_entity = {
        "student": find_unmatched("student", "enrollment", "student_id", "last_name"),
        "course": find_unmatched("course", "enrollment", "course_id", "course_name"),
        "department": find_unmatched("department", "student", "dept_id", "dept_name"),
    }
    return union_with_label("entity", unmatched_by_entity)


def _key_of_max_value(df: DataFrame, key: str, value_column: str) -> Column:
    return df.orderBy(F.desc(value_column), key).limit(1).select(key).scalar()


def top_pick_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students in the highest-budget department, and the courses of the student with the highest GPA."""
    tables = read_tables(
        spark, data_dir, ["student", "course", "department", "enrollment"]
    )
    top_dept_id = _key_of_max_value(tables["department"], "dept_id", "budget")
    top_student_id = _key_of_max_value(tables["student"], "student_id", "gpa")
    dept_students = tables["student"].filter(F.col("dept_id") == top_dept_id)
    enrollments = (
        tables["enrollment"]
        .filter(F.col("student_id") == top_student_id)
        .select("student_id", "course_id")
        .distinct()
    )
    courses = enrollments.join(tables["course"], "course_id")
    results = {
        "richest_department_students": select_report_columns(
            dept_students, pick_id="dept_id", member_id="student_id", name="last_name"
        ),
        "top_student_courses": select_report_columns(
            courses, pick_id="student_id", member_id="course_id", name="course_name"
        ),
    }
    return union_with_label("list_name", results)


def campus_people_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct names of students and instructors, labeled by role."""
    people = {
        "Student": read_table(spark, data_dir, "student"),
        "Instructor": instructors(spark, data_dir),
    }
    return (
        union_with_label("role", people)
        .select("first_name", "last_name", "role")
        .distinct()
    )


def semester_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign students to cohorts by enrollment in two consecutive semesters: fall only, spring only or both.

    A single aggregation computes the intersection and both set differences.
    """
    in_fall, in_spring = compared_semesters().values()
    cohort = first_matching_label(
        {"fall_only": F.bool_and(in_fall), "spring_only": F.bool_and(in_spring)}, "both"
    )
    enrollments = read_table(spark, data_dir, "enrollment").filter(in_fall | in_spring)
    cohorts = enrollments.groupBy("student_id").agg(cohort.alias("cohort"))
    return (
        read_table(spark, data_dir, "student")
        .select("student_id", "dept_id")
        .join(cohorts, "student_id")
    )
