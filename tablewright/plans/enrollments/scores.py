"""Exam scores and grades: weighted, pivoted by subject, and unpivoted by assessment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of, alias_columns
from tablewright.functions.ladders import ThresholdBinner
from tablewright.functions.numeric import (
    rounded_ratio,
    strict_greatest,
    strict_least,
    truncated_quotient,
)
from tablewright.functions.text import ascii_ilike
from tablewright.operators.aggregates import with_group_stats
from tablewright.operators.joins import with_child_summary
from tablewright.operators.reshape import (
    build_pivot_aggregates,
    select_report_columns,
    unpivot,
)
from tablewright.sources.tables import read_table

# Assessment columns, their weights in percent, and the minimum weighted score for each letter grade.
ASSESSMENTS = {"Midterm": "midterm", "Final Exam": "final_exam", "Project": "project"}
WEIGHTS = {"midterm": 30, "final_exam": 30, "project": 40}
WEIGHTED_LETTER = ThresholdBinner(
    {90: "AA", 85: "BA", 80: "BB", 75: "CB", 65: "CC", 55: "DC", 50: "DD"}, "FF"
)

# Subjects to pivot into columns, mapped to the LIKE pattern that matches their course names.
SUBJECTS = {"database": "%database%", "algo": "%algorithm%", "calc": "%calculus%"}


def weighted_final_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enrollment's weighted score, letter grade, and highest and lowest assessment scores.

    If any assessment is null, the score is null and the letter grade is FF.
    """
    weighted_sum = sum(F.col(name) * weight for name, weight in WEIGHTS.items())
    return select_report_columns(
        read_table(spark, data_dir, "enrollment").withColumn(
            "whole_score", truncated_quotient(weighted_sum, 100)
        ),
        "enrollment_id",
        "student_id",
        weighted_avg=weighted_sum / 100,
        letter=WEIGHTED_LETTER("whole_score"),
        best_score=strict_greatest(*WEIGHTS),
        worst_score=strict_least(*WEIGHTS),
    )


def _courses_with_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each course's subjects, so patterns are evaluated once per course rather than once per enrollment."""
    flags = {
        subject: ascii_ilike("course_name", pattern)
        for subject, pattern in SUBJECTS.items()
    }
    return read_table(spark, data_dir, "course").select(
        "course_id", *alias_columns(**flags)
    )


def subject_grade_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot grades to one row per student and one column per subject, keeping the alphabetically last grade."""
    pivot_conditions = {f"{subject}_grade": F.col(subject) for subject in SUBJECTS}
    courses = _courses_with_subjects(spark, data_dir).filter(
        any_of(pivot_conditions.values())
    )
    return with_child_summary(
        read_table(spark, data_dir, "student").select("student_id", "first_name"),
        read_table(spark, data_dir, "enrollment").join(courses, "course_id"),
        "student_id",
        **build_pivot_aggregates(pivot_conditions, "grade", F.max),
    )


def subject_score_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the average final exam score for each subject and across all courses."""

    def average_score(totals: Column) -> Column:
        return rounded_ratio(F.sum(totals["points"]), F.sum(totals["exams"]), 1)

    totals = F.struct(
        *alias_columns(points=F.sum("final_exam"), exams=F.count("final_exam"))
    ).alias("totals")
    per_course = (
        read_table(spark, data_dir, "enrollment").groupBy("course_id").agg(totals)
    )
    pivot_conditions = {
        **{f"{subject}_avg": F.col(subject) for subject in SUBJECTS},
        "overall_avg": F.lit(True),
    }
    return per_course.join(_courses_with_subjects(spark, data_dir), "course_id").agg(
        *alias_columns(
            metric=F.lit("Average"),
            **build_pivot_aggregates(pivot_conditions, "totals", average_score),
        )
    )


def exam_scores_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each enrollment to one row per assessment, with statistics over all of the student's scores.

    The statistics are joined before the unpivot to avoid shuffling three times as many rows.
    """
    score_columns = list(ASSESSMENTS.values())
    score_sum = sum(F.zeroifnull(F.sum(name)) for name in score_columns)
    score_count = sum(F.count(name) for name in score_columns)
    aggregates = {
        "avg_score": F.try_divide(score_sum, score_count),
        "min_score": F.min(F.least(*score_columns)),
        "max_score": F.max(F.greatest(*score_columns)),
    }
    enrollments = read_table(spark, data_dir, "enrollment")
    wide_df = with_group_stats(enrollments, enrollments, ["student_id"], **aggregates)
    long_df = unpivot(
        wide_df,
        ["enrollment_id", "student_id", *aggregates],
        ASSESSMENTS,
        "assessment",
        "score",
    )
    return long_df.select(
        "enrollment_id", "assessment", "student_id", "score", *aggregates
    )
