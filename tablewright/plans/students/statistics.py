"""Student GPA statistics at the department and university level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of, is_true
from tablewright.functions.numeric import to_hundredths, rounded_percent
from tablewright.operators.aggregates import with_group_stats, with_global_aggregates
from tablewright.operators.reshape import select_report_columns, unpivot
from tablewright.plans.university import (
    SCHOLARSHIP_AMOUNT,
    compare_gpa_to_mean,
    gpa_minus_mean,
    gpa_totals,
    mean_gpa,
)
from tablewright.sources.tables import read_table


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six summary metrics over all students in a single scan, unpivoted to (metric, value) rows."""
    scholarship_amount = SCHOLARSHIP_AMOUNT("gpa")
    metrics = {
        "Average": mean_gpa(),
        "Minimum": F.min("gpa"),
        "Maximum": F.max("gpa"),
        "Total Students": F.count("*"),
        "Scholarship Recipients": F.count_if(scholarship_amount > 0),
        "Total Scholarship $": F.sum(scholarship_amount),
    }
    students = read_table(spark, data_dir, "student")
    wide = students.agg(
        *[value.cast("double").alias(name) for name, value in metrics.items()]
    )
    return unpivot(wide, [], {name: name for name in metrics}, "metric", "value")


def student_peer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student with the GPA statistics of their department and of the university.

    Students without a department are treated as one group.
    """
    students = read_table(spark, data_dir, "student").select(
        "student_id", "dept_id", "gpa"
    )
    dept_aggs = {
        "dept_size": F.count("*"),
        "dept_avg": mean_gpa(),
        "dept_min": F.min("gpa"),
        "dept_max": F.max("gpa"),
    }
    enriched = with_group_stats(
        students, students, ["dept_id"], peers=gpa_totals(), **dept_aggs
    )
    enriched = with_global_aggregates(
        enriched, students, everyone=gpa_totals(), highest=F.max("gpa")
    )
    return select_report_columns(
        enriched,
        *students.columns,
        *dept_aggs,
        diff_from_avg=gpa_minus_mean("peers"),
        pct_of_dept=rounded_percent(to_hundredths("gpa"), "peers.points", 1),
        overall_max="highest",
        diff_from_overall=gpa_minus_mean("everyone"),
    )


def students_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students whose GPA exceeds the university mean or their department's exact or rounded mean.

    Only ``above_peers`` treats students without a department as a group.
    """
    graded = (
        read_table(spark, data_dir, "student")
        .select("student_id", "dept_id", "gpa")
        .dropna(subset="gpa")
    )
    enriched = with_group_stats(
        graded,
        graded,
        ["dept_id"],
        peers=gpa_totals(),
        rounded=mean_gpa().cast("decimal(3,2)"),
    )
    enriched = with_global_aggregates(enriched, graded, everyone=gpa_totals())
    has_department = F.isnotnull("dept_id")
    is_above_peer_mean = compare_gpa_to_mean("peers") > 0
    flags = {
        "above_overall": compare_gpa_to_mean("everyone") > 0,
        "above_dept": has_department & is_above_peer_mean,
        "above_dept_rounded": has_department & (F.col("gpa") > F.col("rounded")),
        "above_peers": is_above_peer_mean,
    }
    flagged = select_report_columns(
        enriched,
        *graded.columns,
        **{name: is_true(flag) for name, flag in flags.items()},
    )
    return flagged.filter(any_of(F.col(name) for name in flags))
