"""University-wide rankings, computed without sorting all students in a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import map_column_values
from tablewright.functions.numeric import rounded_percent
from tablewright.functions.ordering import desc
from tablewright.functions.text import fill_template, full_name
from tablewright.operators.aggregates import with_group_stats, with_global_aggregates
from tablewright.operators.ranking import tile, with_ranks
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.windows import with_row_number
from tablewright.plans.university import (
    HONOR_STATUS,
    MERIT_ORDER,
    REPORT_GRADE,
    SCHOLARSHIP_AMOUNT,
    SHORT_GRADE,
    gpa_minus_mean,
    gpa_totals,
    mean_gpa,
    students_with_department,
)
from tablewright.sources.layout import replace_ordered
from tablewright.sources.store import Layout, TableStore
from tablewright.sources.tables import read_table

# Label for each quartile and curved grade for each decile; 1 is the top bucket.
QUARTILE_LABELS = {1: "Top 25%", 2: "Q2", 3: "Q3", 4: "Bottom 25%"}
CURVED_GRADES = {
    1: "A+",
    2: "A",
    3: "A",
    4: "B",
    5: "B",
    6: "C",
    7: "C",
    8: "D",
    9: "D",
    10: "D",
}
REPORT_LINE = "{name} ({gpa}) = {grade}"


def class_rank_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by GPA, assign quartiles and deciles, and grade on a curve."""
    students = read_table(spark, data_dir, "student").select("student_id", "gpa")
    ranked = with_row_number(students, "row_num", MERIT_ORDER)
    ranked = with_ranks(
        ranked, students, desc("gpa"), gpa_rank="rank", gpa_dense_rank="dense_rank"
    )
    ranked = with_global_aggregates(ranked, students, size=F.count("*"))
    ranked = ranked.withColumns(
        {"quartile": tile("row_num", "size", 4), "decile": tile("row_num", "size", 10)}
    )
    rank_columns = ["row_num", "gpa_rank", "gpa_dense_rank", "quartile", "decile"]
    return select_report_columns(
        ranked,
        *students.columns,
        *rank_columns,
        curved_grade=map_column_values("decile", CURVED_GRADES),
    )


def ranked_student_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students in known departments, with quartile, grade, difference from the mean and a top-of-department flag.

    The mean GPA covers all students, including those who are not ranked.
    """
    students = students_with_department(spark, data_dir)
    ranked = with_row_number(students, "place", MERIT_ORDER)
    ranked = with_ranks(ranked, students, desc("gpa"), class_rank="dense_rank")
    ranked = with_group_stats(ranked, students, ["dept_id"], dept_best=F.max("gpa"))
    ranked = with_global_aggregates(ranked, students, size=F.count("*"))
    ranked = with_global_aggregates(
        ranked, read_table(spark, data_dir, "student"), everyone=gpa_totals()
    )
    return select_report_columns(
        ranked,
        "student_id",
        "dept_name",
        "gpa",
        "class_rank",
        quartile=map_column_values(tile("place", "size", 4), QUARTILE_LABELS),
        grade=REPORT_GRADE("gpa"),
        vs_avg=gpa_minus_mean("everyone"),
        dept_top=F.equal_null("gpa", "dept_best"),
    )


def student_scorecard(
    spark: SparkSession, data_dir: str, dept_id: int | None = None
) -> DataFrame:
    """Build student scorecards with class rank, department rank, percentile, letter grade and scholarship.

    ``dept_id`` filters the output to one department without affecting ranks. Ranks are derived from row counts
    per GPA value, which avoids sorting the student rows.
    """
    students = students_with_department(spark, data_dir)
    ranked = with_ranks(
        students, students, desc("gpa"), class_rank="rank", not_lower="rows_through"
    )
    ranked = with_ranks(ranked, students, desc("gpa"), ["dept_id"], dept_rank="rank")
    ranked = with_global_aggregates(ranked, students, size=F.count("*"))
    ranked = with_global_aggregates(
        ranked, read_table(spark, data_dir, "student"), class_mean=mean_gpa()
    )
    if dept_id is not None:
        ranked = ranked.filter(F.col("dept_id") == dept_id)
    class_size = F.col("size")
    return select_report_columns(
        ranked,
        "student_id",
        "dept_name",
        "gpa",
        "class_rank",
        "dept_rank",
        percentile=F.zeroifnull(
            rounded_percent(class_size - F.col("not_lower"), class_size - 1, 1)
        ),
        grade=REPORT_GRADE("gpa"),
        scholarship=SCHOLARSHIP_AMOUNT("gpa"),
        vs_avg=F.when(
            F.col("gpa") > F.col("class_mean").cast("decimal(3,2)"), "up"
        ).otherwise("down"),
    )


def student_ranking_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``student_ranking`` table: all students in rank order, with honor status and a report line."""
    students = read_table(spark, data_dir, "student")
    ranked = with_global_aggregates(
        with_row_number(students, "rank_num", MERIT_ORDER), students, size=F.count("*")
    )
    ranking = select_report_columns(
        ranked,
        "student_id",
        "rank_num",
        student_name=full_name(),
        gpa="gpa",
        honor_status=HONOR_STATUS("gpa"),
        report_line=fill_template(
            REPORT_LINE, name=full_name(), grade=SHORT_GRADE("gpa")
        ),
        total_students="size",
    )
    with TableStore(spark, output_dir).publish() as draft:
        return replace_ordered(
            draft, "student_ranking", ranking, Layout(order_by=("rank_num",))
        )
