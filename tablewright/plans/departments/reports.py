"""Department reports. Students are aggregated to one row per department before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label, alias_columns
from tablewright.functions.ladders import ThresholdBinner
from tablewright.functions.numeric import (
    from_hundredths,
    to_hundredths,
    rounded_percent,
    rounded_quotient,
    rounded_ratio,
    truncated_quotient,
)
from tablewright.functions.ordering import desc, composite_sort_key
from tablewright.functions.text import fill_template, full_name
from tablewright.operators.aggregates import (
    concat_sorted,
    with_group_stats,
    with_global_aggregates,
)
from tablewright.operators.joins import union_with_label, with_child_summary
from tablewright.operators.ranking import top_values, with_ranks
from tablewright.operators.reshape import (
    build_conditional_counts,
    select_report_columns,
)
from tablewright.operators.windows import (
    SlicedWindow,
    running_count,
    running_sum,
    with_row_number,
)
from tablewright.plans.university import (
    DEPARTMENT_AWARD,
    MERIT_ORDER,
    STRONG_GPA,
    compared_semesters,
    department_names,
    instructors,
    mean_gpa,
)
from tablewright.sources.scratch import checkpoint, stage
from tablewright.sources.tables import read_table

# Maps the minimum GPA of each band to its column in the grade crosstab.
GPA_BAND = ThresholdBinner({3.5: "band_a", 3.0: "band_b", 2.0: "band_c"}, "band_f")
ROSTER_LINE = "Department: {dept_name} | Students: {student_count} | Avg GPA: {mean}"


def department_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's student count, average GPA and top student, with the university-wide average."""
    students = read_table(spark, data_dir, "student")
    gpa_counts = students.groupBy("dept_id", "gpa").agg(
        *alias_columns(students=F.count("*"), student_id=F.min("student_id"))
    )
    aggregates = alias_columns(
        students=F.sum("students"),
        points=F.sum(to_hundredths("gpa") * F.col("students")).cast("decimal(19,0)"),
        graded=F.sum(F.when(F.isnotnull("gpa"), F.col("students"))),
        student_id=F.min_by("student_id", composite_sort_key(gpa_counts, MERIT_ORDER)),
    )
    summary = stage(gpa_counts.groupBy("dept_id").agg(*aggregates))
    student_details = students.select(
        "student_id", *alias_columns(top_student=full_name(), top_gpa="gpa")
    )
    overview = department_names(spark, data_dir).join(
        summary.join(student_details, "student_id"), "dept_id", "left"
    )
    return select_report_columns(
        with_global_aggregates(
            overview,
            summary,
            overall_avg=rounded_ratio(F.sum("points"), F.sum("graded") * 100, 2),
        ),
        "dept_id",
        "dept_name",
        *alias_columns(
            students=F.zeroifnull("students"),
            dept_avg=rounded_ratio("points", F.col("graded") * 100, 2),
        ),
        "overall_avg",
        "top_student",
        "top_gpa",
    )


def department_resources(
    spark: SparkSession, data_dir: str, dept_id: int | None = None
) -> DataFrame:
    """Report budget, student, course and instructor counts, and GPA statistics for all departments or ``dept_id``."""
    resources = with_child_summary(
        read_table(spark, data_dir, "department"),
        read_table(spark, data_dir, "student"),
        "dept_id",
        zero=["students"],
        students=F.count("*"),
        avg_gpa=mean_gpa(),
        min_gpa=F.min("gpa"),
        max_gpa=F.max("gpa"),
    )
    child_tables = {
        "courses": read_table(spark, data_dir, "course"),
        "instructors": instructors(spark, data_dir),
    }
    for name, child_df in child_tables.items():
        resources = with_child_summary(
            resources, child_df, "dept_id", zero=[name], **{name: F.count("*")}
        )
    if dept_id is not None:
        resources = resources.filter(F.col("dept_id") == dept_id)
    return select_report_columns(
        resources,
        "dept_id",
        "dept_name",
        "budget",
        "students",
        *child_tables,
        "avg_gpa",
        "min_gpa",
        "max_gpa",
    )


def department_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments that have graded students by unrounded average GPA, and flag those above 3.0."""
    # These casts give the quotient a scale of 23, enough to distinguish any two different averages.
    numerator = F.sum(to_hundredths("gpa")).cast("decimal(15,0)")
    denominator = (F.count("gpa") * 100).cast("decimal(22,0)")
    aggregates = alias_columns(
        student_count=F.count("*"),
        avg_gpa=mean_gpa(),
        exact_mean=F.try_divide(numerator, denominator),
    )
    averages = (
        read_table(spark, data_dir, "student").groupBy("dept_id").agg(*aggregates)
    )
    averages = checkpoint(
        department_names(spark, data_dir).join(
            averages.filter(F.isnotnull("exact_mean")), "dept_id"
        )
    )
    ranked = with_ranks(averages, averages, desc("exact_mean"), dept_rank="rank")
    return ranked.withColumn("above_three", F.col("exact_mean") > STRONG_GPA).drop(
        "exact_mean"
    )


def department_gpa_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's students per GPA band, with its honors percentage and total scholarship cost."""
    band = F.when(F.isnotnull("gpa"), GPA_BAND("gpa"))
    counts = {
        "total": F.count("*"),
        **build_conditional_counts({name: band == name for name in GPA_BAND.labels}),
    }
    bands = with_child_summary(
        department_names(spark, data_dir),
        read_table(spark, data_dir, "student"),
        "dept_id",
        zero=[*counts, "awards"],
        awards=F.sum(DEPARTMENT_AWARD("gpa")),
        **counts,
    )
    honor_pct = rounded_percent("band_a", "total", 1)
    return select_report_columns(
        bands,
        "dept_id",
        "dept_name",
        *counts,
        honor_pct=honor_pct,
        total_scholarship="awards",
    )


def department_roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each department's summary line and the complete, sorted list of its students' first names."""
    first_name_stats = (
        read_table(spark, data_dir, "student")
        .groupBy("dept_id", "first_name")
        .agg(
            *alias_columns(
                students=F.count("*"),
                points=F.sum(to_hundredths("gpa")),
                graded=F.count("gpa"),
            )
        )
    )
    rosters = with_child_summary(
        department_names(spark, data_dir),
        first_name_stats,
        "dept_id",
        zero=["student_count"],
        student_count=F.sum("students"),
        student_list=concat_sorted("first_name", ", ", times="students"),
        mean=from_hundredths(rounded_quotient(F.sum("points"), F.sum("graded"))),
    )
    return select_report_columns(
        rosters,
        "dept_id",
        "student_count",
        "student_list",
        summary_line=fill_template(ROSTER_LINE),
    )


def department_roster_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each department's sorted first names, for rosters too large for a single string."""
    students = read_table(spark, data_dir, "student").filter(
        "first_name IS NOT NULL AND dept_id IS NOT NULL"
    )
    numbered = with_row_number(
        students, "line", ["first_name", "student_id"], ["dept_id"]
    )
    page = (truncated_quotient(F.col("line") - 1, page_size) + 1).alias("page")
    aggregates = alias_columns(
        name_count=F.count("*"),
        student_list=concat_sorted("first_name", ", ", times=F.lit(1)),
    )
    return department_names(spark, data_dir).join(
        numbered.groupBy("dept_id", page).agg(*aggregates), "dept_id"
    )


def department_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each department by whether it has students, courses, both or neither."""
    with_students, with_courses = (
        read_table(spark, data_dir, name).select("dept_id").distinct()
        for name in ("student", "course")
    )
    depts_by_activity = {
        "students_and_courses": with_students.intersect(with_courses),
        "students_only": with_students.subtract(with_courses),
        "courses_only": with_courses.subtract(with_students),
    }
    departments = department_names(spark, data_dir).join(
        union_with_label("activity", depts_by_activity), "dept_id", "left"
    )
    return departments.fillna("idle", "activity")


def department_semester_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments by the student's department, for each of the two compared semesters and overall."""
    counts = {**build_conditional_counts(compared_semesters()), "total": F.count("*")}
    per_student = (
        read_table(spark, data_dir, "enrollment")
        .groupBy("student_id")
        .agg(*alias_columns(**counts))
    )
    per_department = (
        per_student.join(read_table(spark, data_dir, "student"), "student_id")
        .groupBy("dept_id")
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
    return department_names(spark, data_dir).join(per_department, "dept_id")


def department_top_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students with the two highest distinct GPAs in each department, including ties."""
    top_students = top_values(
        read_table(spark, data_dir, "student"), desc("gpa"), ["dept_id"], 2, "dept_rank"
    )
    top_students = top_students.join(department_names(spark, data_dir), "dept_id")
    return select_report_columns(
        top_students,
        "student_id",
        "dept_id",
        "dept_name",
        "first_name",
        "last_name",
        "gpa",
        "dept_rank",
    )


def department_performance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign students a rank and tier within their department, with a running GPA total ordered by student ID."""
    students = (
        read_table(spark, data_dir, "student")
        .select("student_id", "dept_id", "gpa")
        .dropna(subset="dept_id")
    )
    merit_window = SlicedWindow.fit(students, MERIT_ORDER, ["dept_id"])
    id_window = SlicedWindow.fit(students, ["student_id"], ["dept_id"])
    ranked = id_window.running(students, points=running_sum(to_hundredths("gpa")))
    ranked = merit_window.running(ranked, dept_rank=running_count())
    ranked = with_group_stats(ranked, students, ["dept_id"], total_in_dept=F.count("*"))
    rank = F.col("dept_rank")
    tiers = {
        "Top Student": rank == 1,
        "High Performer": rank <= 3,
        "Above Average": rank * 2 <= F.col("total_in_dept"),
    }
    return select_report_columns(
        ranked,
        *students.columns,
        "dept_rank",
        "total_in_dept",
        performance_category=first_matching_label(tiers, otherwise="Below Average"),
        dept_running_total=from_hundredths("points"),
    )
