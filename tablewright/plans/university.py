"""University business rules: grading scales, awards and table constraints."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.ladders import ThresholdBinner
from tablewright.functions.numeric import to_hundredths, rounded_mean, rounded_ratio
from tablewright.functions.ordering import desc
from tablewright.operators.constraints import Constraints, ForeignKey
from tablewright.operators.replay import DropLimit
from tablewright.sources.tables import read_table

# GPA ranges from 0 to 4, and a single update may lower it by at most 1.5.
GPA_DROP_LIMIT = DropLimit(
    "gpa", limit=Decimal("1.5"), lowest=Decimal(0), highest=Decimal(4)
)
GPA_IN_RANGE = f"gpa BETWEEN {GPA_DROP_LIMIT.lowest} AND {GPA_DROP_LIMIT.highest}"
HONOR_GPA = Decimal("3.5")
STRONG_GPA = Decimal("3.0")

# Letter grades, standings and awards, keyed by the minimum qualifying GPA.
LETTER_GRADE = ThresholdBinner(
    {3.7: "A", 3.3: "B+", 3.0: "B", 2.7: "C+", 2.0: "C", 1.0: "D"}, "F"
)
REPORT_GRADE = ThresholdBinner({3.7: "A", 3.3: "B+", 3.0: "B", 2.0: "C"}, "F")
SHORT_GRADE = ThresholdBinner({3.7: "A", 3.0: "B", 2.0: "C"}, "F")
PASS_FAIL = ThresholdBinner({2.0: "PASS"}, "FAIL")
STANDING = ThresholdBinner({3.5: "Honor Roll", 2.0: "Good Standing"}, "Probation")
HONOR_STATUS = ThresholdBinner({3.5: "Honor Roll"}, "Regular")
SCHOLARSHIP_AMOUNT = ThresholdBinner({3.8: 5000, 3.5: 3000, 3.0: 1000}, 0)
SCHOLARSHIP_TYPE = ThresholdBinner(
    {3.8: "Full Merit", 3.5: "Partial Merit", 3.0: "Encouragement"}
)
DEPARTMENT_AWARD = ThresholdBinner({3.7: 500, 3.0: 300, 2.0: 100}, 0)

MERIT_ORDER = (desc("gpa"), "student_id")

_DEPARTMENT_FK = ForeignKey("dept_id", "department", "dept_id")
CONSTRAINTS = {
    "department": Constraints("dept_id"),
    "course": Constraints(
        "course_id", checks=("credits BETWEEN 1 AND 6",), foreign_keys=(_DEPARTMENT_FK,)
    ),
    "student": Constraints(
        "student_id",
        required=("first_name", "last_name", "email"),
        checks=(GPA_IN_RANGE,),
        foreign_keys=(_DEPARTMENT_FK,),
        unique=(("email",),),
    ),
    "employee": Constraints(
        "emp_id", required=("first_name", "last_name"), foreign_keys=(_DEPARTMENT_FK,)
    ),
    "enrollment": Constraints(
        "enrollment_id",
        required=("semester",),
        checks=("grade IN ('A', 'B', 'C', 'D', 'F')",),
        foreign_keys=(
            ForeignKey("course_id", "course", "course_id"),
            ForeignKey("student_id", "student", "student_id"),
        ),
        unique=(("student_id", "course_id", "semester"),),
    ),
}
# Reported but not enforced: rejecting one employee would orphan all of their direct and indirect reports.
MANAGER_FK = ForeignKey("manager_id", "employee", "emp_id")


def mean_gpa() -> Column:
    """Return an aggregate for the mean of non-null GPAs, rounded exactly to two decimals."""
    return rounded_mean(to_hundredths("gpa"), 2, unit=100)


def gpa_totals() -> Column:
    """Return an aggregate for the unrounded mean GPA, as a sum in hundredths (``points``) and a count (``graded``)."""
    return F.struct(
        F.sum(to_hundredths("gpa")).alias("points"), F.count("gpa").alias("graded")
    )


def compare_gpa_to_mean(totals_column: str) -> Column:
    """Return an integer with the same sign as a student's GPA minus the mean in a ``gpa_totals`` column."""
    return to_hundredths("gpa") * F.col(f"{totals_column}.graded") - F.col(
        f"{totals_column}.points"
    )


def gpa_minus_mean(totals_column: str) -> Column:
    """Subtract the unrounded mean in a ``gpa_totals`` column from a student's GPA, and round to two decimals."""
    return rounded_ratio(
        compare_gpa_to_mean(totals_column), F.col(f"{totals_column}.graded") * 100, 2
    )


def department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``dept_id`` and ``dept_name`` of every department."""
    return read_table(spark, data_dir, "department").select("dept_id", "dept_name")


def students_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the students that have a matching department, with their ``dept_name``."""
    return read_table(spark, data_dir, "student").join(
        department_names(spark, data_dir), "dept_id"
    )


def instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employees whose job title is Instructor."""
    return read_table(spark, data_dir, "employee").filter(
        F.col("job_title") == "Instructor"
    )


def compared_semesters() -> dict[str, Column]:
    """Return an enrollment filter for each of the two consecutive semesters that reports compare."""
    return {
        "fall_2024": F.col("semester") == "2024-Fall",
        "spring_2025": F.col("semester") == "2025-Spring",
    }
