"""Reports on enrollments and exam scores, and models trained on that data."""

from tablewright.plans.enrollments.corrections import enrollment_point_corrections
from tablewright.plans.enrollments.intake import enrollment_duplicate_guard
from tablewright.plans.enrollments.models import course_failure_risk, exam_score_fit
from tablewright.plans.enrollments.registration import enrollment_atomic_registration
from tablewright.plans.enrollments.reports import (
    course_popularity,
    grade_distribution,
    student_course_load,
)
from tablewright.plans.enrollments.scores import (
    exam_scores_unpivot,
    subject_grade_pivot,
    subject_score_averages,
    weighted_final_grades,
)

__all__ = [
    "course_failure_risk",
    "course_popularity",
    "enrollment_atomic_registration",
    "enrollment_duplicate_guard",
    "enrollment_point_corrections",
    "exam_score_fit",
    "exam_scores_unpivot",
    "grade_distribution",
    "student_course_load",
    "subject_grade_pivot",
    "subject_score_averages",
    "weighted_final_grades",
]
