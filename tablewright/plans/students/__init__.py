"""Student rankings, statistics, views and lookups."""

from tablewright.plans.students.directory import student_stored_lookups
from tablewright.plans.students.lookups import (
    campus_people_union,
    semester_retention,
    students_with_top_grades,
    top_pick_lookups,
    unmatched_entities,
)
from tablewright.plans.students.rankings import (
    class_rank_curve,
    ranked_student_report,
    student_ranking_table,
    student_scorecard,
)
from tablewright.plans.students.statistics import (
    class_metrics,
    student_peer_statistics,
    students_above_average,
)
from tablewright.plans.students.views import (
    honor_roll_top_three,
    role_views_publish,
    scholarship_budget,
    student_standing,
    transcript_view,
)

__all__ = [
    "campus_people_union",
    "class_metrics",
    "class_rank_curve",
    "honor_roll_top_three",
    "ranked_student_report",
    "role_views_publish",
    "scholarship_budget",
    "semester_retention",
    "student_peer_statistics",
    "student_ranking_table",
    "student_scorecard",
    "student_standing",
    "student_stored_lookups",
    "students_above_average",
    "students_with_top_grades",
    "top_pick_lookups",
    "transcript_view",
    "unmatched_entities",
]
