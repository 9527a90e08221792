"""Reports with one row, or one group of rows, per department."""

from tablewright.plans.departments.reports import (
    department_activity,
    department_gpa_bands,
    department_overview,
    department_performance_tiers,
    department_ranking,
    department_resources,
    department_roster_lines,
    department_roster_pages,
    department_semester_crosstab,
    department_top_two,
)
from tablewright.plans.departments.spending import cross_database_spend
from tablewright.plans.departments.summary import department_summary_refresh

__all__ = [
    "cross_database_spend",
    "department_activity",
    "department_gpa_bands",
    "department_overview",
    "department_performance_tiers",
    "department_ranking",
    "department_resources",
    "department_roster_lines",
    "department_roster_pages",
    "department_semester_crosstab",
    "department_summary_refresh",
    "department_top_two",
]
