"""Reports on the employee hierarchy."""

from tablewright.plans.staff.reports import (
    employee_manager_report,
    manager_chain_check,
    org_chart_levels,
    org_payroll_rollup,
)

__all__ = [
    "employee_manager_report",
    "manager_chain_check",
    "org_chart_levels",
    "org_payroll_rollup",
]
