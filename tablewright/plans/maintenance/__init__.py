"""Database-wide loads, health checks, backups and physical layouts."""

from tablewright.plans.maintenance.backups import (
    backup_drift_report,
    backup_restore_verify,
)
from tablewright.plans.maintenance.health import (
    approx_key_statistics,
    database_summary,
    duplicate_keys,
    foreign_key_orphans,
    integrity_report,
    invalid_values,
    key_statistics,
    raw_text_type_profile,
    table_row_counts,
)
from tablewright.plans.maintenance.layouts import (
    email_lookup_layout,
    enrollment_join_layout,
    student_clustered_extract,
)
from tablewright.plans.maintenance.loads import (
    shop_database_load,
    university_database_load,
)
from tablewright.plans.maintenance.reporting import reporting_database_reopen
from tablewright.plans.maintenance.trials import bulk_table_generate
from tablewright.plans.maintenance.upkeep import reporting_database_upkeep

__all__ = [
    "approx_key_statistics",
    "backup_drift_report",
    "backup_restore_verify",
    "bulk_table_generate",
    "database_summary",
    "duplicate_keys",
    "email_lookup_layout",
    "enrollment_join_layout",
    "foreign_key_orphans",
    "integrity_report",
    "invalid_values",
    "key_statistics",
    "raw_text_type_profile",
    "reporting_database_reopen",
    "reporting_database_upkeep",
    "shop_database_load",
    "student_clustered_extract",
    "table_row_counts",
    "university_database_load",
]
