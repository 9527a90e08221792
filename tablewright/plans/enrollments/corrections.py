"""Row-level updates and deletes on the large stored enrollment table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.database import NewColumn, delete_rows, migrate, update_rows
from tablewright.sources.layout import replace_in_ranges
from tablewright.sources.rewrites import RewriteStats
from tablewright.sources.store import Layout, TableStore
from tablewright.sources.tables import read_stored, table_locations

# Corrections filter on semester or ID, so cluster the data to give each file few semesters and a narrow ID range.
BY_SEMESTER = Layout(order_by=("semester", "enrollment_id"))
REGRADING_POINTS = 5

_log = logging.getLogger(__name__)


def _is_lowest_id(enrollments: DataFrame) -> Column:
    return F.col("enrollment_id") == enrollments.agg(F.min("enrollment_id")).first()[0]


def correct_enrollments(store: TableStore) -> list[RewriteStats]:
    """Apply the term's three corrections idempotently and return the affected row and file counts for each."""
    semester = F.col("semester")
    grade = F.col("grade")
    is_incomplete = (semester == "2025-Summer") & (grade.isNull() | (grade == "I"))
    fail_updates = {"grade": F.lit("F"), "changed_in": F.lit(1)}
    regrade_updates = {
        "project": F.col("project") + REGRADING_POINTS,
        "changed_in": F.lit(3),
    }
    return [
        update_rows(
            store, "enrollment", "fail unfinished", is_incomplete, fail_updates
        ),
        delete_rows(
            store,
            "enrollment",
            "drop withdrawn",
            (semester == "2025-Fall") & (grade == "W"),
        ),
        update_rows(
            store, "enrollment", "regrade one project", _is_lowest_id, regrade_updates
        ),
    ]


def enrollment_point_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fail incomplete summer courses, delete fall withdrawals and regrade one project, rewriting only affected files.

    Each statement commits one version of ``enrollment``. ``changed_in`` is the last matching statement's number, or 0.
    """
    store = TableStore(spark, output_dir)
    if not store.has("enrollment"):
        with store.publish() as txn:
            enrollments, source_paths = (
                read(spark, data_dir, "enrollment")
                for read in (read_stored, table_locations)
            )
            replace_in_ranges(txn, "enrollment", enrollments, BY_SEMESTER, source_paths)
    migrate(
        store,
        "enrollment",
        "number the corrections",
        [NewColumn("changed_in", "bigint", "0L")],
    )
    for number, stats in enumerate(correct_enrollments(store), 1):
        _log.info("Correction %d: %s", number, stats)
    return store.read("enrollment")
