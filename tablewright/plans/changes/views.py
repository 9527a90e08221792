"""Write changes made to a view through to the underlying student table.

Each job reads the student table from its output directory, falling back to the input table. It applies each log row
once, even if it appears in multiple batches, and rewrites only the files that contain affected students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import any_null
from tablewright.functions.text import fill_template
from tablewright.operators.joins import with_parent_flag
from tablewright.operators.merge import update_from, update_where, with_defaults
from tablewright.operators.replay import replay
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.transactions import DELETE, DML_OPERATIONS, UPDATE
from tablewright.plans.changes.rules import (
    STUDENT_COLUMNS,
    WRITABLE_COLUMNS,
    BatchStatusColumn,
    write_replayed,
)
from tablewright.plans.clock import DEFAULT_RUN_TIME, moment
from tablewright.sources.catalog import publish_view
from tablewright.sources.deliveries import apply_unseen
from tablewright.sources.rewrites import make_semi_join_filter, write_change
from tablewright.sources.store import Draft, TableStore
from tablewright.sources.tables import read_current, read_table

VIEW_COLUMNS = ("student_id", "first_name", "last_name")
# Insert defaults for the columns that the view does not expose.
DERIVED_EMAIL = "{first_name}.{last_name}@university.example"
DEFAULT_DEPT_ID = 1
DEFAULT_GPA = 0
UPDATE_COUNT_COLUMN = BatchStatusColumn("update_count", otherwise=0)


def student_view_write_through(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the log through the ``student_names`` view, which exposes the ids and names of students with a department.

    Inserts get defaults for the unexposed columns, and students outside the view are never modified. Publishes
    ``student`` and points the view at it.
    """
    op = F.col("op")
    is_visible = F.isnotnull("dept_id")
    has_required_fields = F.isnotnull("student_id") & (
        (op == DELETE) | ~any_null("first_name", "last_name")
    )
    log = read_table(spark, data_dir, "student_change")

    def apply_batch(draft: Draft, unseen: DataFrame) -> None:
        batch = unseen.filter(op.isin(*DML_OPERATIONS) & has_required_fields).select(
            "seq", "op", *VIEW_COLUMNS
        )
        students = read_current(draft, data_dir, "student")
        statements = with_defaults(
            batch.join(
                students.filter(~is_visible).select("student_id"),
                "student_id",
                "left_anti",
            ),
            email=fill_template(DERIVED_EMAIL),
            dept_id=F.lit(DEFAULT_DEPT_ID),
            gpa=F.lit(DEFAULT_GPA).cast(students.schema["gpa"].dataType),
        )
        replayed = replay(
            students,
            draft.with_defaults("student", statements),
            "student_id",
            ["first_name", "last_name"],
        )
        write_replayed(draft, students, replayed)

    updated_students = apply_unseen(
        TableStore(spark, output_dir), "student", "write_through", log, apply_batch
    ).read("student")
    publish_view(
        "student_names", updated_students.filter(is_visible).select(*VIEW_COLUMNS)
    )
    return select_report_columns(updated_students, *STUDENT_COLUMNS)


def student_join_view_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply the logged updates to students with a matching department, setting ``updated_at`` to ``run_time``.

    Only names and GPA are writable. Publishes ``student``; the department table is read-only.
    """
    log = read_table(spark, data_dir, "student_change")

    def apply_batch(draft: Draft, unseen: DataFrame) -> None:
        updates = unseen.filter(F.col("op") == UPDATE).select(
            "seq", "student_id", *WRITABLE_COLUMNS
        )
        departments = read_current(draft, data_dir, "department").select("dept_id")

        def apply_updates(df: DataFrame) -> DataFrame:
            df = with_defaults(
                df.drop(UPDATE_COUNT_COLUMN.column), updated_at=F.lit(None)
            )
            df = with_parent_flag(df, "dept_id", departments, "in_view")
            df = update_from(
                df,
                updates.distinct(),
                "student_id",
                WRITABLE_COLUMNS,
                where=F.col("in_view"),
            )
            df = update_where(
                df, F.col(UPDATE_COUNT_COLUMN.column) > 0, updated_at=moment(run_time)
            )
            return UPDATE_COUNT_COLUMN.stamped(draft, df.drop("in_view"))

        students = read_current(draft, data_dir, "student")
        write_change(
            draft,
            "student",
            students,
            make_semi_join_filter("student_id", updates),
            apply_updates,
        )

    version = apply_unseen(
        TableStore(spark, output_dir), "student", "join_view", log, apply_batch
    )
    return select_report_columns(
        version.read("student"),
        *STUDENT_COLUMNS,
        UPDATE_COUNT_COLUMN.of_latest_batch(version),
        "updated_at",
    )
