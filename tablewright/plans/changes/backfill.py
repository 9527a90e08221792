"""Add and backfill a status column on the student table, then load new rows into the migrated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.database import NewColumn, load_batch, migrate
from tablewright.functions.columns import first_matching_label, alias_columns
from tablewright.operators.constraints import Constraints
from tablewright.operators.reshape import select_report_columns
from tablewright.operators.transactions import INSERT
from tablewright.plans.changes.rules import STUDENT_COLUMNS
from tablewright.plans.university import mean_gpa
from tablewright.sources.store import TableStore, Version
from tablewright.sources.tables import read_stored, read_table

DEFAULT_STATUS_SQL = "'active'"
STUDENT_CONSTRAINTS = Constraints(
    "student_id", required=("first_name", "last_name", "email"), unique=(("email",),)
)


def _status_by_gpa() -> Column:
    gpa = F.col("gpa")
    return first_matching_label(
        {"probation": gpa < 2, "good standing": gpa < 3}, otherwise="honor"
    )


def student_status_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add ``status`` with default 'active', backfill it from GPA, and return the count and mean GPA per status.

    Each step publishes a version of ``student``. On a rerun the column already exists and is only recomputed.
    Students inserted later by any job default to 'active'.
    """
    store = TableStore(spark, output_dir)
    store.create_if_absent("student", lambda: read_stored(spark, data_dir, "student"))
    with store.publish() as draft:
        draft.add_column("student", "status", StringType(), DEFAULT_STATUS_SQL)
    backfilled = store.replace(
        "student", store.read("student").withColumn("status", _status_by_gpa())
    )
    return backfilled.groupBy("status").agg(
        *alias_columns(student_count=F.count("*"), avg_gpa=mean_gpa())
    )


def migrate_students(store: TableStore) -> None:
    """Run a one-time migration adding ``status`` (with a default and GPA backfill), ``source_seq`` and constraints."""
    columns = [
        NewColumn("status", "string", DEFAULT_STATUS_SQL, _status_by_gpa()),
        NewColumn("source_seq", "bigint"),
    ]
    migrate(store, "student", "status and keys", columns, STUDENT_CONSTRAINTS)


def load_logged_inserts(store: TableStore, log: DataFrame) -> Version:
    """Load every INSERT with a non-null ``student_id``, enforcing the table's stored constraints."""
    inserts = log.filter((F.col("op") == INSERT) & F.isnotnull("student_id"))
    return load_batch(
        store,
        "student",
        inserts.select("seq", *STUDENT_COLUMNS, F.col("seq").alias("source_seq")),
    )


def student_schema_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the student table to add a status column, then load the logged inserts, enforcing its constraints.

    New students default to 'active'. Rows with a missing name or email, or whose id or email duplicates an existing
    or already accepted row, go to ``student_quarantine`` with the violated constraint.
    """
    store = TableStore(spark, output_dir)
    store.create_if_absent("student", lambda: read_stored(spark, data_dir, "student"))
    migrate_students(store)
    version = load_logged_inserts(store, read_table(spark, data_dir, "student_change"))
    return select_report_columns(
        version.read("student"), *STUDENT_COLUMNS, "status", "source_seq"
    )
