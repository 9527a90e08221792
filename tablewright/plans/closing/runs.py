"""Period-close pipelines. Each step is idempotent and publishes separately, so an interrupted run can be restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import with_child_summary
from tablewright.plans import university
from tablewright.plans.changes import student_change_apply_strict
from tablewright.plans.maintenance import shop_database_load, university_database_load
from tablewright.plans.maintenance.backups import back_up_and_verify
from tablewright.plans.orders.upkeep import book_purchases, cancelled_order_purge
from tablewright.sources.scratch import new_output_path
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table


def shop_daily_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge cancelled orders, insert new purchases as orders with unused keys, and return a per-customer summary.

    The database in ``output_dir`` is loaded from the input on the first run. Later runs need only new events.
    """
    store = TableStore(spark, output_dir)
    if not store.has("shop_customer"):
        shop_database_load(spark, data_dir, store.folder)
    cancelled_order_purge(spark, store.folder, store.folder)
    customers = store.read("shop_customer").select("customer_id")
    return with_child_summary(
        customers,
        book_purchases(store, read_table(spark, data_dir, "event_store"), customers),
        "customer_id",
        zero=["num_orders", "new_orders"],
        num_orders=F.count("*"),
        new_orders=F.count("source_event_id"),
        spent_cents=F.sum("total_cents"),
        last_order_id=F.max("order_id"),
    )


def _term_summary(store: TableStore, initial_counts: DataFrame) -> DataFrame:
    students = with_child_summary(
        store.read("student"),
        store.read("enrollment"),
        "student_id",
        taken=F.count("*"),
    )
    summary = university.department_names(store.spark, store.folder).join(
        initial_counts, "dept_id", "left"
    )
    summary = with_child_summary(
        summary,
        students,
        "dept_id",
        zero=["loaded_students", "final_students", "enrollments"],
        final_students=F.count("*"),
        avg_gpa=university.mean_gpa(),
        enrollments=F.sum("taken"),
    )
    child_tables = {
        "courses": store.read("course"),
        "instructors": university.instructors(store.spark, store.folder),
    }
    for name, child_df in child_tables.items():
        summary = with_child_summary(
            summary, child_df, "dept_id", zero=[name], **{name: F.count("*")}
        )
    return summary


def university_term_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Replay the term's log with all constraints enforced, then summarize and back up the university database.

    The database in ``output_dir`` is loaded from the input on the first run, and ``loaded_students`` holds the student
    counts from that initial load. The backup is restored within ``backup_dir`` and verified before the job succeeds.
    """
    store = TableStore(spark, output_dir)
    if not store.has("department"):
        university_database_load(spark, data_dir, store.folder)
    initial_counts = store.create_if_absent(
        "loaded_students",
        lambda: store.read("student")
        .groupBy("dept_id")
        .agg(F.count("*").alias("loaded_students")),
    )
    student_change_apply_strict(spark, data_dir, store.folder)
    summary = store.replace("term_summary", _term_summary(store, initial_counts))
    back_up_and_verify(
        spark,
        store.folder,
        university.CONSTRAINTS,
        backup_dir or new_output_path(spark, "backup"),
    )
    return summary
