"""Tests for job side effects: stored tables, quarantine tables, views and file layouts."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.jobs import all_jobs
from tablewright.operators.constraints import ConstraintError, count_violations
from tablewright.plans import (
    accounts,
    changes,
    departments,
    events,
    maintenance,
    orders,
    students,
    university,
)
from tablewright.plans.events.load import read_events
from tablewright.plans.products.updates import edit_specs
from tablewright.sources import files
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table
from tests.support import models
from tests.support.compare import (
    assert_same_rows,
    read_in_file_order,
    get_query_plan,
    rows_of,
)

RERUN_JOBS = [
    "order_intake_append",
    "enrollment_duplicate_guard",
    "cancelled_order_purge",
    "student_status_backfill",
    "student_insert_ignore",
    "product_price_stock_update",
    "shop_database_load",
    "student_upsert_by_email",
    "student_join_view_update",
    "transfer_ledger_replay",
    "shop_daily_close",
    "student_log_delivery",
    "student_schema_migration",
    "enrollment_point_corrections",
]


def read_stored_tables(spark, folder):
    current = TableStore(spark, folder).version()
    return {name: rows_of(current.read(name)) for name in current.table_names}


@pytest.mark.parametrize("name", RERUN_JOBS)
def test_jobs_are_idempotent_across_interruptions_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = all_jobs()[name]
    baseline_dir = str(tmp_path / "once")
    rerun_dir = str(tmp_path / "again")
    expected = job(spark, awkward_dir, baseline_dir)
    last_manifest = f"{TableStore(spark, baseline_dir).latest_number():08d}.json"
    create_text = files.create_text

    def fail_on_last_manifest(session, path, text):
        if path.endswith(last_manifest):
            raise InterruptedError
        create_text(session, path, text)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "create_text", fail_on_last_manifest)
        job(spark, awkward_dir, rerun_dir)
    job(spark, awkward_dir, rerun_dir)
    assert_same_rows(job(spark, awkward_dir, rerun_dir), expected)
    rerun_tables = read_stored_tables(spark, rerun_dir)
    for table, rows in read_stored_tables(spark, baseline_dir).items():
        assert_same_rows(rerun_tables[table], rows)


def test_database_load_enforces_constraints_without_losing_rows(
    spark, awkward_dir, output_dir
):
    maintenance.university_database_load(spark, awkward_dir, output_dir)
    current = TableStore(spark, output_dir).version()
    tables = {name: current.read(name) for name in university.CONSTRAINTS}
    for name, constraints in university.CONSTRAINTS.items():
        assert count_violations(tables[name], constraints, tables).first()[1:] == (
            0,
            0,
            0,
            0,
        )
        assert_same_rows(
            current.read_with_quarantine(name).drop("broken_rule"),
            read_table(spark, awkward_dir, name),
        )


def test_each_committed_statement_is_audited_rejected_or_a_noop(
    spark, awkward_dir, output_dir
):
    changes.student_change_apply(spark, awkward_dir, output_dir)
    store = TableStore(spark, output_dir)
    committed = models.read_committed_statements(awkward_dir)
    students_by_id = models.read_students(awkward_dir)
    applied = models.apply_statements(
        students_by_id, committed, models.make_change_validator(awkward_dir)
    )
    audited_seqs = [row["seq"] for row, old, new in applied if old != new]
    rejected_seqs = {row["seq"] for row in committed} - {
        row["seq"] for row, _, _ in applied
    }
    assert store.latest_number() == 1
    assert_same_rows(
        store.read("audit_log").select("log_id", "seq"), enumerate(audited_seqs, 1)
    )
    assert_same_rows(
        store.read("student_change_quarantine").select("seq"),
        [(seq,) for seq in rejected_seqs],
    )
    birth_dates = [(key, row.get("birth_date")) for key, row in students_by_id.items()]
    assert_same_rows(
        store.read("student").select("student_id", "birth_date"), birth_dates
    )


def test_atomic_batch_writes_nothing_on_constraint_violation(
    spark, awkward_dir, empty_dir, output_dir
):
    with pytest.raises(ConstraintError):
        changes.gpa_update_guard(spark, awkward_dir, output_dir, all_or_nothing=True)
    assert not Path(output_dir).exists()
    assert changes.gpa_update_guard(
        spark, empty_dir, output_dir, all_or_nothing=True
    ).isEmpty()


def test_new_status_column_uses_default_without_rewriting_files(
    spark, awkward_dir, output_dir
):
    changes.student_status_backfill(spark, awkward_dir, output_dir)
    before_df, after_df = (
        TableStore(spark, output_dir).version(number).read("student")
        for number in (1, 2)
    )
    assert sorted(after_df.inputFiles()) == sorted(before_df.inputFiles())
    assert_same_rows(
        after_df.filter("status = 'active'"),
        before_df.withColumn("status", F.lit("active")),
    )


def test_batch_with_overdraft_publishes_no_balances(spark, sample_dir, output_dir):
    settlement_df = accounts.transfer_net_settlement(spark, sample_dir, output_dir)
    current = TableStore(spark, output_dir).version()
    request_tables = ["netted_transfer", "netted_transfer_quarantine"]
    assert current.table_names == [
        "balance_covered",
        *request_tables,
        "settled_covered",
        "settlement",
    ]
    covered_df = settlement_df.filter("batch = 'covered'").select(
        "account_id", "closing_cents"
    )
    assert_same_rows(current.read("balance_covered"), covered_df)


def test_edit_specs_is_idempotent(spark, awkward_dir):
    edited_df = edit_specs(read_table(spark, awkward_dir, "shop_product"))

    def normalize_specs(df):
        return df.select(
            "product_id", F.coalesce(F.to_json(F.try_parse_json("specs")), "specs")
        )

    assert_same_rows(normalize_specs(edit_specs(edited_df)), normalize_specs(edited_df))


def test_read_events_prunes_partitions_by_event_type(spark, awkward_dir, output_dir):
    loaded_df = events.event_store_load(spark, awkward_dir, output_dir)
    store = TableStore(spark, output_dir)
    for event_type in ("purchase", "beta/search", "", "é 😀"):
        expected = rows_of(loaded_df.filter(F.col("event_type") == event_type))
        assert expected
        assert_same_rows(read_events(store, event_type), expected)
    assert re.search(
        r"PartitionFilters: .*purchase", get_query_plan(read_events(store, "purchase"))
    )
    malformed_df = (
        read_table(spark, awkward_dir, "event_store")
        .join(loaded_df, "event_id", "left_anti")
        .distinct()
    )
    assert_same_rows(
        *(
            df.select("event_id", "payload")
            for df in (store.read("event_quarantine"), malformed_df)
        )
    )


def test_compaction_writes_balanced_files_and_reports_metrics(
    spark, sample_dir, output_dir
):
    order_items_df = orders.cancelled_order_purge(
        spark, sample_dir, output_dir, file_bytes=30_000
    )
    paths = [Path(urlparse(path).path) for path in order_items_df.inputFiles()]
    metrics = TableStore(spark, output_dir).version().notes["compaction"]["order_item"]
    row_counts = [pq.read_metadata(path).num_rows for path in paths]
    assert metrics["files_after"] == len(paths) > 1
    assert metrics["bytes_after"] == sum(path.stat().st_size for path in paths)
    assert max(row_counts) <= 1.05 * min(row_counts)


def test_ordered_tables_are_globally_sorted_across_files(
    spark, sample_dir, output_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranking_df = students.student_ranking_table(spark, sample_dir, output_dir)
    assert len(ranking_df.inputFiles()) > 1
    assert read_in_file_order(ranking_df, "rank_num") == [
        (index + 1,) for index in range(ranking_df.count())
    ]
    maintenance.student_clustered_extract(spark, sample_dir, output_dir)
    extract_df = (
        TableStore(spark, output_dir).read("strong_student").select("dept_id", "gpa")
    )
    assert read_in_file_order(extract_df, "dept_id", "gpa") == rows_of(
        extract_df.orderBy("dept_id", "gpa")
    )


def test_role_views_restrict_columns_and_refresh_on_republish(
    spark, sample_dir, empty_dir
):
    students.role_views_publish(spark, sample_dir)
    public_columns = ["student_id", "first_name", "last_name"]
    assert spark.table("student_public").columns == public_columns
    assert spark.table("student_advisor").columns == [
        *public_columns,
        "gpa",
        "dept_name",
    ]
    assert spark.table("student_registrar").columns == [
        *public_columns,
        "course_name",
        "grade",
        "semester",
    ]
    assert not spark.sql("SELECT * FROM student_registrar WHERE grade = 'A'").isEmpty()
    students.role_views_publish(spark, empty_dir)
    assert spark.table("student_registrar").isEmpty()


@pytest.mark.parametrize(
    "name, view",
    [
        ("transcript_view", "transcript"),
        ("honor_roll_top_three", "honor_roll"),
        ("honor_roll_top_three", "honor_roll_top_three"),
        ("scholarship_budget", "student_scholarship"),
        ("order_discount_summary", "order_summary"),
    ],
)
def test_reports_publish_their_views(spark, sample_dir, name, view):
    spark.catalog.dropTempView(view)
    all_jobs()[name](spark, sample_dir)
    assert not spark.sql(f"SELECT * FROM {view}").isEmpty()


def test_updatable_view_reflects_changes(spark, awkward_dir):
    table_df = changes.student_view_write_through(spark, awkward_dir)
    view_df = spark.table("student_names")
    assert_same_rows(
        view_df, table_df.filter("dept_id IS NOT NULL").select(view_df.columns)
    )


def test_grade_functions_are_callable_from_sql(spark, sample_dir):
    students.student_standing(spark, sample_dir)
    assert_same_rows(
        spark.sql("SELECT letter_grade(2.7), academic_standing(NULL)"),
        [("C+", "Probation")],
    )


@pytest.mark.parametrize(
    "job", [departments.department_resources, students.student_scorecard]
)
def test_department_report_is_subset_of_unfiltered_report(spark, sample_dir, job):
    dept_rows, all_rows = (
        rows_of(job(spark, sample_dir, dept_id)) for dept_id in (2, None)
    )
    assert set() < set(dept_rows) < set(all_rows)
