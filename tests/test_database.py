"""Tests for database operations on a table store: DML, migrations, loads and reopening. Personal data is synthetic."""

import re
import subprocess
import sys
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tablewright.cli import main
from tablewright.database import (
    NewColumn,
    declared_constraints,
    delete_rows,
    load_batch,
    migrate,
    reopen,
    update_rows,
)
from tablewright.database.schema import SchemaError
from tablewright.operators.constraints import ConstraintError, Constraints, ForeignKey
from tablewright.plans import changes, departments, enrollments
from tablewright.plans.enrollments.corrections import correct_enrollments
from tablewright.plans.maintenance.reporting import report_departments
from tablewright.sources.buckets import BucketLayout
from tablewright.sources.snapshots import back_up_folder, restore
from tablewright.sources.store import Layout, TableStore
from tablewright.sources.tables import read_table
from tests.support.compare import assert_same_rows, get_query_plan, rows_of
from tests.support.tables import read_rows, write_tables


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with 40 items in four files of 10 rows. The directory name requires URI escaping."""
    store = TableStore(spark, str(tmp_path / "my shop é%20"))
    store.replace(
        "item",
        spark.range(0, 40, 1, 4).selectExpr(
            "id", "nullif(id % 3, 0) AS kind", "id * 10 AS price"
        ),
    )
    return store


def test_single_row_update_rewrites_one_file_idempotently_and_preserves_old_version(
    store,
):
    original_df = store.read("item")
    expected = [
        (12, 120, None) if row[0] == 12 else row for row in rows_of(original_df)
    ]
    for _ in range(2):
        assert update_rows(
            store, "item", "swap", "id = 12", {"kind": "price", "price": "kind"}
        ) == (1, 3, 1)
    old_files = set(original_df.inputFiles())
    new_files = set(store.read("item").inputFiles())
    assert (
        len(old_files - new_files)
        == len(new_files - old_files)
        == len(store.unused_folders())
        == 1
    )
    assert_same_rows(store.read("item"), expected)
    assert_same_rows(store.version(1).read("item"), original_df)
    assert store.latest_number() == 2


def test_sequential_updates_and_deletes_survive_compaction(spark, store):
    assert delete_rows(store, "item", "unknown stays", "id < 20 AND kind != 1") == (
        6,
        2,
        2,
    )
    assert delete_rows(store, "item", "nothing", "id > 99") == (0, 4, 0)
    assert update_rows(store, "item", "all", "true", {"price": "price + 1"}) == (
        34,
        0,
        4,
    )
    delete_rows(store, "item", "last", "id = 39")
    expected = [
        (key, key % 3 or None, key * 10 + 1)
        for key in range(39)
        if key >= 20 or key % 3 != 2
    ]
    reopen(spark, store.folder, "edited")
    assert_same_rows(spark.table("edited.item"), expected)
    main(["compact", "--store", store.folder, "item"])
    assert_same_rows(store.read("item"), expected)


def test_update_can_move_row_to_another_partition(spark, store):
    with store.publish() as draft:
        items = (
            store.read("item")
            .selectExpr("id", "if(kind = 1, 'a/b', 'c') AS shelf")
            .coalesce(1)
        )
        draft.replace("item", items, Layout(partition_by=["shelf"]))
    assert update_rows(store, "item", "move", "id = 1", {"shelf": "'d'"}) == (1, 1, 1)
    assert_same_rows(
        store.read("item").groupBy("shelf").count(), [("a/b", 12), ("c", 27), ("d", 1)]
    )


def test_constraint_violations_leave_store_unchanged(spark, store):
    store.replace("sale", spark.range(1).selectExpr("id AS sale_id", "5L AS item_id"))
    migrate(store, "item", "check", rules=Constraints("id", checks=("price >= 0",)))
    migrate(store, "item", "key", rules=Constraints("id", unique=(("price",),)))
    migrate(
        store,
        "sale",
        "rules",
        rules=Constraints(
            "sale_id", foreign_keys=(ForeignKey("item_id", "item", "id"),)
        ),
    )
    initial_version = store.latest_number()
    cases = {
        "check": {"price": "-1"},
        "unique": {"price": "390"},
        "primary_key": {"id": "6"},
        "refers": {"id": "77"},
    }
    for error_pattern, assignments in cases.items():
        with pytest.raises(ConstraintError, match=error_pattern):
            update_rows(store, "item", "try", "id = 5", assignments)
    with pytest.raises(ConstraintError, match="sale refers"):
        delete_rows(store, "item", "try", "id IN (4, 5)")
    with pytest.raises(SchemaError, match="no column cost"):
        update_rows(store, "item", "try", "id = 5", {"cost": "1"})
    assert store.latest_number() == initial_version
    assert (
        update_rows(store, "item", "try", "id IN (4, 5)", {"id": "9 - id"}).rows_matched
        == 2
    )


def test_load_uses_persisted_defaults_and_constraints(spark, store, tmp_path):
    original_files = store.read("item").inputFiles()
    main(
        [
            "migrate",
            "--store",
            store.folder,
            "item",
            "--step",
            "v2",
            "--add",
            "state string DEFAULT 'new'",
        ]
    )
    main(
        [
            "migrate",
            "--store",
            store.folder,
            "item",
            "--step",
            "v3",
            "--primary-key",
            "id",
            "--unique",
            "price",
        ]
    )
    reopened_store = TableStore(spark, store.folder)
    batch_df = spark.sql(
        "VALUES (1, 5, 1), (2, 50, 1), (2, 50, 1), (3, 51, 1), (4, NULL, 2) AS rows(seq, id, price)"
    )
    for _ in range(2):
        load_batch(reopened_store, "item", batch_df)
    spark.sql("VALUES (5, 51, string(NULL)) AS rows(seq, id, state)").write.parquet(
        batch_dir := f"{tmp_path}/rows"
    )
    main(["load", "--store", store.folder, "item", "--rows", batch_dir])
    expected_items = [
        (39, None, 390, "new"),
        (50, None, 1, "new"),
        (51, None, None, None),
    ]
    assert_same_rows(reopened_store.read("item").filter("id > 38"), expected_items)
    expected_violations = [(1, "primary_key"), (3, "unique"), (4, "not_null")]
    assert_same_rows(
        reopened_store.read("item_quarantine").select("seq", "broken_rule"),
        expected_violations,
    )
    assert set(original_files) < set(reopened_store.read("item").inputFiles())
    back_up_folder(spark, store.folder, ["item"], f"{tmp_path}/snapshot")
    restored_store = restore(spark, f"{tmp_path}/snapshot")
    assert_same_rows(restored_store.read("item"), reopened_store.read("item"))
    assert list(restored_store.defaults("item")) == ["state"]
    assert declared_constraints(restored_store, "item") == Constraints(
        "id", unique=(("price",),)
    )


def test_load_batch_requires_constraints_and_non_null_seq(spark, store):
    batch_df = spark.sql("VALUES (1, 50), (NULL, 51) AS rows(seq, id)")
    with pytest.raises(SchemaError, match="no constraints"):
        load_batch(store, "item", batch_df)
    migrate(store, "item", "key", rules=Constraints("id"))
    with pytest.raises(Exception, match="needs a seq"):
        load_batch(store, "item", batch_df)
    assert store.read("item").count() == 40


def test_invalid_migration_is_not_published(store):
    with pytest.raises(AnalysisException):
        migrate(store, "item", "v2", [NewColumn("state", "string", "unquoted")])
    with pytest.raises(AnalysisException):
        migrate(store, "item", "v2", rules=Constraints("id", checks=("cost > 0",)))
    with pytest.raises(SchemaError, match="no column code"):
        migrate(store, "item", "v2", rules=Constraints("code"))
    assert store.latest_number() == 1


@pytest.mark.parametrize(
    "job",
    [
        changes.student_change_apply,
        changes.student_insert_ignore,
        changes.student_insert_replace,
        changes.student_upsert_by_email,
        changes.student_view_write_through,
    ],
)
def test_student_inserted_after_backfill_defaults_to_active(
    spark, tmp_path, output_dir, job
):
    student = {
        "student_id": 1,
        "first_name": "Ada",
        "last_name": "Bo",
        "email": "a",
        "gpa": Decimal(3),
        "dept_id": 1,
    }
    events = [
        student | {"op": "UPDATE"},
        student | {"op": "INSERT", "student_id": 2, "email": "b"},
        {"op": "COMMIT"},
    ]
    log = [
        event | {"seq": seq, "txn_id": 1, "changed_at": datetime(2025, 9, 1)}
        for seq, event in enumerate(events)
    ]
    input_dir = write_tables(
        tmp_path / "raw",
        student=[student],
        department=[{"dept_id": 1}],
        student_change=log,
    )
    changes.student_status_backfill(spark, input_dir, output_dir)
    job(spark, input_dir, output_dir)
    stored_df = TableStore(spark, output_dir).read("student")
    assert_same_rows(
        stored_df.select("student_id", "status"), [(1, "honor"), (2, "active")]
    )


def test_cli_dml_reports_affected_rows_and_files(store, capsys):
    table_args = ["--store", store.folder, "item"]
    main(
        [
            "update",
            *table_args,
            "--step",
            "a",
            "--where",
            "id = (SELECT max(id) FROM item)",
            "--set",
            "price=0",
        ]
    )
    main(["delete", *table_args, "--step", "b", "--where", "price > 0"])
    assert "rows_matched=1, files_kept=3, files_rewritten=1" in capsys.readouterr().out
    assert_same_rows(store.read("item").select("id"), [(0,), (39,)])


def test_enrollment_corrections_leave_most_files_unchanged(
    spark, sample_dir, output_dir
):
    enrollments.enrollment_point_corrections(spark, sample_dir, output_dir)
    failed, withdrawn, regraded = correct_enrollments(TableStore(spark, output_dir))
    assert (
        failed.rows_matched > 0
        and max(failed.files_rewritten, withdrawn.files_rewritten) <= 2
    )
    assert (regraded.rows_matched, regraded.files_rewritten) == (
        1,
        1,
    ) and regraded.files_kept >= 6


@pytest.fixture(scope="module")
def reporting_dir(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("reporting"))
    main(["publish", "--input", sample_dir, "--output", output_dir, "--buckets", "6"])
    return output_dir


def test_new_process_prunes_buckets_using_stored_metadata(
    sample_dir, reporting_dir, tmp_path
):
    student = next(
        row
        for row in read_rows(sample_dir, "student")
        if row["email"] and row["email"].isascii()
    )
    script = (
        "import sys; sys.path.append(sys.argv[1]); from tablewright import get_session;"
        "from tablewright.plans.maintenance.layouts import students_with_email;"
        "found = students_with_email(get_session('local[1]'), *sys.argv[2:]); found.explain(); print(found.collect())"
    )
    command = [
        sys.executable,
        "-c",
        script,
        Path(__file__).parents[1],
        reporting_dir,
        student["email"].upper(),
    ]
    stdout = subprocess.run(
        command, cwd=tmp_path, check=True, capture_output=True, text=True
    ).stdout
    assert (
        "SelectedBucketsCount: 1 out of 6" in stdout
        and f"student_id={student['student_id']}," in stdout
    )


def test_reopened_database_joins_without_shuffle_and_exposes_statistics(
    spark, sample_dir, reporting_dir, configure
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.cbo.enabled": "true"}
    )
    reopen(spark, reporting_dir, "reopened")
    for query in (
        "reopened.student_enrollment",
        "reopened.enrollment JOIN reopened.student USING (student_id)",
    ):
        assert "Exchange hashpartitioning" not in get_query_plan(
            spark.sql(f"FROM {query}"), "simple"
        )

    def get_row_estimate(query):
        return float(
            re.search(r"rowCount=([\d.E+]+)", get_query_plan(spark.sql(query), "cost"))[
                1
            ]
        )

    rows = read_rows(sample_dir, "enrollment")
    assert get_row_estimate("FROM reopened.enrollment") == pytest.approx(
        len(rows), rel=0.01
    )
    n_courses = len({row["course_id"] for row in rows})
    assert get_row_estimate(
        "SELECT DISTINCT course_id FROM reopened.enrollment"
    ) == pytest.approx(n_courses, rel=0.15)


def test_bucket_layout_survives_delete_and_compaction(spark, store):
    with store.publish() as draft:
        draft.replace_bucketed(
            "item", draft.read("item"), BucketLayout("id", 3, {7: 2})
        )
    assert delete_rows(store, "item", "one", "id = 1") == (1, 3, 1)
    main(["compact", "--store", store.folder, "item"])
    assert reopen(spark, store.folder, "compacted").buckets("item") == BucketLayout(
        "id", 3, {7: 2}
    )
    assert spark.table("compacted.item").count() == 39
    assert_same_rows(
        spark.sql("SELECT DISTINCT id, is_hot FROM compacted.item WHERE id IN (6, 7)"),
        [(6, 0), (7, 1)],
    )


def test_department_statistics_returns_one_department_with_filter_pushdown(
    spark, sample_dir, reporting_dir
):
    reopen(spark, reporting_dir, "reopened", statistics=False)
    columns = ["dept_id", "dept_name", "students", "avg_gpa", "min_gpa", "max_gpa"]
    empty, *_, largest = rows_of(
        departments.department_resources(spark, sample_dir)
        .select(columns)
        .sort("students")
    )
    assert empty[2] == 0
    for dept_id, expected in (empty[0], [empty]), (largest[0], [largest]), (-1, []):
        result = spark.sql(f"FROM department_statistics({dept_id})")
        assert get_query_plan(result).count(f"EqualTo(dept_id,{dept_id})") == 2
        assert_same_rows(result, expected)


def test_department_report_avoids_cartesian_and_nested_loop_joins(
    spark, sample_dir, reporting_dir
):
    log = read_table(spark, sample_dir, "student_change")
    assert not re.search(
        "Cartesian|NestedLoop",
        get_query_plan(report_departments(spark, reporting_dir, log, "reopened")),
    )


@pytest.mark.parametrize("is_published", [False, True])
def test_cli_registers_department_statistics_function(
    spark, sample_dir, reporting_dir, output_dir, is_published
):
    input_args = (
        [reporting_dir, "--database", "opened"] if is_published else [sample_dir]
    )
    main(
        [
            "sql",
            "--input",
            *input_args,
            "--output",
            output_dir,
            "SELECT student_count FROM department_statistics(2)",
        ]
    )
    expected_count = sum(
        row["dept_id"] == 2 for row in read_rows(sample_dir, "student")
    )
    assert_same_rows(TableStore(spark, output_dir).read("result"), [(expected_count,)])
