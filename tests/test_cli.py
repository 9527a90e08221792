"""End-to-end CLI tests covering console output and stored results."""

import re
from pathlib import Path

import pytest

from tablewright.cli import main
from tablewright.jobs import all_jobs
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, write_tables


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


def test_docs_list_all_jobs():
    page = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", page, re.MULTILINE)) == sorted(
        all_jobs()
    )


def test_run_applies_options_and_prints_and_stores_report(
    spark, sample_dir, output_dir, capsys
):
    main(
        [
            "run",
            "department_resources",
            "--input",
            sample_dir,
            "--output",
            output_dir,
            "--option",
            "dept_id=2",
        ]
    )
    assert "instructors" in capsys.readouterr().out
    assert_same_rows(
        TableStore(spark, output_dir).read("department_resources").select("dept_id"),
        [(2,)],
    )


def test_stream_output_can_be_compacted_and_queried(
    spark, awkward_dir, output_dir, capsys
):
    main(
        [
            "run",
            "stream_order_audit",
            "--input",
            awkward_dir,
            "--output",
            output_dir,
            "--files-per-batch",
            "1",
        ]
    )
    main(["compact", "--store", output_dir, "orders", "audit_log"])
    capsys.readouterr()
    main(["unused", "--store", output_dir])
    assert capsys.readouterr().out.startswith(f"{output_dir}/audit_log/")
    main(
        [
            "sql",
            "--input",
            output_dir,
            "SELECT count(*) FROM orders JOIN audit_log ON order_id = record_id",
        ]
    )
    accepted_count = sum(
        row["customer_id"] is not None for row in read_rows(awkward_dir, "shop_order")
    )
    assert f" {accepted_count}|" in capsys.readouterr().out


def test_sql_registers_input_tables_and_grade_functions(spark, awkward_dir, output_dir):
    main(
        [
            "sql",
            "--input",
            awkward_dir,
            "--output",
            output_dir,
            "SELECT letter_grade(max(gpa)) AS best FROM student",
        ]
    )
    assert_same_rows(TableStore(spark, output_dir).read("result"), [("A",)])


def test_sql_can_query_views_from_upstream_job(spark, awkward_dir, output_dir):
    spark.catalog.dropTempView("honor_roll_top_three")
    query = "SELECT place FROM honor_roll_top_three"
    main(
        [
            "sql",
            "--input",
            awkward_dir,
            "--output",
            output_dir,
            "--after",
            "honor_roll_top_three",
            query,
        ]
    )
    assert_same_rows(TableStore(spark, output_dir).read("result"), [(1,), (2,), (3,)])


def test_backup_and_restore(spark, awkward_dir, tmp_path, output_dir):
    main(
        [
            "backup",
            "--input",
            awkward_dir,
            "--snapshot",
            str(tmp_path / "monday"),
            "course",
        ]
    )
    main(["restore", "--snapshot", str(tmp_path / "monday"), "--output", output_dir])
    assert_same_rows(
        TableStore(spark, output_dir).read("course"),
        read_table(spark, awkward_dir, "course"),
    )


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["shop_database_load"], "needs --output"),
        (["class_metrics", "--option", "count=3"], "no option count"),
        (["class_metrics", "--every", "1 minute"], "not a stream"),
    ],
)
def test_invalid_job_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--input", "anywhere"])
    assert message in capsys.readouterr().err


def test_rejected_batch_prints_error_and_exits_nonzero(
    spark, awkward_dir, output_dir, capsys
):
    io_args = ["--input", awkward_dir, "--output", output_dir]
    with pytest.raises(SystemExit, match="1"):
        main(["run", "gpa_update_guard", *io_args, "--option", "all_or_nothing=true"])
    assert "The batch was not applied" in capsys.readouterr().err


def test_diff_reports_differences_between_live_and_restored_tables(
    spark, tmp_path, output_dir, capsys
):
    def make_courses(credits):
        return [
            {"course_id": key, "course_name": "Art", "credits": credits[key]}
            for key in credits
        ]

    original_dir = write_tables(
        tmp_path / "monday", course=make_courses({1: 3, 2: 3, 3: None})
    )
    live_dir = write_tables(
        tmp_path / "live",
        course=make_courses({1: 3, 3: 4, 4: 1}),
        student=[{"student_id": 9}],
    )
    snapshot_dir = str(tmp_path / "snapshot")
    restored_dir = str(tmp_path / "restored")
    main(["backup", "--input", original_dir, "--snapshot", snapshot_dir, "course"])
    main(["restore", "--snapshot", snapshot_dir, "--output", restored_dir])
    main(
        [
            "diff",
            "--live",
            live_dir,
            "--restored",
            restored_dir,
            "--output",
            output_dir,
            "course",
            "student",
        ]
    )
    assert re.search(r"student\| +1\| +0\|", capsys.readouterr().out)
    assert_same_rows(
        TableStore(spark, output_dir).read("differences"),
        [
            ("course", 2, "only_restored", None),
            ("course", 3, "changed", "credits"),
            ("course", 4, "only_live", None),
            ("student", 9, "only_live", None),
        ],
    )
