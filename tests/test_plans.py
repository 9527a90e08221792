"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tablewright.jobs import all_jobs
from tablewright.operators import windows
from tablewright.operators.constraints import with_constraint_violation
from tablewright.operators.windows import SlicedWindow, running_sum, with_row_number
from tablewright.plans import (
    departments,
    enrollments,
    maintenance,
    orders,
    products,
    students,
    university,
)
from tablewright.plans.maintenance.layouts import students_with_email
from tablewright.sources.buckets import BucketLayout, join_bucketed, look_up_bucketed
from tablewright.sources.names import ensure_database
from tablewright.sources.scratch import checkpoint
from tablewright.sources.tables import read_tables
from tests.support.compare import assert_same_rows, get_query_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_operators(df, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", get_query_plan(df), re.MULTILINE))


def max_partition_fraction(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_department_filter_is_pushed_down_to_every_scan(spark, sample_dir):
    plan = get_query_plan(
        departments.department_resources(spark, sample_dir, dept_id=2)
    )
    assert len(re.findall(r"PushedFilters: .*EqualTo\(dept_id,2\)", plan)) == 4


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = get_query_plan(students.students_with_top_grades(spark, sample_dir))
    assert "ReadSchema: struct<student_id:bigint,grade:string>" in plan


def test_range_filter_is_pushed_down_to_clustered_copy(spark, sample_dir):
    assert "GreaterThanOrEqual(gpa,3.50)" in get_query_plan(
        maintenance.student_clustered_extract(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "product_search",
        "weighted_final_grades",
        "balance_compound_schedule",
        "product_tag_index",
    ],
)
def test_map_only_jobs_scan_once_and_never_shuffle(spark, sample_dir, name):
    result_df = all_jobs()[name](spark, sample_dir)
    assert (
        count_operators(result_df, "Scan"),
        count_operators(result_df, "Exchange"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "job", [students.student_scorecard, enrollments.exam_scores_unpivot]
)
def test_small_group_aggregates_are_joined_back_without_window_or_sort(
    spark, sample_dir, job
):
    result_df = job(spark, sample_dir)
    assert (
        count_operators(result_df, "Window"),
        count_operators(result_df, "Sort"),
    ) == (0, 0)


@pytest.mark.parametrize(
    "job",
    [products.catalog_spec_extract, products.top_brands, products.catalog_spec_search],
)
def test_json_is_parsed_once(spark, sample_dir, job):
    assert get_query_plan(job(spark, sample_dir)).count("parseJson") == 1


def test_dependent_running_aggregates_share_one_shuffle_and_sort(spark):
    df = spark.range(5000).selectExpr("id", "id % 2 AS key")
    window = SlicedWindow.fit(df, ["id"], ["key"])
    result_df = window.running(
        window.running(window.sliced(df), once=running_sum("id")),
        twice=running_sum("once"),
    )
    assert (
        count_operators(result_df, "Exchange"),
        count_operators(result_df, "Sort"),
    ) == (1, 1)


def test_slice_totals_read_only_hot_keys_in_chained_windows(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        windows,
        "checkpoint",
        lambda totals: plans.append(get_query_plan(totals)) or checkpoint(totals),
    )
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    window = SlicedWindow.fit(df, ["id"], ["key"])
    window.running(
        window.running(window.sliced(df), once=running_sum("id")),
        twice=running_sum("once"),
    )
    assert re.findall(r"^\(\d+\) (\w+)", plans[-1], re.MULTILINE)[:2] == [
        "Range",
        "Filter",
    ]


def test_hot_key_is_redistributed_from_a_single_input_partition(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(9000)
        .selectExpr("id", "if(id % 3 = 0, id, 0) AS key")
        .repartition("key")
    )
    assert max_partition_fraction(with_row_number(df, "n", ["id"], ["key"])) < 1 / 3


def test_bucketed_join_avoids_shuffle_and_isolates_hot_key(
    spark, configure, output_dir
):
    configure(NO_BROADCAST)
    parent_df = spark.range(3000).selectExpr("id AS key", "-id AS label")
    child_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 3100, 1)) AS key", "id"
    )
    layout = BucketLayout.fit(child_df, "key", 8)
    ensure_database(spark, "bucketed")
    layout.save(parent_df, "bucketed.parent", f"{output_dir}/parent")
    layout.save(child_df, "bucketed.child", f"{output_dir}/child")
    joined_df = join_bucketed(
        spark.table("bucketed.child"), spark.table("bucketed.parent"), "key"
    )
    assert list(layout.hot_keys) == [7]
    assert count_operators(joined_df, "Exchange") == 0
    assert (
        sum(
            "is_hot=false" in path
            for path in spark.table("bucketed.child").inputFiles()
        )
        == 8
    )
    assert max_partition_fraction(joined_df) < 1 / 5
    assert_same_rows(joined_df, child_df.join(parent_df, "key"))


def test_running_totals_and_the_moving_average_take_two_shuffles(spark, sample_dir):
    result_df = orders.order_running_totals(spark, sample_dir)
    assert (
        count_operators(result_df, "Exchange"),
        count_operators(result_df, "Sort"),
    ) == (2, 2)


def test_duplicate_detection_avoids_windows_and_full_row_shuffles(spark, sample_dir):
    tables = read_tables(spark, sample_dir, university.CONSTRAINTS)
    validated_df = with_constraint_violation(
        tables["enrollment"], university.CONSTRAINTS["enrollment"], tables
    )
    assert (
        count_operators(validated_df, "Window"),
        count_operators(validated_df, "Exchange"),
    ) == (0, 0)


def test_email_lookup_shuffles_only_probe_side_and_point_lookup_reads_one_bucket(
    spark, sample_dir, configure, output_dir
):
    configure(NO_BROADCAST)
    result_df = maintenance.email_lookup_layout(spark, sample_dir, output_dir)
    assert count_operators(
        result_df, "Exchange"
    ) == 1 and "Bucketed: true" in get_query_plan(result_df)
    assert "SelectedBucketsCount: 1 out of 8" in get_query_plan(
        students_with_email(spark, output_dir, "Someone@x.example")
    )


def test_lookup_distributes_hot_keys_from_either_side_across_tasks(
    spark, configure, output_dir
):
    configure(NO_BROADCAST)
    stored_df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    probe_df = spark.range(600).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS key", "id AS probe"
    )
    layout = BucketLayout.fit(stored_df, "key", 8)
    ensure_database(spark, "bucketed")
    layout.save(stored_df, "bucketed.repeated", output_dir)
    result_df = look_up_bucketed(spark.table("bucketed.repeated"), layout, probe_df)
    assert max_partition_fraction(result_df) < 1 / 3
    assert (
        result_df.exceptAll(stored_df.join(probe_df, "key")).isEmpty()
        and result_df.count() == 300 * 200 + 200 + 200
    )
