"""Invariant tests for jobs that can produce more than one valid result."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from tablewright.plans import enrollments, maintenance, orders, products
from tablewright.plans.maintenance.trials import generate_rows
from tablewright.streaming import stream_enrollment_guard
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import read_rows, write_tables


def parse_json_object(text):
    try:
        value = json.loads(text, parse_float=lambda literal: ("real", float(literal)))
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_spec_edits_match_python_reference(spark, data_dir):
    edited_by_id = {
        row[0]: row[1:] for row in rows_of(products.catalog_spec_edits(spark, data_dir))
    }
    source_rows = read_rows(data_dir, "shop_product")
    assert len(edited_by_id) == len(source_rows)
    for product in source_rows:
        specs, *fields = edited_by_id[product["product_id"]]
        expected = parse_json_object(product["specs"])
        if expected is None:
            assert (specs, fields) == (product["specs"], [None] * 4)
            continue
        if product["category"] == "Laptop":
            expected["ram"] = 64
        if "color" in expected:
            expected["color"] = "Graphite"
        expected.setdefault("warranty", "3 years")
        expected.pop("cellular", None)
        assert parse_json_object(specs) == expected
        schema = {"ram": int, "warranty": str, "color": str}
        typed_values = [
            expected[key] if type(expected.get(key)) is dtype else None
            for key, dtype in schema.items()
        ]
        assert fields == [*typed_values, ",".join(sorted(expected))]


def test_enrollment_stream_deduplicates_by_student_and_course(spark, data_dir):
    enrollments_by_key = defaultdict(set)
    for row in read_rows(data_dir, "enrollment"):
        enrollments_by_key[row["student_id"], row["course_id"]].add(
            (row["enrollment_id"], row["semester"])
        )
    accepted_rows = rows_of(stream_enrollment_guard(spark, data_dir))
    assert sorted(row[:2] for row in accepted_rows) == sorted(enrollments_by_key)
    for student_id, course_id, enrollment_id, semester, rejected_count in accepted_rows:
        assert (enrollment_id, semester) in enrollments_by_key[student_id, course_id]
        assert rejected_count == len(enrollments_by_key[student_id, course_id]) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = rows_of(maintenance.approx_key_statistics(spark, data_dir))
    assert len(estimates) == 6
    for table, column, row_count, null_count, estimate in estimates:
        values = [row[column] for row in read_rows(data_dir, table)]
        distinct_count = len(set(values) - {None})
        assert (row_count, null_count) == (len(values), values.count(None))
        assert abs(estimate - distinct_count) <= (
            max(2, 0.05 * distinct_count) if distinct_count else 0
        )


def test_approx_deciles_are_observed_totals_within_one_percent_rank_error(
    spark, data_dir
):
    totals_by_year = defaultdict(list)
    for row in read_rows(data_dir, "shop_order"):
        if None not in (row["order_date"], row["total_cents"]):
            totals_by_year[row["order_date"].year].append(row["total_cents"])
    deciles = sorted(rows_of(orders.approx_order_deciles(spark, data_dir)))
    assert [row[:2] for row in deciles] == [
        (year, decile) for year in sorted(totals_by_year) for decile in range(1, 10)
    ]
    assert deciles == sorted(deciles, key=lambda row: (row[0], row[3]))
    for year, decile, count, cutoff in deciles:
        totals = sorted(totals_by_year[year])
        assert count == len(totals) and cutoff in totals
        assert bisect_left(totals, cutoff) <= (decile / 10 + 0.01) * count
        assert bisect_right(totals, cutoff) >= (decile / 10 - 0.01) * count


def test_generated_table_has_one_valid_row_per_enrollment(spark, data_dir):
    rows = sorted(rows_of(maintenance.bulk_table_generate(spark, data_dir)))
    ids = range(1, len(read_rows(data_dir, "enrollment")) + 1)
    assert [row[:2] for row in rows] == [(key, f"name_{key}") for key in ids]
    for _, _, int_value, float_value, category, date_value in rows:
        assert (
            0 <= int_value <= 999
            and abs(float_value) <= 9_223_372_037
            and round(float_value, 2) == float_value
        )
        assert category in "ABCDE" and 0 <= (date_value - date(2020, 1, 1)).days < 1825


def test_generated_rows_are_uniform_and_depend_only_on_seed(spark, configure):
    rows = rows_of(generate_rows(spark, 10_000, seed=1))
    assert all(
        1800 <= count <= 2200 for count in Counter(row[4] for row in rows).values()
    )
    assert all(
        300 <= count <= 500
        for count in Counter((row[2] % 5, row[4]) for row in rows).values()
    )
    configure({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert rows_of(generate_rows(spark, 10_000, seed=1)) == rows
    assert rows_of(generate_rows(spark, 10_000, seed=2)) != rows


def area_under_roc(predictions):
    pass_scores = sorted(score for score, failed in predictions if not failed)
    fail_scores = [score for score, failed in predictions if failed]
    u_statistic = (
        sum(
            bisect_left(pass_scores, score) + bisect_right(pass_scores, score)
            for score in fail_scores
        )
        / 2
    )
    return u_statistic / len(pass_scores) / len(fail_scores)


def test_failure_risk_scores_every_recent_enrollment_with_valid_midterm(
    spark, data_dir
):
    predictions = rows_of(enrollments.course_failure_risk(spark, data_dir))
    expected = [
        (
            row["enrollment_id"],
            row["grade"] == "F" if row["grade"] in list("ABCDF") else None,
        )
        for row in read_rows(data_dir, "enrollment")
        if (row["enroll_date"] or date.min) >= date(2025, 1, 1)
        and row["midterm"] in range(101)
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(0 <= risk <= 1 for _, _, risk in predictions)


def test_failure_risk_meets_baseline_auc_and_is_calibrated_on_holdout(
    spark, sample_dir
):
    midterms = {
        row["enrollment_id"]: row["midterm"]
        for row in read_rows(sample_dir, "enrollment")
    }
    labelled = rows_of(enrollments.course_failure_risk(spark, sample_dir).dropna())
    baseline_auc = area_under_roc(
        [(-midterms[key], failed) for key, failed, _ in labelled]
    )
    assert (
        area_under_roc([(risk, failed) for _, failed, risk in labelled]) >= baseline_auc
    )
    assert (
        abs(sum(risk - failed for _, failed, risk in labelled)) / len(labelled) <= 0.03
    )


def test_failure_risk_has_no_label_leakage(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "enrollment")
    relabelled_rows = [
        row | {"grade": "F"} if row["enroll_date"] == date(2025, 1, 1) else row
        for row in rows
    ]
    relabelled_dir = write_tables(
        tmp_path, enrollment=relabelled_rows, student=read_rows(awkward_dir, "student")
    )
    risk_dfs = [
        enrollments.course_failure_risk(spark, path).drop("failed")
        for path in (relabelled_dir, awkward_dir)
    ]
    assert_same_rows(*risk_dfs)


@pytest.mark.parametrize(
    "midterms", [(10, 90), (50, 50)], ids=["separable", "constant"]
)
def test_failure_risk_handles_degenerate_training_data(spark, tmp_path, midterms):
    rows = [
        {
            "enrollment_id": 2 * year + n,
            "student_id": 1,
            "course_id": 1,
            "enroll_date": date(year, 1, 1),
        }
        | {"midterm": midterms[n], "grade": "FA"[n]}
        for year in (2024, 2025)
        for n in (0, 1)
    ]
    failing, passing = sorted(
        rows_of(
            enrollments.course_failure_risk(
                spark, write_tables(tmp_path, enrollment=rows)
            )
        )
    )
    assert 1 > failing[2] >= passing[2] > 0
