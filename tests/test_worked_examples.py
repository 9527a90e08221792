"""Tests of business rule boundaries and ties against hand-calculated values. All people and documents are fictional."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tablewright.plans import (
    departments,
    enrollments,
    events,
    orders,
    products,
    students,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables

NOON = datetime(2025, 3, 1, 12)


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def campus(tmp_path_factory):
    grades = [
        (1, "3.80"),
        (1, "3.80"),
        (1, "3.50"),
        (1, "3.00"),
        (2, "2.00"),
        (2, "1.99"),
        (2, None),
        (None, "3.69"),
    ]
    rows = [
        (key, f"S{key}", "X", dept, gpa and Decimal(gpa))
        for key, (dept, gpa) in enumerate(grades, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("campus"),
        department=table(
            "dept_id dept_name", (1, "Computing"), (2, "Maths"), (3, "Empty")
        ),
        student=table("student_id first_name last_name dept_id gpa", *reversed(rows)),
    )


def test_averages_round_half_up_and_ties_break_by_lowest_id(spark, campus):
    assert_same_rows(
        departments.department_overview(spark, campus),
        [
            (1, "Computing", 4, 3.53, 3.11, "S1 X", 3.8),
            (2, "Maths", 3, 2.0, 3.11, "S5 X", 2.0),
            (3, "Empty", 0, None, 3.11, None, None),
        ],
    )


def test_gpa_at_threshold_gets_higher_standing_and_award(spark, campus):
    standings_df = (
        students.student_standing(spark, campus)
        .filter("student_id > 2")
        .drop("department", "gpa")
    )
    assert_same_rows(
        standings_df,
        [
            (3, "B+", "PASS", "Honor Roll", "CS Honor Student"),
            (4, "B", "PASS", "Good Standing", None),
            (5, "C", "PASS", "Good Standing", None),
            (6, "D", "FAIL", "Probation", None),
            (7, "F", "FAIL", "Probation", None),
            (8, "B+", "PASS", "Honor Roll", "Honor Student"),
        ],
    )
    expected_awards = [
        ("Full Merit", 2, 10_000, 3.8),
        ("Partial Merit", 2, 6000, 3.6),
        ("Encouragement", 1, 1000, 3.0),
    ]
    assert_same_rows(students.scholarship_budget(spark, campus), expected_awards)


def test_ties_share_rank_but_may_get_different_curved_grades(spark, campus):
    assert_same_rows(
        students.class_rank_curve(spark, campus).filter("row_num IN (1, 2, 3, 8)"),
        [
            (1, 3.8, 1, 1, 1, 1, 1, "A+"),
            (2, 3.8, 2, 1, 1, 1, 2, "A"),
            (8, 3.69, 3, 3, 2, 2, 3, "A"),
            (7, None, 8, 8, 7, 4, 8, "D"),
        ],
    )
    top_two_df = departments.department_top_two(spark, campus).select(
        "student_id", "dept_rank"
    )
    assert_same_rows(top_two_df, [(1, 1), (2, 1), (3, 2), (5, 1), (6, 2)])


def test_weighted_score_at_threshold_gets_higher_letter_grade(spark, tmp_path):
    scores = table(
        "enrollment_id midterm final_exam project",
        (1, 89, 91, 90),
        (2, 89, 90, 90),
        (3, 100, None, 100),
    )
    assert_same_rows(
        enrollments.weighted_final_grades(
            spark, write_tables(tmp_path, enrollment=scores)
        ).drop("student_id"),
        [(1, 90.0, "AA", 91, 89), (2, 89.7, "BA", 90, 89), (3, None, "FF", None, None)],
    )


def test_discount_and_final_amount_are_rounded_independently(spark, tmp_path):
    subtotals = dict(enumerate([9999, 10_000, 10_010, 50_000]))
    data_dir = write_tables(
        tmp_path,
        shop_customer=table("customer_id", (1,)),
        shop_order=table("order_id customer_id", *[(key, 1) for key in subtotals]),
        order_item=table(
            "item_id order_id quantity unit_price",
            *[(key, key, 1, price) for key, price in subtotals.items()],
        ),
    )
    assert_same_rows(
        orders.order_discount_summary(spark, data_dir).drop("order_id", "customer"),
        [
            (9999, 0.0, 0, 9999),
            (10_000, 0.05, 500, 9500),
            (10_010, 0.05, 501, 9510),
            (50_000, 0.2, 10_000, 40_000),
        ],
    )


def test_running_totals_sort_null_dates_first_and_ignore_null_amounts(spark, tmp_path):
    rows = [
        (9, 1, None, None),
        (1, 1, NOON, 1),
        (2, None, NOON, 0),
        (3, 1, NOON, 1),
        (4, None, NOON, None),
    ]
    data_dir = write_tables(
        tmp_path, shop_order=table("order_id customer_id order_date total_cents", *rows)
    )
    assert_same_rows(
        orders.order_running_totals(spark, data_dir).drop("customer_id", "total_cents"),
        [
            (9, None, None, None),
            (1, 1, 1, 1.0),
            (2, 1, 0, 0.5),
            (3, 2, 2, 0.67),
            (4, 2, 0, 0.5),
        ],
    )


def test_session_allows_thirty_minute_gap_and_funnel_requires_ordered_stages(
    spark, tmp_path
):
    steps = [
        (0, "add_to_cart"),
        (0, "page_view"),
        (30, "purchase"),
        (60.001, "add_to_cart"),
        (61, "purchase"),
    ]
    rows = [
        (key, event, NOON + timedelta(minutes=offset), '{"user_id":1}')
        for key, (offset, event) in enumerate(steps)
    ]
    data_dir = write_tables(
        tmp_path,
        event_store=table("event_id event_type event_time payload", *rows, rows[0]),
    )
    visits_df = events.visit_purchase_funnel(spark, data_dir).select(
        "visit_num", "event_count", "stage"
    )
    assert_same_rows(visits_df, [(1, 3, "viewed"), (2, 2, "none")])


def test_spec_edits_preserve_other_json_values_verbatim(spark, tmp_path):
    fragments = [
        '"x":1e400',
        '"ram":1234567890123456.0',
        '"f":0.1234567890123456789012345678901234567890123',
        '"é,}":{"cellular":[1.50, "]\\""]} , "z":-0',
    ]
    rows = [
        (key, f'{{{text},"c\\u0065llular":true}}') for key, text in enumerate(fragments)
    ]
    edited_df = products.catalog_spec_edits(
        spark, write_tables(tmp_path, shop_product=table("product_id specs", *rows))
    )
    assert_same_rows(
        edited_df.select("specs", "ram"),
        [(f'{{{text},"warranty":"3 years"}}', None) for text in fragments],
    )


def test_json_payload_with_trailing_text_is_rejected(spark, tmp_path):
    # The payload is deliberately malformed to mimic the end of an enclosing JSON array.
    malformed_row = (1, "purchase", NOON, '{"user_id":2},"end of document"] junk')
    data_dir = write_tables(
        tmp_path,
        event_store=table("event_id event_type event_time payload", malformed_row),
    )
    assert events.event_store_load(spark, data_dir).isEmpty()
    assert orders.order_intake_append(spark, data_dir).isEmpty()
