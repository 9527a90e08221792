"""Edge-case tests for column functions. The malformed strings are synthetic."""

import json
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablewright.functions import dates, documents, numeric, text
from tablewright.functions.documents import (
    as_boolean,
    as_integer,
    as_number,
    as_string,
    is_missing,
)
from tablewright.functions.ladders import ThresholdBinner
from tablewright.functions.ordering import desc, composite_sort_key


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def rounded(value: Fraction, digits: int) -> Fraction:
    return Fraction(
        math.floor(abs(value) * 10**digits + Fraction(1, 2)), 10**digits
    ) * (1 if value > 0 else -1)


def test_rounding_is_exact_and_half_away_from_zero(spark):
    pairs = [
        (n, d)
        for n in (*range(-25, 26), 201, -201, 635, 10**14 + 5)
        for d in (-8, 1, 2, 3, 16, 200, 2001)
    ]
    result = spark.createDataFrame(pairs, "n bigint, d bigint").select(
        numeric.truncated_quotient("n", "d"),
        numeric.rounded_quotient("n", "d"),
        numeric.rounded_ratio("n", "d", 2),
        numeric.rounded_percent("n", "d", 1),
        numeric.percent_of("n", "d"),
    )
    for (n, d), row in zip(pairs, result.collect()):
        exact = Fraction(n, d)
        percent_amount = rounded(Fraction(n * d, 100), 0)
        expected = (
            int(exact),
            rounded(exact, 0),
            rounded(exact, 2),
            rounded(100 * exact, 1),
            percent_amount,
        )
        assert tuple(row) == pytest.approx(
            [float(value) for value in expected], rel=1e-15, abs=0
        )


def test_division_by_zero_returns_null(evaluate):
    assert evaluate(numeric.rounded_ratio(1, "x", 2), "bigint", [0, None, 8]) == [
        None,
        None,
        0.13,
    ]
    assert evaluate(numeric.truncated_quotient("x", 0), "bigint", [1]) == [None]


def test_rounded_mean_handles_sum_near_bigint_limit(evaluate):
    assert evaluate(numeric.rounded_mean("x", 2), "bigint", [10**15] * 9000) == [1e15]


def test_fill_template_propagates_or_replaces_nulls(evaluate):
    values = [Decimal("0.50"), None]
    assert evaluate(text.fill_template("<{x}>"), "decimal(3,2)", values) == [
        "<0.50>",
        None,
    ]
    assert evaluate(
        text.fill_template("<{y}>", null_as="NULL", y="x"), "decimal(3,2)", values
    ) == ["<0.50>", "<NULL>"]


def test_only_ascii_letters_change_case(evaluate):
    assert evaluate(text.ascii_upper("x"), "string", ["çaß"]) == ["çAß"]
    assert evaluate(
        text.ascii_ilike("x", "É_a%"), "string", ["ÉxAB", "éxab", None]
    ) == [True, False, None]


def test_padding_counts_code_points_and_never_truncates(evaluate):
    assert evaluate(text.pad_right("x", 3), "string", ["😀", "long"]) == [
        "😀  ",
        "long",
    ]
    assert evaluate(text.pad_left("x", 3), "string", ["", "long"]) == ["   ", "long"]


def test_type_inference_requires_full_string_match(evaluate):
    cases = {
        " -7 ": "integer",
        "7\n": "text",
        "1.50": "real",
        "1.": "text",
        "2024-02-29": "date",
        "2023-02-29": "text",
    }
    assert evaluate(text.value_type("x"), "string", [*cases, None]) == [
        *cases.values(),
        "null",
    ]
    assert evaluate(text.parse_bigint("x"), "string", ["-1.9", "+3", "3x"]) == [
        -1,
        3,
        None,
    ]


def test_add_months_overflows_extra_days_into_next_month(evaluate):
    input_dates = [date(2025, 3, 31), date(2024, 3, 31), date(2025, 1, 15)]
    expected = [date(2025, 3, 3), date(2024, 3, 2), date(2024, 12, 15)]
    assert (
        evaluate(dates.add_months_with_overflow("x", -1), "date", input_dates)
        == expected
    )


def test_timestamp_in_dst_gap_is_preserved(evaluate):
    end_ts, start_ts = (
        column.cast("timestamp_ntz")
        for column in (F.col("x"), F.lit("2025-03-08 14:30:00.9"))
    )
    assert evaluate(dates.format_time(end_ts), "string", ["2025-03-09 02:30:00.9"]) == [
        "02:30:00"
    ]
    assert evaluate(
        dates.days_between(start_ts, end_ts), "string", ["2025-03-09 02:30:00.9"]
    ) == [0.5]


def test_threshold_binner_returns_same_labels_in_dataframe_api_and_sql(spark, evaluate):
    binner = ThresholdBinner({2.7: "it's \\ high", 1: "mid"}, "low")
    binner.register(spark, "height_of", "decimal(3,2)")
    values = [Decimal("2.70"), Decimal("2.69"), Decimal("0.99"), None]
    labels = ["it's \\ high", "mid", "low", "low"]
    assert evaluate(binner("x"), "decimal(3,2)", values) == labels
    assert evaluate(F.expr("height_of(x)"), "decimal(3,2)", values) == labels


@pytest.mark.parametrize(
    "kind, values",
    [
        ("bigint", [str(-(2**63)), "-1", "0", str(2**63 - 1)]),
        (
            "decimal(38,20)",
            ["-1.5", "0", "1.00000000000000000001", "1.00000000000000000002"],
        ),
        ("double", ["-inf", "-1", "0", "inf", "nan"]),
        ("boolean", ["false", "true"]),
        ("date", ["0001-01-01", "1970-01-01", "9999-12-31"]),
        (
            "timestamp_ntz",
            [
                "2025-03-09 02:30:00",
                "2025-03-09 02:30:00.000001",
                "2025-03-09 03:10:00",
            ],
        ),
        ("timestamp", ["1960-01-01 00:00:00", "2025-01-01 00:00:00"]),
        ("string", ["", "a", "a\0", "ab", "～", "😀"]),
    ],
)
def test_composite_sort_key_sorts_each_type_descending(spark, kind, values):
    raw_df = spark.createDataFrame(list(enumerate([None, *values])), "n int, x string")
    df = raw_df.withColumn("x", F.col("x").cast(kind))
    sorted_df = df.orderBy(composite_sort_key(df, [desc("x"), "n"])).select("n")
    assert [row.n for row in sorted_df.collect()] == list(range(len(values), -1, -1))


def test_parses_only_a_single_well_formed_json_object(spark):
    valid = [' {"a":1}\n', "{}"]
    trailing_content = ['{"a":1} x', '{"a":1}]', '{"a":1},{"b":2}']
    invalid = [
        *trailing_content,
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        "{'a':1}",
        "[]",
        "",
        None,
    ]
    parsed = documents.with_json_object(
        spark.createDataFrame([(x,) for x in valid + invalid], "x string"), "x", "doc"
    )
    assert [
        row.x for row in parsed.filter(F.isnotnull("doc")).select("x").collect()
    ] == valid


def test_json_accessors_do_not_coerce_types(spark):
    df = spark.createDataFrame(
        [('[7, 7.0, 7e0, "7", true, "true", null]',)], "x string"
    )
    value = F.col("col")
    accessors = [as_integer, as_number, as_string, as_boolean, is_missing]
    elements = documents.with_json_array(df, "x", "doc").select(F.explode("doc"))
    assert list(
        zip(*elements.select(*[accessor(value) for accessor in accessors]).collect())
    ) == [
        (7, None, None, None, None, None, None),
        (7.0, 7.0, 7.0, None, None, None, None),
        (None, None, None, "7", None, "true", None),
        (None, None, None, None, True, None, None),
        (False, False, False, False, False, False, True),
    ]


def test_large_json_round_trip_preserves_floats_and_strings(spark):
    document = {
        "a": 16.0,
        "b": [1, 1.5, -2.0] * 5000,
        "c": 'v1.0, "q" \\' * 5000,
        "d": {"e": 0.0},
    }
    df = spark.createDataFrame([(json.dumps(document),)], "x string")
    serialized = (
        documents.with_json_members(df, "x", "doc")
        .select(documents.members_to_json("doc"))
        .first()[0]
    )
    assert repr(json.loads(serialized)) == repr(document)
