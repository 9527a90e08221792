"""Test validation of multiple unique constraints against a row-by-row insert reference implementation."""

import random

import pytest

from tablewright.operators import admission
from tablewright.operators.constraints import Constraints, with_constraint_violation
from tablewright.sources.scratch import stage
from tests.support.compare import assert_same_rows, rows_of

ROWS = "seq bigint, id bigint, code string, room int, seat int"
CONSTRAINTS = Constraints(
    "id", checks=("seat >= 0",), unique=(("code",), ("room", "seat"))
)


def validate_sequentially(existing_rows, rows):
    def get_unique_keys(row):
        return [("primary_key", row[1]), ("unique", row[2]), ("unique", *row[3:])]

    used_keys = {key for row in existing_rows for key in get_unique_keys(row)}
    for row in sorted(rows):
        violations = ["not_null"] * (row[1] is None) + ["check"] * ((row[4] or 0) < 0)
        violations += [
            key[0]
            for key in get_unique_keys(row)
            if None not in key and key in used_keys
        ]
        used_keys.update(() if violations else get_unique_keys(row))
        yield *row, next(iter(violations), None)


def crowded():
    """Generate rows with many key conflicts, nulls and check violations. About a third share the same code."""
    pick = random.Random(1).choice
    codes = [*map(str, range(150)), *["hot"] * 80, None]
    ids = [*range(200), None]
    return [
        (seq, pick(ids), pick(codes), pick([*range(20), None]), pick(range(-1, 20)))
        for seq in range(900)
    ]


def chains():
    """Generate five conflict chains where each row shares its ID with one neighbour and its code with the other."""
    steps = enumerate((step, chain) for step in range(300) for chain in range(5))
    return [
        (seq, 1000 * chain + step // 2, f"{chain}-{(step + 1) // 2}", None, 0)
        for seq, (step, chain) in steps
    ]


@pytest.mark.parametrize(
    "rows, chain_rows", [(crowded, admission.CHAIN_ROWS), (chains, 125)]
)
def test_rejected_rows_do_not_reserve_unique_keys(spark, monkeypatch, rows, chain_rows):
    monkeypatch.setattr(admission, "CHAIN_ROWS", chain_rows)
    existing_rows = [(0, 7, "3", 1, 1), (0, 8, "3", None, 2), (0, 9, None, 3, 3)]
    batch_df, existing_df = (
        stage(spark.createDataFrame(data, ROWS).coalesce(2))
        for data in (rows(), existing_rows)
    )
    assert_same_rows(
        with_constraint_violation(
            batch_df, CONSTRAINTS, {}, existing_df, order_by="seq"
        ),
        validate_sequentially(existing_rows, rows()),
    )


def test_default_order_prefers_lowest_id_and_accepts_one_duplicate(spark):
    duplicates = [(0, 1, "a", 1, 1)] * 3
    conflicting_rows = [(0, 2, "a", 2, 2), (0, 2, "b", 2, 2), (0, 3, "b", 3, 3)]
    results = rows_of(
        with_constraint_violation(
            stage(
                spark.createDataFrame(duplicates + conflicting_rows, ROWS).coalesce(2)
            ),
            CONSTRAINTS,
            {},
        )
    )
    assert (
        sorted(row[:5] for row in results if row[5] is None)
        == [duplicates[0], conflicting_rows[1]]
        and len(results) == 6
    )
    assert [row[5] for row in results if row[1] == 1].count("primary_key") == 2 and (
        *conflicting_rows[2],
        "unique",
    ) in results
