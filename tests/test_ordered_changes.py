"""Tests for replaying change logs and ledgers where each step depends on the previous one. All data is synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators import ledger, replay
from tablewright.operators.ledger import (
    TRANSFER_COLUMNS,
    replay_transfers,
    validate_transfers,
)
from tablewright.plans import changes
from tablewright.sources.scratch import stage
from tablewright.sources.store import TableStore
from tests.support import models
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables

STUDENT = {
    "first_name": "Ada",
    "last_name": "Bo",
    "email": "a@x.example",
    "gpa": Decimal("3.00"),
    "dept_id": 1,
}


def make_change_log(*statements):
    """Build a single-transaction change log, assigning each statement a sequence number."""
    return [
        {"seq": seq, "txn_id": 1, "changed_at": datetime(2025, 9, 1)} | row
        for seq, row in enumerate(statements)
    ]


def test_handles_nested_repeated_and_missing_savepoints(spark, tmp_path):
    script = "kept SAVEPOINT:a undone SAVEPOINT:b undone ROLLBACK_TO:a undone ROLLBACK_TO:a kept SAVEPOINT:a undone"
    script += (
        " ROLLBACK_TO:a kept ROLLBACK_TO:zzz SAVEPOINT: kept ROLLBACK_TO: COMMIT: kept"
    )
    steps = [token.split(":") for token in script.split()]
    log = make_change_log(
        *[
            {"op": op, "savepoint_name": name[0] or None} if name else {"op": "DELETE"}
            for op, *name in steps
        ]
    )
    outcomes_df = changes.statement_outcomes(
        spark, write_tables(tmp_path, student_change=log + log)
    )
    expected = [
        (seq, outcome) for seq, (outcome, *name) in enumerate(steps) if not name
    ]
    assert_same_rows(outcomes_df.select("seq", "outcome"), expected)


@pytest.mark.parametrize("highest", [160, 260, 400])
def test_gpa_drop_limit_is_enforced_over_long_update_history(spark, tmp_path, highest):
    rng = random.Random(highest)
    initial_gpas = [
        Decimal("4.00"),
        Decimal("3.01"),
        Decimal("5.40"),
        Decimal("-1.00"),
        None,
    ]

    def make_update():
        edge_case = rng.choice([None, 400, 300, 301, 150, 151, 401, -1])
        points = edge_case if rng.random() < 0.01 else int(highest * rng.random() ** 4)
        gpa = None if points is None else Decimal(points) / 100
        return {
            "op": "UPDATE",
            "student_id": rng.choice([0, 0, 0, 1, 2, 3, 4]),
            "gpa": gpa,
        }

    data_dir = write_tables(
        tmp_path,
        student=[
            {"student_id": key, "gpa": gpa} for key, gpa in enumerate(initial_gpas)
        ],
        student_change=make_change_log(*[make_update() for _ in range(4000)]),
    )
    expected = models.gpa_update_guard(data_dir)
    assert sum(row[-1] == "drop_too_large" for row in expected) > 300
    assert_same_rows(changes.gpa_update_guard(spark, data_dir), expected)


def test_email_can_be_reused_only_after_its_owner_is_deleted(
    spark, tmp_path, output_dir
):
    def insert(student_id):
        return STUDENT | {"op": "INSERT", "student_id": student_id}

    def delete(student_id):
        return {"op": "DELETE", "student_id": student_id}

    steps = [
        insert(2),
        delete(1),
        insert(3),
        delete(2),
        insert(4),
        delete(3),
        insert(None),
        insert(4),
        delete(9),
    ]
    data_dir = write_tables(
        tmp_path,
        department=[{"dept_id": 1, "dept_name": "Arts"}],
        student=[
            STUDENT | {"student_id": 1},
            STUDENT | {"student_id": 9, "email": "b@x.example"},
        ],
        enrollment=[{"enrollment_id": 1, "student_id": 9, "course_id": 1}],
        student_change=make_change_log(*steps, {"op": "COMMIT"}),
    )
    remaining_df = changes.student_change_apply_strict(spark, data_dir, output_dir)
    assert_same_rows(remaining_df.select("student_id"), [(9,), (10,)])
    assert_same_rows(
        TableStore(spark, output_dir)
        .read("student_change_quarantine")
        .select("seq", "refusal"),
        [
            (0, "duplicate_email"),
            (3, "no_row"),
            (4, "duplicate_email"),
            (7, "duplicate_email"),
            (8, "still_enrolled"),
        ],
    )


def spy_on(monkeypatch, module, name):
    """Record the first argument of every call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda first, *rest: calls.append(first) or original(first, *rest)
    )
    return calls


def handed_on():
    """Build a chain of inserts that share one email, each followed by a delete of the previous student."""
    inserts = [STUDENT | {"op": "INSERT", "student_id": key} for key in range(1, 2001)]
    return [
        row
        for insert in inserts
        for row in (insert, {"op": "DELETE", "student_id": insert["student_id"] - 1})
    ]


def tangled():
    """Build random inserts and deletes in ten disjoint groups of conflicting IDs and emails, plus `handed_on()`."""
    rng = random.Random(4)
    return [
        STUDENT
        | {
            "op": rng.choice(["INSERT", "DELETE"]),
            "student_id": -10 * group - rng.randrange(4),
        }
        | {"email": f"{group}-{rng.randrange(3)}@x.example"}
        for group in rng.choices(range(10), k=2000)
    ] + handed_on()


@pytest.mark.parametrize(
    "statements, stretch", [(handed_on, replay.CHAIN_STATEMENTS), (tangled, 2500)]
)
def test_long_email_conflict_chains_resolve_in_bounded_passes(
    spark, tmp_path, monkeypatch, statements, stretch
):
    monkeypatch.setattr(replay, "CHAIN_STATEMENTS", stretch)
    data_dir = write_tables(
        tmp_path,
        department=[{"dept_id": 1, "dept_name": "Arts"}],
        student=[
            STUDENT | {"student_id": key, "email": "9-0@x.example"}
            for key in (-90, -91)
        ],
        student_change=make_change_log(*statements(), {"op": "COMMIT"}),
    )
    passes = spy_on(monkeypatch, replay, "_inserts_finding_value_taken")
    assert_same_rows(
        changes.student_change_apply_strict(spark, data_dir),
        models.student_change_apply_strict(data_dir),
    )
    assert len(passes) <= 3


def relay():
    """Build balances and transfers that move one cent through 300 accounts, each attempting a double spend."""
    transfers = [
        (2 * step + attempt, step, step + 1, 1)
        for step in range(300)
        for attempt in (0, 1)
    ]
    return {account: int(account == 0) for account in range(301)}, transfers


def hand_to_mouth():
    """Build low balances and random transfers for 15 accounts, with one hot account involved in most transfers."""
    rng = random.Random(3)
    pairs = [
        rng.sample([0, rng.randrange(1, 9), rng.randrange(9, 15)], 2)
        for _ in range(600)
    ]
    return dict.fromkeys(range(15), 40), [
        (key, *pair, rng.randrange(1, 60)) for key, pair in enumerate(pairs)
    ]


def assert_matches_sequential_execution(spark, balances, transfers):
    accounts_df = spark.createDataFrame(
        list(balances.items()), ["account_id", "opening_cents"]
    )
    valid_df = stage(
        validate_transfers(
            spark.createDataFrame(transfers, list(TRANSFER_COLUMNS)), accounts_df
        )
    )
    outcome = F.when(F.col("committed"), "committed").otherwise("overdraft")
    replayed_df = replay_transfers(valid_df).select(
        "transfer_id", outcome, "sender_cents"
    )
    assert_same_rows(replayed_df, models.run_ledger(balances, transfers))


@pytest.mark.parametrize("transfers", [relay, hand_to_mouth])
def test_dependent_transfers_match_sequential_execution(spark, configure, transfers):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_matches_sequential_execution(spark, *transfers())


def test_account_state_eviction_adds_passes_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(ledger, "REMEMBERED_ACCOUNTS", 160)
    passes = spy_on(monkeypatch, ledger, "_decide")
    assert_matches_sequential_execution(spark, *relay())
    assert len(passes) > 1


def test_independent_chains_are_replayed_in_parallel(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    senders = [
        chain * 100 + step
        for step in range(15)
        for _ in range(2)
        for chain in range(40)
    ]
    balances = {
        chain * 100 + step: int(step == 0) for chain in range(40) for step in range(16)
    }
    passes = spy_on(monkeypatch, ledger, "_decide")
    assert_matches_sequential_execution(
        spark, balances, [(key, src, src + 1, 1) for key, src in enumerate(senders)]
    )
    partition_sizes = [
        size
        for _, size in passes[-1]
        .select(F.spark_partition_id())
        .groupBy(1)
        .count()
        .collect()
    ]
    assert len(passes) == 3 and max(partition_sizes) < sum(partition_sizes) / 3


def make_hub_and_chain_transfers(waves):
    """Build waves that each route one cent from a hub along each of 40 chains and back, attempting every hop twice."""
    hub, pairs = -1, []
    for _ in range(waves):
        routes = [
            [hub, *range(chain * 100, chain * 100 + 12), hub] for chain in range(40)
        ]
        pairs += [
            route[step : step + 2]
            for step in range(13)
            for _ in range(2)
            for route in routes
        ]
    balances = {account: 0 for account, _ in pairs} | {hub: 40}
    return balances, [(key, *pair, 1) for key, pair in enumerate(pairs)]


def max_partition_rows(dfs):
    return max(
        df.select(F.spark_partition_id())
        .groupBy(1)
        .count()
        .agg(F.max("count"))
        .first()[0]
        for df in dfs
    )


def test_chains_sharing_a_hub_are_replayed_in_parallel(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    balances, transfers = make_hub_and_chain_transfers(waves=2)
    passes = spy_on(monkeypatch, ledger, "_decide")
    assert_matches_sequential_execution(spark, balances, transfers)
    assert len(passes) <= 7 and max_partition_rows(passes[2:]) < len(transfers) / 3


def test_oversized_group_is_split_into_periods_with_balances_carried_forward(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    monkeypatch.setattr(ledger, "GROUP_TRANSFERS", 250)
    passes, period_calls = (
        spy_on(monkeypatch, ledger, name) for name in ("_decide", "_decide_by_period")
    )
    assert_matches_sequential_execution(spark, *relay())
    assert len(period_calls) == 1 and max_partition_rows(passes[-3:]) <= 250
