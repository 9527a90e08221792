"""Filter a statement log by its commits, rollbacks and savepoints.

A log has ``seq`` (its only valid ordering), ``txn_id``, ``op`` and ``savepoint_name``. Transactions may
interleave and be of any length. Rows with equal ``seq`` are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label
from tablewright.functions.ordering import desc
from tablewright.operators.joins import union_all
from tablewright.operators.windows import SlicedWindow, running_max, running_min
from tablewright.session import run_concurrently

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
SAVEPOINT = "SAVEPOINT"
ROLLBACK_TO = "ROLLBACK_TO"
COMMIT = "COMMIT"
ROLLBACK = "ROLLBACK"
DML_OPERATIONS = (INSERT, UPDATE, DELETE)
CONTROL_OPERATIONS = (SAVEPOINT, ROLLBACK_TO, COMMIT, ROLLBACK)


def _resolve_rollback_targets(log: DataFrame) -> DataFrame:
    """Set each ROLLBACK_TO's ``_target`` to the seq of its transaction's latest preceding savepoint of that name."""
    op = F.col("op")
    savepoint_ops = log.filter(
        op.isin(SAVEPOINT, ROLLBACK_TO) & F.isnotnull("savepoint_name")
    )
    window = SlicedWindow.fit(savepoint_ops, ["seq"], ["txn_id", "savepoint_name"])
    resolved = window.running(
        savepoint_ops, _target=running_max(F.when(op == SAVEPOINT, F.col("seq")))
    )
    return resolved.filter(op == ROLLBACK_TO).select("seq", "txn_id", "op", "_target")


def with_transaction_outcome(log: DataFrame) -> DataFrame:
    """Return the log's DML statements with an ``outcome`` of 'rolled_back', 'open', 'undone' or 'kept'.

    Each transaction is scanned in reverse, with its COMMIT and ROLLBACK rows first. Every statement therefore
    sees the transaction's final status and the earliest savepoint targeted by a later rollback.
    """
    op = F.col("op")
    is_txn_end = op.isin(COMMIT, ROLLBACK).alias("_is_ending")
    reverse_window, rollbacks = run_concurrently(
        log.sparkSession,
        lambda: SlicedWindow.fit(
            log.select("*", is_txn_end), [desc("_is_ending"), desc("seq")], ["txn_id"]
        ),
        lambda: _resolve_rollback_targets(log),
    )
    rows = union_all(
        [log.filter(op.isin(*DML_OPERATIONS, COMMIT, ROLLBACK)), rollbacks]
    )
    rows = reverse_window.running(
        reverse_window.sliced(rows.select("*", is_txn_end)),
        _committed=running_max(op == COMMIT),
        _rolled_back=running_max(op == ROLLBACK),
        _undone_after=running_min("_target"),
    )
    outcomes = {
        "rolled_back": F.col("_rolled_back"),
        "open": ~F.col("_committed"),
        "undone": F.col("seq") > F.col("_undone_after"),
    }
    changes = reverse_window.without_ties(rows).filter(op.isin(*DML_OPERATIONS))
    return changes.select(
        *log.columns, first_matching_label(outcomes, otherwise="kept").alias("outcome")
    )


def filter_committed_changes(log: DataFrame) -> DataFrame:
    """Return committed DML statements, excluding those undone by a rollback to a savepoint."""
    return (
        with_transaction_outcome(log).filter(F.col("outcome") == "kept").drop("outcome")
    )
