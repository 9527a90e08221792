"""Replay an ordered log of INSERT, UPDATE and DELETE statements, where each depends on earlier ones.

Statements are not executed one at a time. The state before each statement (whether its row exists, and its
values) is a running aggregate over its key's history, so the replay needs one shuffle and a skewed key is
spread across many tasks.

Statements have ``seq``, ``op``, the table's key, new values, and optionally ``refusal``: a rejection reason
from validating the statement in isolation, or null. Rows with equal ``seq`` are duplicates.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of, is_true, alias_columns
from tablewright.operators.components import find_component_roots
from tablewright.operators.joins import union_all, with_parent_flag
from tablewright.operators.merge import last_per_key
from tablewright.operators.transactions import DELETE, INSERT, UPDATE
from tablewright.operators.windows import (
    RunningAggregate,
    SlicedWindow,
    running_max,
    running_sum,
    with_row_number,
)
from tablewright.sources.scratch import (
    release_staged,
    stage,
    stage_and_count,
    stage_and_measure,
)

NO_ROW = "no_row"
MISSING_KEY = "missing_key"
DUPLICATE_KEY = "duplicate_key"
DROP_TOO_LARGE = "drop_too_large"
# Maximum number of statements from one dependency chain that a task replays per chunk.
CHAIN_STATEMENTS = 2**20


@dataclass(frozen=True)
class DropLimit:
    """Constraint that a single update may decrease ``column`` by at most ``limit``.

    Updates outside the range from ``lowest`` to ``highest`` must already have been rejected.
    """

    column: str
    limit: Decimal
    lowest: Decimal
    highest: Decimal

    def levels(self) -> list[Decimal]:
        """Return evenly spaced thresholds such that any decrease exceeding the limit crosses one."""
        count = math.ceil((self.highest - self.lowest) / self.limit)
        return [self.lowest + self.limit * step for step in range(1, count + 1)]


def reject_where(statements: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Mark statements matching ``condition`` as rejected, preserving any existing rejection reason."""
    existing_reason = (
        F.col("refusal") if "refusal" in statements.columns else F.lit(None)
    )
    return statements.withColumn(
        "refusal", F.coalesce(existing_reason, F.when(condition, reason))
    )


def _latest(condition: Column, *values: Column | str) -> RunningAggregate:
    return running_max(F.when(condition, F.struct("seq", *values)))


def _build_key_histories(
    table: DataFrame, statements: DataFrame, key: str, window: SlicedWindow
) -> DataFrame:
    """Seed each key's history with its existing row, as an INSERT whose null ``seq`` sorts first."""
    seed_rows = table.join(
        statements.select(key).distinct(), key, "left_semi"
    ).withColumn("op", F.lit(INSERT))
    # Hot keys are rescanned for every running aggregate, so stage the join to avoid recomputing it.
    histories = union_all(
        [statements, stage(seed_rows) if window.has_cuts else seed_rows]
    )
    return window.without_ties(window.sliced(histories))


def _reject_by_key_existence(history: DataFrame, window: SlicedWindow) -> DataFrame:
    """Reject inserts of an existing key, and updates and deletes of a missing key.

    A key always exists after a valid INSERT and never after a DELETE, whether or not the statement took effect.
    """
    op = F.col("op")
    with_state = window.running(
        history, before=True, _life=_latest(F.isnull("refusal") & (op != UPDATE), "op")
    )
    key_exists = is_true(F.col("_life.op") == INSERT)
    rejection_reason = F.coalesce(
        F.when((op != INSERT) & ~key_exists, NO_ROW),
        "refusal",
        F.when((op == INSERT) & key_exists, DUPLICATE_KEY),
    )
    return with_state.withColumn("refusal", rejection_reason).drop("_life")


def _reject_large_drops(
    history: DataFrame, window: SlicedWindow, rule: DropLimit
) -> DataFrame:
    """Reject updates that decrease the current value by more than the limit.

    This looks sequential but can be computed directly: an update is rejected if and only if some earlier
    value exceeds every subsequent update, up to and including this one, by more than the limit. One of the
    rule's levels falls in that gap, so only the latest value above each level needs checking. An insert or
    a null resets the baseline and becomes the candidate at every level.
    """
    op, value = F.col("op"), F.col(rule.column)
    is_valid = F.isnull("refusal") & (op != DELETE)
    is_reset = (op == INSERT) | value.isNull()
    levels = dict(enumerate(rule.levels()))

    peaks = {
        f"_peak{n}": _latest(is_valid & (is_reset | (value > level)), value)
        for n, level in levels.items()
    }
    rows = window.running(history, before=True, **peaks)
    exceeds_limit = {
        n: is_true(F.col(f"_peak{n}.{rule.column}") - value > rule.limit)
        for n in levels
    }
    # For each level, track the latest peak that was followed by an update within the limit.
    cleared_peaks = {
        f"_left{n}": running_max(
            F.when(is_valid & ~exceeds_limit[n], F.col(f"_peak{n}"))
        )
        for n in levels
    }
    rows = window.running(rows, **cleared_peaks)

    is_violation = any_of(
        exceeds_limit[n] & ~F.equal_null(f"_left{n}", f"_peak{n}") for n in levels
    )
    return reject_where(rows, DROP_TOO_LARGE, (op == UPDATE) & is_violation).drop(
        *peaks, *cleared_peaks
    )


def replay(
    table: DataFrame,
    statements: DataFrame,
    key: str,
    writable: Sequence[str],
    drop_limit: DropLimit | None = None,
) -> DataFrame:
    """Validate each statement against the table state produced by the preceding statements.

    An INSERT supplies a full row and an UPDATE only the ``writable`` columns. Returns the staged statements
    with ``refusal`` populated and two structs of the table's non-key columns: ``old``, the before image,
    and ``new``, the after image if the statement is applied. Either is null when there is no row.
    """
    statements, count = stage_and_count(
        reject_where(statements, MISSING_KEY, (F.col("op") == INSERT) & F.isnull(key))
    )
    window = SlicedWindow.fit(statements, ["seq"], [key], count)
    history = _reject_by_key_existence(
        _build_key_histories(table, statements, key, window), window
    )
    if drop_limit:
        history = _reject_large_drops(history, window, drop_limit)

    op, is_applied = F.col("op"), F.isnull("refusal")
    value_columns = [name for name in table.columns if name != key]
    immutable_columns = [name for name in value_columns if name not in writable]
    history = window.running(
        history,
        before=True,
        _written=_latest(is_applied, "op", *writable),
        _inserted=_latest(is_applied & (op == INSERT), *immutable_columns),
    )
    old_row = F.struct(
        *[
            f"_written.{name}" if name in writable else f"_inserted.{name}"
            for name in value_columns
        ]
    )
    updated_row = F.struct(
        *[name if name in writable else f"_inserted.{name}" for name in value_columns]
    )
    row_images = alias_columns(
        old=F.when(F.col("_written.op") != DELETE, old_row),
        new=F.when(op == INSERT, F.struct(*value_columns)).when(
            op == UPDATE, updated_row
        ),
    )
    replayed = stage(
        history.filter(F.isnotnull("seq")).select(*statements.columns, *row_images)
    )
    release_staged(statements)
    return replayed


def apply_replayed_statements(
    table: DataFrame, replayed: DataFrame, key: str
) -> DataFrame:
    """Return the table after applying the statements accepted by ``replay``."""
    applied = replayed.filter(F.isnull("refusal"))
    unchanged = table.join(applied.select(key).distinct(), key, "left_anti")
    latest = last_per_key(applied.select(key, "seq", "new"), key)
    return unchanged.unionByName(
        latest.filter(F.isnotnull("new")).select(key, "new.*")
    ).select(table.columns)


def _filter_conflicting_keys(
    table: DataFrame, statements: DataFrame, key: str, unique: str
) -> tuple[DataFrame, DataFrame]:
    """Filter the table and statements to keys that ever have a ``unique`` value an insert may conflict with."""
    valid = statements.filter(F.isnull("refusal") & (F.col("op") != UPDATE)).select(
        "seq", "op", key, unique
    )
    key_values = union_all(
        [valid.filter(F.col("op") == INSERT), table.select(key, unique)]
    ).filter(F.isnotnull(unique))
    conflicts = key_values.groupBy(unique).agg(
        ((F.count("*") > 1) & (F.count("seq") > 0)).alias("is_contested")
    )
    keys = stage(
        key_values.join(stage(conflicts.filter("is_contested")), unique, "left_semi")
        .select(key)
        .distinct()
    )
    return stage(table.select(key, unique).join(keys, key, "left_semi")), stage(
        valid.join(keys, key, "left_semi")
    )


def _inserts_finding_value_taken(
    existing: DataFrame, replayed: DataFrame, unique: str
) -> DataFrame:
    """Return the ``seq`` of inserts whose ``unique`` value is already in use, based on a running count per value."""
    op, is_applied = F.col("op"), F.isnull("refusal")
    deltas = union_all(
        [
            replayed.filter(op == INSERT).select(
                "seq", "op", unique, is_applied.cast("int").alias("change")
            ),
            replayed.filter((op == DELETE) & is_applied).select(
                "seq", f"old.{unique}", F.lit(-1).alias("change")
            ),
            existing.select(unique, F.lit(1).alias("change")),
        ]
    ).filter(F.isnotnull(unique))
    window = SlicedWindow.fit(deltas, ["seq"], [unique])
    running_counts = window.running(deltas, before=True, holders=running_sum("change"))
    return running_counts.filter((op == INSERT) & (F.col("holders") > 0)).select("seq")


def _make_partition_replayer() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function. It is nested to pickle by value, so executors need not import this package."""

    def find_rejected_inserts(batches):
        current_component = None
        value_by_key = {}
        value_counts = Counter()
        for batch in batches:
            rejected = []
            for component, seq, op, key, value in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if component != current_component:
                    current_component = component
                    value_by_key = {}
                    value_counts = Counter()
                if op == DELETE and key in value_by_key:
                    value_counts[value_by_key.pop(key)] -= 1
                elif op == INSERT and None not in (seq, value) and value_counts[value]:
                    rejected.append(seq)
                elif op == INSERT and key not in value_by_key:
                    value_by_key[key] = value
                    value_counts[value] += 1
            yield pa.record_batch({"seq": pa.array(rejected, batch["seq"].type)})

    return find_rejected_inserts


def _replay_connected_components(
    existing: DataFrame, conflicting: DataFrame, key: str, unique: str
) -> DataFrame:
    """Return the ``seq`` of inserts that violate uniqueness by replaying each dependency chain once, in order.

    Values inserted under the same key form a connected component (``lane``) with all keys that use them. Components
    run in parallel. Large ones run in chunks, each starting from the table state produced by the previous chunk.
    """
    rows = union_all([conflicting, existing.withColumn("op", F.lit(INSERT))])
    nodes = rows.filter((F.col("op") == INSERT) & F.isnotnull(unique)).select(
        key, F.xxhash64(unique).alias("node")
    )
    min_nodes = stage(nodes.groupBy(key).agg(F.min("node").alias("other")))
    roots = find_component_roots(
        stage(
            nodes.join(min_nodes, key)
            .filter("node != other")
            .select("node", "other")
            .distinct()
        )
    )
    components = (
        min_nodes.toDF(key, "node")
        .join(roots, "node", "left")
        .select(key, F.coalesce("root", "node").alias("lane"))
    )
    component_rows = stage(conflicting.distinct().join(components, key))
    numbered, metrics = stage_and_measure(
        with_row_number(component_rows, "place", ["seq"], ["lane"]),
        longest=F.max("place"),
    )
    rejected = []
    for start in range(0, metrics["longest"], CHAIN_STATEMENTS):
        chunk = numbered.filter(
            F.col("place").between(start + 1, start + CHAIN_STATEMENTS)
        )
        rejected.append(stage(_replay_chunk(existing, chunk, key, unique)))
        if start + CHAIN_STATEMENTS < metrics["longest"]:
            accepted = chunk.join(rejected[-1], "seq", "left_anti").select(
                conflicting.columns
            )
            existing = stage(
                apply_replayed_statements(
                    existing, replay(existing, accepted, key, writable=()), key
                )
            )
    release_staged(component_rows, numbered)
    return union_all(rejected)


def _replay_chunk(
    existing: DataFrame, chunk: DataFrame, key: str, unique: str
) -> DataFrame:
    """Replay a chunk, seeding each component with its keys' existing rows and one other row per inserted value."""
    keys = chunk.select("lane", key).distinct()
    values = chunk.filter(F.col("op") == INSERT).select("lane", unique).distinct()
    other_rows = (
        existing.join(keys, key, "left_anti")
        .groupBy(unique)
        .agg(F.min(key).alias(key))
        .join(values, unique)
    )
    seed_rows = union_all([existing.join(keys, key), other_rows]).withColumn(
        "op", F.lit(INSERT)
    )
    partitioned = (
        union_all([chunk, seed_rows])
        .select("lane", "seq", "op", key, unique)
        .repartition("lane")
    )
    return partitioned.sortWithinPartitions("lane", "seq").mapInArrow(
        _make_partition_replayer(), partitioned.select("seq").schema
    )


def reject_unique_violations(
    table: DataFrame, statements: DataFrame, key: str, unique: str, reason: str
) -> DataFrame:
    """Reject with ``reason`` each INSERT whose ``unique`` value is already in use at that point in the log.

    This creates dependencies across keys: a value's availability depends on which other keys' inserts succeeded.
    Rejections are found by fixed-point iteration (estimate, replay, correct), which stays parallel even if a third
    of the log conflicts on one value. If an iteration fails to halve the mismatches, they form dependency chains,
    which are replayed directly. Iterations are thus at most logarithmic in log size. ``unique`` must not be writable.
    """

    def mark_rejected(df: DataFrame, rejected: DataFrame) -> DataFrame:
        flagged = with_parent_flag(df, "seq", rejected, "_is_taken")
        return reject_where(flagged, reason, F.col("_is_taken")).drop("_is_taken")

    existing, conflicting = _filter_conflicting_keys(table, statements, key, unique)
    rejected, mismatch_count, superseded = (
        conflicting.select("seq").filter(F.lit(False)),
        math.inf,
        [],
    )
    while mismatch_count:
        replayed = replay(
            existing, mark_rejected(conflicting, rejected), key, writable=()
        )
        violations = _inserts_finding_value_taken(
            existing, replayed, unique
        ).withColumn("found", F.lit(True))
        comparison, counts = stage_and_measure(
            violations.join(rejected.withColumn("guessed", F.lit(True)), "seq", "full"),
            wrong=F.count_if(~F.equal_null("found", "guessed")),
        )
        release_staged(replayed, *superseded)
        if counts["wrong"] > mismatch_count / 2:
            return mark_rejected(
                statements,
                _replay_connected_components(existing, conflicting, key, unique),
            )
        rejected, mismatch_count, superseded = (
            comparison.filter("found").select("seq"),
            counts["wrong"],
            [comparison],
        )
    return mark_rejected(statements, rejected)
