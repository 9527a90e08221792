"""Validation of table constraints, which Parquet cannot enforce.

As in SQL, a constraint is violated only when it evaluates to false: nulls pass checks, foreign keys and unique keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    any_null,
    any_of,
    first_matching_label,
    is_true,
    alias_columns,
)
from tablewright.operators.admission import resolve_key_conflicts, key_value
from tablewright.operators.aggregates import (
    aggregate_high_cardinality,
    with_global_aggregates,
)
from tablewright.operators.compare import row_hash
from tablewright.operators.joins import union_with_label, union_all, with_parent_flag
from tablewright.operators.reshape import explode_matches
from tablewright.sources.scratch import stage, stage_and_measure

Key = tuple[str, ...]
# Maximum row count at which a parent table's keys are small enough for Spark to broadcast.
SMALL_PARENT_ROWS = 200_000


class ConstraintError(ValueError):
    """Raised when a batch that must be applied atomically contains a rejected row."""


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` to ``parent_key`` in the ``parent`` table."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class Constraints:
    """The constraints on a table. ``checks`` are SQL conditions, and each ``unique`` key has one or more columns."""

    primary_key: str
    required: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique: tuple[Key, ...] = ()

    @classmethod
    def of_dict(cls, data: Mapping) -> Constraints:
        """Deserialise constraints from the output of ``dataclasses.asdict``."""
        foreign_keys = tuple(ForeignKey(**fk) for fk in data["foreign_keys"])
        required = tuple(data["required"])
        checks = tuple(data["checks"])
        return cls(
            data["primary_key"],
            required,
            checks,
            foreign_keys,
            tuple(map(tuple, data["unique"])),
        )

    def together_with(self, other: Constraints) -> Constraints:
        """Merge these constraints with ``other``. If its primary key differs, it becomes a unique, required column."""
        alternate_key = (
            () if other.primary_key == self.primary_key else (other.primary_key,)
        )
        merged_by_type = [
            self.required + other.required + alternate_key,
            self.checks + other.checks,
            self.foreign_keys + other.foreign_keys,
            filter(None, (*self.unique, *other.unique, alternate_key)),
        ]
        return Constraints(
            self.primary_key, *(tuple(dict.fromkeys(rules)) for rules in merged_by_type)
        )

    @property
    def keys(self) -> list[tuple[str, Key]]:
        """Return (constraint type, columns) pairs for the primary key followed by each unique key."""
        return [
            ("primary_key", (self.primary_key,)),
            *(("unique", key) for key in self.unique),
        ]


class DuplicateKeys(NamedTuple):
    """The staged ``hashes`` of duplicated key values, and the affected ``keys`` as ``Constraints.keys`` indices."""

    hashes: DataFrame
    keys: list[int]


def _find_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Stage the distinct values of the single-column ``child_keys`` that are missing from ``parent_keys``."""
    all_keys = union_with_label(
        "is_parent", {False: child_keys.toDF("value"), True: parent_keys.toDF("value")}
    )
    flagged = aggregate_high_cardinality(
        all_keys.filter(F.isnotnull("value")),
        ["value"],
        all_keys.count(),
        is_known=F.max("is_parent"),
    )
    return stage(flagged.filter(~F.col("is_known")).select("value"))


def _prepare_row_checks(
    df: DataFrame, rules: Constraints, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` with foreign key lookup flags, and a violation condition for each row-level constraint type.

    Joining to a large parent would shuffle and sort entire rows. Instead, only the key column is compared with such a
    parent, and the rows are joined to the resulting orphan keys, which are usually few.
    """
    flagged, orphan_conditions = df, []
    for fk in rules.foreign_keys:
        flag = f"_found_{fk.column}"
        parent_keys = parents[fk.parent].select(fk.parent_key)
        if parent_keys.count() <= SMALL_PARENT_ROWS:
            flagged = with_parent_flag(flagged, fk.column, parent_keys, flag)
            orphan_conditions.append(F.isnotnull(fk.column) & ~F.col(flag))
        else:
            flagged = with_parent_flag(
                flagged,
                fk.column,
                _find_orphan_keys(df.select(fk.column), parent_keys),
                flag,
            )
            orphan_conditions.append(F.col(flag))
    return flagged, {
        "not_null": any_null(rules.primary_key, *rules.required),
        "check": any_of(is_true(~F.expr(check)) for check in rules.checks),
        "foreign_key": any_of(orphan_conditions),
    }


def with_row_violation(
    df: DataFrame, rules: Constraints, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``broken_rule``: the first violation among 'not_null', 'check' and 'foreign_key', or null if none."""
    flagged, violations = _prepare_row_checks(df, rules, parents)
    return flagged.select(
        *df.columns, first_matching_label(violations).alias("broken_rule")
    )


def find_duplicate_keys(df: DataFrame, rules: Constraints) -> DuplicateKeys:
    """Find duplicated primary and unique key values, reading only the key columns and shuffling only their hashes."""
    hashes = F.array(
        *[_key_hash(index, key) for index, (_, key) in enumerate(rules.keys)]
    )
    hashed = df.select(F.posexplode(hashes).alias("key", "hash")).dropna()
    aggs = {"rows": F.count("*"), "keys": F.bit_or(F.expr("shiftleft(1L, key)"))}
    duplicates = aggregate_high_cardinality(
        hashed, ["hash"], df.count() * len(rules.keys), **aggs
    ).filter("rows > 1")
    staged, metrics = stage_and_measure(duplicates, keys=F.bit_or("keys"))
    key_indices = [
        index for index in range(len(rules.keys)) if (metrics["keys"] or 0) >> index & 1
    ]
    return DuplicateKeys(staged.select("hash"), key_indices)


def with_constraint_violation(
    df: DataFrame,
    rules: Constraints,
    parents: Mapping[str, DataFrame],
    existing: DataFrame | None = None,
    order_by: str | None = None,
    repeats: DuplicateKeys | None = None,
) -> DataFrame:
    """Add ``broken_rule``: the first violated constraint type, or null if the row is valid.

    Types are checked in the order 'not_null', 'check', 'foreign_key', 'primary_key', 'unique'. Rows are validated as
    if inserted one at a time into a table containing the ``existing`` rows, so rejected rows never block others.
    Insert order follows the unique column ``order_by`` if given, otherwise the primary key and then a row hash. Only
    rows with duplicate keys (``repeats``) need conflict resolution, and only their key values are joined back.
    """
    repeats = repeats or find_duplicate_keys(df, rules)
    keys = {f"_key{index}": key for index, (_, key) in enumerate(rules.keys)}
    checked = with_row_violation(
        _with_insert_order(df, rules, order_by, repeats), rules, parents
    )
    checked = checked.withColumns({name: key_value(key) for name, key in keys.items()})
    has_conflict = dict.fromkeys(keys, F.lit(False))
    for name, key in keys.items() if existing is not None else ():
        matched = existing.select(*key).join(
            df.select(*key).distinct(), list(key), "left_semi"
        )
        checked = with_parent_flag(
            checked,
            name,
            stage(matched.select(key_value(key).alias(name)).distinct()),
            f"{name}_held",
        )
        has_conflict[name] = F.col(f"{name}_held")
    candidates = checked.filter(
        F.isnull("broken_rule") & ~any_of(has_conflict.values())
    )
    for name, owners in _find_key_owners(candidates, rules, repeats).items():
        checked = checked.join(owners, name, "left")
        has_conflict[name] |= is_true(F.col(f"{name}_owner") < F.col("_turn"))
    key_violations = [
        F.when(has_conflict[name], rule) for name, (rule, _) in zip(keys, rules.keys)
    ]
    return checked.select(
        *df.columns, F.coalesce("broken_rule", *key_violations).alias("broken_rule")
    )


def _key_hash(key_index: int, key: Key) -> Column:
    return F.when(~any_null(*key), F.xxhash64(F.lit(key_index), *key))


def _with_insert_order(
    df: DataFrame, rules: Constraints, order_by: str | None, repeats: DuplicateKeys
) -> DataFrame:
    """Add ``_turn``, an insert-order sort key that is unique even across exact duplicate rows."""
    if order_by or 0 not in repeats.keys:
        return df.withColumn("_turn", F.col(order_by or rules.primary_key))
    hash_match = _key_hash(0, (rules.primary_key,)) == F.col("_hash")
    unique, duplicates = (
        df.join(repeats.hashes.toDF("_hash"), hash_match, how)
        for how in ("left_anti", "left_semi")
    )
    with_tiebreak = stage(
        duplicates.withColumns(
            {"_content": row_hash(df), "_copy": F.monotonically_increasing_id()}
        )
    )
    insert_order = F.struct(rules.primary_key, "_content", "_copy")
    return union_all([unique, with_tiebreak]).select(
        *df.columns, insert_order.alias("_turn")
    )


def _find_key_owners(
    candidates: DataFrame, rules: Constraints, repeats: DuplicateKeys
) -> dict[str, DataFrame]:
    """For each key with duplicates, stage a mapping from conflicting value to the ``_turn`` of its accepted row."""
    names = [f"_key{index}" for index in repeats.keys]
    for name, index in zip(names, repeats.keys):
        hashed = candidates.withColumn("_hash", _key_hash(index, rules.keys[index][1]))
        candidates = with_parent_flag(
            hashed, "_hash", repeats.hashes, f"{name}_repeats"
        )
    conflicts = candidates.filter(
        any_of(F.col(f"{name}_repeats") for name in names)
    ).select(*alias_columns(turn="_turn"), *names)
    # With a single key, the first row per value is always accepted, so the min below is sufficient.
    accepted = resolve_key_conflicts(conflicts) if len(names) > 1 else conflicts
    return {
        name: stage(accepted.groupBy(name).agg(F.min("turn").alias(f"{name}_owner")))
        for name in names
    }


def count_violations(
    df: DataFrame, rules: Constraints, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count all rows and the rows violating each constraint type. A row can count towards several types.

    Duplicates are the rows beyond the first per value of each unique key, or of the primary key if there is no other.
    """
    flagged, violations = _prepare_row_checks(df, rules, parents)
    counts = flagged.agg(
        *alias_columns(
            row_count=F.count("*"),
            null_rows=F.count_if(violations["not_null"]),
            check_rows=F.count_if(violations["check"]),
            orphan_rows=F.count_if(violations["foreign_key"]),
        )
    )
    row_count = df.count()
    duplicate_counts = union_all(
        aggregate_high_cardinality(
            df.filter(~any_null(*key)), key, row_count, _surplus=F.count("*") - 1
        ).select("_surplus")
        for key in rules.unique or [(rules.primary_key,)]
    )
    counts = with_global_aggregates(
        counts, duplicate_counts, duplicate_rows=F.zeroifnull(F.sum("_surplus"))
    )
    return counts.select(
        "row_count", "null_rows", "check_rows", "duplicate_rows", "orphan_rows"
    )


def find_invalid_values(df: DataFrame, rules: Constraints) -> DataFrame:
    """Return ``row_id`` and ``rule`` for every NOT NULL or CHECK constraint violation."""
    conditions = [*(f"{name} IS NOT NULL" for name in rules.required), *rules.checks]
    violations = explode_matches(
        df, {condition: ~F.expr(condition) for condition in conditions}, "rule"
    )
    return violations.select(F.col(rules.primary_key).alias("row_id"), "rule")


def find_duplicates(df: DataFrame, primary_key: str, key: Sequence[str]) -> DataFrame:
    """Return each duplicated value of a unique key with its row count and primary key range."""
    aggs = alias_columns(
        first_id=F.min(primary_key), last_id=F.max(primary_key), row_count=F.count("*")
    )
    return (
        df.filter(~any_null(*key))
        .groupBy(*key)
        .agg(*aggs)
        .filter(F.col("row_count") > 1)
    )


def find_orphans(
    df: DataFrame, primary_key: str, link: ForeignKey, parent: DataFrame
) -> DataFrame:
    """List the rows whose non-null foreign key has no match in ``parent``."""
    references = df.filter(F.isnotnull(link.column)).select(
        *alias_columns(
            row_id=primary_key,
            column_name=F.lit(link.column),
            parent_table=F.lit(link.parent),
            missing_id=link.column,
        )
    )
    parent_keys = parent.select(F.col(link.parent_key).alias("missing_id"))
    return references.join(parent_keys, "missing_id", "left_anti").select(
        references.columns
    )


def raise_if_rejected(df: DataFrame, reason: str) -> None:
    """Raise ``ConstraintError`` if the rejection ``reason`` column is non-null for any row."""
    rejected_row = df.filter(F.isnotnull(reason)).select(reason).first()
    if rejected_row is not None:
        raise ConstraintError(
            f"The batch was not applied because a row was refused: {rejected_row[reason]}"
        )
