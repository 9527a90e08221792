"""Copy-on-write UPDATE and DELETE on a stored table, rewriting only the files that contain matching rows.

Each statement commits atomically as one version. Its ``step`` name is an idempotency key: a rerun changes nothing and
returns the original statistics. Conditions and values are column expressions or SQL strings.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.database.schema import (
    as_expression,
    get_column_types,
    declared_constraints,
    require_not_copy,
    read_parent_tables,
)
from tablewright.operators.constraints import (
    ConstraintError,
    raise_if_rejected,
    with_row_violation,
)
from tablewright.operators.merge import delete_where, update_where
from tablewright.sources.history import update_key_high_water_mark, run_once
from tablewright.sources.rewrites import RewriteStats, rewrite_files
from tablewright.sources.store import Draft, TableStore
from tablewright.sources.tables import SCHEMAS

# A callable receives the full table as it was before the statement, for conditions that depend on other rows.
Condition = Column | str | Callable[[DataFrame], Column]


def update_rows(
    store: TableStore,
    table: str,
    step: str,
    where: Condition,
    assignments: Mapping[str, Column | str],
) -> RewriteStats:
    """Update the rows that match the condition. All expressions are evaluated against the pre-update row.

    Raises ``ConstraintError`` and commits nothing if an updated row would violate the table's declared constraints.
    """

    def apply_update(draft: Draft) -> RewriteStats:
        require_not_copy(draft, table)
        original_df = draft.read(table)
        types = get_column_types(draft, table, assignments)
        values = {
            name: as_expression(value).cast(types[name])
            for name, value in assignments.items()
        }
        condition = _resolve_condition(where, original_df)
        stats = rewrite_files(
            draft,
            table,
            lambda df: df.filter(condition),
            lambda df: update_where(df, condition, **values),
        )
        if stats.rows_matched:
            _validate_changed_rows(
                draft, table, original_df.filter(condition).withColumns(values), values
            )
            _retire_keys(draft, table, original_df.filter(condition), values)
        return stats

    return RewriteStats(*run_once(store, table, step, apply_update))


def delete_rows(
    store: TableStore, table: str, step: str, where: Condition
) -> RewriteStats:
    """Delete the rows that match the condition. Rows where it evaluates to null are kept.

    Raises ``ConstraintError`` and commits nothing if a declared foreign key references a deleted row.
    """

    def apply_delete(draft: Draft) -> RewriteStats:
        require_not_copy(draft, table)
        original_df = draft.read(table)
        condition = _resolve_condition(where, original_df)
        stats = rewrite_files(
            draft,
            table,
            lambda df: df.filter(condition),
            lambda df: delete_where(df, condition),
        )
        if stats.rows_matched:
            _retire_keys(
                draft, table, original_df.filter(condition), original_df.columns
            )
        return stats

    return RewriteStats(*run_once(store, table, step, apply_delete))


def _resolve_condition(where: Condition, df: DataFrame) -> Column:
    return as_expression(where) if isinstance(where, Column | str) else where(df)


def _validate_changed_rows(
    draft: Draft, table: str, updated_df: DataFrame, updated_columns: Collection[str]
) -> None:
    """Validate updated rows against the table's constraints, and check updated keys for table-wide uniqueness."""
    if rules := declared_constraints(draft, table):
        raise_if_rejected(
            with_row_violation(updated_df, rules, read_parent_tables(draft, rules)),
            "broken_rule",
        )
        for rule, key in rules.keys:
            if not set(key).isdisjoint(updated_columns):
                matched_df = draft.read(table).join(
                    updated_df.select(*key).distinct(), list(key), "left_semi"
                )
                raise_if_rejected(
                    matched_df.groupBy(*key).agg(
                        F.when(F.count("*") > 1, rule).alias("_rule")
                    ),
                    "_rule",
                )


def _retire_keys(
    draft: Draft, table: str, old_df: DataFrame, columns: Collection[str]
) -> None:
    """Check that key values removed from ``columns`` are unreferenced, and prevent reuse via the high-water mark."""
    for child_table in draft.table_names:
        rules = declared_constraints(draft, child_table)
        for fk in rules.foreign_keys if rules else ():
            if fk.parent == table and fk.parent_key in columns:
                removed_keys = old_df.select(fk.parent_key).join(
                    draft.read(table), fk.parent_key, "left_anti"
                )
                if (
                    not draft.read(child_table)
                    .join(removed_keys.toDF(fk.column), fk.column, "left_semi")
                    .isEmpty()
                ):
                    raise ConstraintError(
                        f"The statement was not applied because {child_table} refers to one of its rows"
                    )
    rules = declared_constraints(draft, table)
    key = rules.primary_key if rules else old_df.columns[0]
    if (
        (rules or table in SCHEMAS)
        and key in columns
        and dict(old_df.dtypes)[key] == "bigint"
    ):
        update_key_high_water_mark(draft, table, old_df, key)
