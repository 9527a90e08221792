"""Column defaults and constraints stored in table metadata, and batch loads that enforce them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewright.operators.constraints import (
    Constraints,
    with_row_violation,
    with_constraint_violation,
)
from tablewright.operators.merge import with_defaults
from tablewright.sources.copies import get_declared_copy
from tablewright.sources.deliveries import apply_unseen
from tablewright.sources.history import run_once
from tablewright.sources.layout import replace_keeping_layout
from tablewright.sources.scratch import release_staged, stage
from tablewright.sources.store import Draft, TableStore, Version


class SchemaError(ValueError):
    """Raised when a change references unknown columns, requires undeclared constraints, or targets a copy."""


class NewColumn(NamedTuple):
    """A column to add, with its SQL type and constant default. Existing rows get ``fill`` if set, else the default."""

    name: str
    data_type: str
    default: str = "NULL"
    fill: Column | str | None = None


def as_expression(value: Column | str) -> Column:
    """Convert a SQL string to a Column, or return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def get_column_types(
    version: Version, table: str, columns: Iterable[str]
) -> dict[str, DataType]:
    """Return the data types of the given columns, raising ``SchemaError`` if any is missing from the table."""
    types = {field.name: field.dataType for field in version.read(table).schema}
    if unknown_columns := sorted(set(columns) - set(types)):
        raise SchemaError(f"Table {table} has no column {', '.join(unknown_columns)}")
    return {name: types[name] for name in columns}


def require_not_copy(version: Version, table: str) -> None:
    """Raise ``SchemaError`` if the table is a materialized copy, which can only be modified through its source."""
    if copy := get_declared_copy(version, table):
        raise SchemaError(f"Table {table} is a copy; use its source {copy.source}")


def declare_constraints(draft: Draft, table: str, rules: Constraints) -> None:
    """Replace a table's constraints. They apply to future loads and edits; existing rows are not validated."""
    draft.declare(table, constraints=asdict(rules))


def declared_constraints(version: Version, table: str) -> Constraints | None:
    """Return the constraints stored in the table's properties, if any."""
    serialized = version.properties(table).get("constraints")
    return serialized and Constraints.of_dict(serialized)


def read_parent_tables(version: Version, rules: Constraints) -> dict[str, DataFrame]:
    """Read the tables referenced by the foreign keys."""
    return {fk.parent: version.read(fk.parent) for fk in rules.foreign_keys}


def migrate(
    store: TableStore,
    table: str,
    step: str,
    columns: Sequence[NewColumn] = (),
    rules: Constraints | None = None,
) -> None:
    """Add columns and constraints to a stored table in a single version, once per ``step`` name.

    No files are rewritten unless a column is backfilled with ``fill``. Existing columns keep their type and default.
    Defaults and constraints are validated first, so expressions that Spark cannot evaluate are never published.
    """

    def apply_migration(draft: Draft) -> None:
        for column in columns:
            draft.add_column(
                table, column.name, DataType.fromDDL(column.data_type), column.default
            )
        draft.with_defaults(table, store.spark.range(1).select()).collect()
        if backfills := {
            column.name: as_expression(column.fill)
            for column in columns
            if column.fill is not None
        }:
            types = get_column_types(draft, table, backfills)
            df = draft.read(table).withColumns(
                {name: value.cast(types[name]) for name, value in backfills.items()}
            )
            replace_keeping_layout(draft, table, df)
        if rules:
            get_column_types(
                draft,
                table,
                [*rules.required, *(name for _, key in rules.keys for name in key)],
            )
            empty_parents = {
                name: parent.limit(0)
                for name, parent in read_parent_tables(draft, rules).items()
            }
            with_row_violation(draft.read(table), rules, empty_parents)
            declare_constraints(
                draft,
                table,
                (declared_constraints(draft, table) or rules).together_with(rules),
            )

    require_not_copy(store.version(), table)
    run_once(store, table, step, apply_migration)


def load_batch(
    store: TableStore, table: str, df: DataFrame, feed: str = "load"
) -> Version:
    """Insert rows in ``seq`` order, applying the table's defaults and enforcing its constraints.

    Omitted columns take their defaults, while explicit nulls are preserved. A row is rejected if it violates a
    row-level constraint or duplicates a key of an existing or previously accepted row; rejected rows never cause key
    conflicts. They are written to the table's quarantine with their ``seq`` and ``broken_rule``. No existing files are
    rewritten, and each ``seq`` of a ``feed`` is processed once, even if it arrives in multiple batches.
    """

    def append_batch(draft: Draft, new_df: DataFrame) -> None:
        target_df = draft.read(table)
        incoming_df = draft.with_defaults(table, new_df.dropDuplicates(["seq"]))
        filled_df = with_defaults(
            incoming_df, **dict.fromkeys(target_df.columns, F.lit(None))
        )
        extra_cols = [] if "seq" in target_df.columns else ["seq"]
        batch_df = stage(
            filled_df.select(
                *[F.col(f.name).cast(f.dataType) for f in target_df.schema], *extra_cols
            )
        )
        flagged_df = with_constraint_violation(
            batch_df, rules, read_parent_tables(draft, rules), target_df, order_by="seq"
        )
        draft.route(table, flagged_df, "broken_rule", *extra_cols, append=True)
        release_staged(batch_df)

    current_version = store.version()
    require_not_copy(current_version, table)
    get_column_types(current_version, table, df.drop("seq").columns)
    if not (rules := declared_constraints(current_version, table)):
        raise SchemaError(
            f"Table {table} has no constraints yet; declare at least its primary key"
        )
    seq = F.coalesce(
        F.col("seq").cast("long"), F.raise_error("Every row of a batch needs a seq")
    )
    return apply_unseen(store, table, feed, df.withColumn("seq", seq), append_batch)
