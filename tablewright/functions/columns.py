"""Helpers shared by the other column functions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword argument name, for use in ``select`` and ``agg``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(*columns: ColumnOrName) -> Column:
    """Return whether any of the columns is null."""
    return any_of(F.isnull(column) for column in columns)


def first_matching_label(
    conditions: Mapping[object, Column], otherwise: object = None
) -> Column:
    """Return the label of the first true condition. Null conditions are skipped."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def map_column_values(
    value: ColumnOrName, mapping: Mapping, otherwise: object = None
) -> Column:
    """Look up each value in ``mapping``, returning ``otherwise`` for unmapped values and nulls."""
    value = as_column(value)
    (source, target), *rest = mapping.items()
    case_expr = F.when(value == source, target)
    for source, target in rest:
        case_expr = case_expr.when(value == source, target)
    return case_expr.otherwise(otherwise)
