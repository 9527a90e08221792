"""Pivot, unpivot and report formatting helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from tablewright.functions.columns import ColumnOrName, as_column, alias_columns


def build_pivot_aggregates(
    conditions: Mapping[str, Column],
    value: ColumnOrName,
    aggregate: Callable[[Column], Column],
) -> dict[str, Column]:
    """Build one conditional aggregate of ``value`` per named condition.

    Unlike ``pivot``, conditions may overlap, and row totals can be computed in the same pass.
    """
    return {
        name: aggregate(F.when(condition, as_column(value)))
        for name, condition in conditions.items()
    }


def build_conditional_counts(conditions: Mapping[str, Column]) -> dict[str, Column]:
    """Build one row count per named condition, for use in a crosstab."""
    return {name: F.count_if(condition) for name, condition in conditions.items()}


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Mapping[str, ColumnOrName],
    label: str,
    value: str,
) -> DataFrame:
    """Unpivot ``value_columns`` into one row each, with the mapping key in column ``label``. Nulls are retained."""
    return df.unpivot(list(id_columns), alias_columns(**value_columns), label, value)


def explode_matches(
    df: DataFrame, conditions: Mapping[str, Column], label: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition name in ``label``, in a single scan."""
    matches = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return df.withColumn(label, F.explode(matches)).filter(F.isnotnull(label))


def select_report_columns(
    df: DataFrame, *columns: ColumnOrName, **derived: ColumnOrName
) -> DataFrame:
    """Select report columns, casting integers to bigint and decimals to double."""
    result = (
        df.select(*columns, *alias_columns(**derived)) if columns or derived else df
    )
    output_types = {IntegerType: "bigint", DecimalType: "double"}
    return result.withColumns(
        {
            field.name: F.col(field.name).cast(output_types[type(field.dataType)])
            for field in result.schema
            if type(field.dataType) in output_types
        }
    )
