"""Sort specifications and composite sort keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, types
from pyspark.sql import functions as F

# SQL expression templates that reverse a value's sort order, keyed by data type.
_DESCENDING_TEMPLATES = {
    types.IntegralType: ["~{value}"],
    types.DecimalType: ["-{value}"],
    types.FractionalType: ["NOT isnan({value})", "-{value}"],
    types.BooleanType: ["NOT {value}"],
    (types.DateType, types.TimestampNTZType): [
        "TIMESTAMP_NTZ '1970-01-01' - cast({value} AS timestamp_ntz)"
    ],
    types.TimestampType: ["~unix_micros({value})"],
    (types.StringType, types.BinaryType): [
        "translate(hex({value}), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
    ],
}


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort first when ascending and last when descending."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        """Return the key as a sort expression."""
        return F.desc(self.name) if self.descending else F.asc(self.name)


Order = Sequence[SortKey | str]


def desc(name: str) -> SortKey:
    """Return a descending sort key. Plain column names sort ascending."""
    return SortKey(name, descending=True)


def as_sort_keys(order_by: Order) -> list[SortKey]:
    """Convert plain column names to ascending sort keys."""
    return [key if isinstance(key, SortKey) else SortKey(key) for key in order_by]


def _to_ascending_exprs(key: SortKey, data_type: types.DataType) -> list[str]:
    if not key.descending:
        return ["{value}"]
    for supported_types, templates in _DESCENDING_TEMPLATES.items():
        if isinstance(data_type, supported_types):
            return ["isnull({value})", *templates]
    raise TypeError(
        f"Column {key.name} of type {data_type.simpleString()} can only be sorted ascending"
    )


def composite_sort_key(df: DataFrame, order_by: Order) -> Column:
    """Return a struct whose ascending order matches ``order_by``, even with mixed sort directions."""
    exprs = [
        template.format(value=f"`{key.name}`")
        for key in as_sort_keys(order_by)
        for template in _to_ascending_exprs(key, df.schema[key.name].dataType)
    ]
    return F.expr(
        f"struct({', '.join(f'{expr} AS k{index}' for index, expr in enumerate(exprs))})"
    )
