"""Declarative threshold binning for rules such as letter grades and discount tiers."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column

Label = str | int | None


def _sql_literal(label: Label) -> str:
    if isinstance(label, str):
        return "'" + label.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if label is None else str(label)


class ThresholdBinner:
    """Maps a number to the label of the highest threshold it meets or exceeds.

    Thresholds are inclusive and compared exactly. Nulls and values below the lowest threshold map to ``otherwise``.
    """

    def __init__(self, steps: Mapping[float, Label], otherwise: Label = None):
        self._steps = [
            (
                threshold if isinstance(threshold, int) else Decimal(str(threshold)),
                steps[threshold],
            )
            for threshold in sorted(steps, reverse=True)
        ]
        self._otherwise = otherwise
        self._label_type = "string" if isinstance(self._steps[0][1], str) else "bigint"

    @property
    def labels(self) -> list[Label]:
        """Return the labels in descending threshold order, followed by the default label."""
        return [*(label for _, label in self._steps), self._otherwise]

    def __call__(self, value: ColumnOrName) -> Column:
        """Map each value in a column to its bin label."""
        value = as_column(value)
        (threshold, label), *remaining_steps = self._steps
        case_expr = F.when(value >= threshold, label)
        for threshold, label in remaining_steps:
            case_expr = case_expr.when(value >= threshold, label)
        return case_expr.otherwise(self._otherwise).cast(self._label_type)

    def register(self, spark: SparkSession, name: str, argument_type: str) -> None:
        """Register the binner as a temporary SQL function. Spark inlines it, so it costs no more than a CASE."""
        branches = " ".join(
            f"WHEN amount >= {threshold} THEN {_sql_literal(label)}"
            for threshold, label in self._steps
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(amount {argument_type}) RETURNS {self._label_type} "
            f"RETURN CASE {branches} ELSE {_sql_literal(self._otherwise)} END"
        )
