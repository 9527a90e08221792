"""Exact arithmetic.

Doubles round values such as 1.005 incorrectly, and their sums depend on partitioning. These functions
use integer arithmetic, round half away from zero, and convert to double only as the last step.
Division by zero returns null. A bigint dividend needs headroom for the requested decimal places plus one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, any_null, as_column

Operand = ColumnOrName | int


def _as_operand(value: Operand) -> Column:
    return F.lit(value) if isinstance(value, int) else as_column(value)


def to_hundredths(value: ColumnOrName) -> Column:
    """Convert a two-decimal value to bigint hundredths, giving sums more headroom than a low-precision decimal."""
    return (as_column(value) * 100).cast("bigint")


def from_hundredths(value: ColumnOrName) -> Column:
    """Convert integer hundredths to an exact decimal, such as ``-0.50``."""
    return as_column(value).cast("decimal(19,0)") * F.lit(Decimal("0.01"))


def truncated_quotient(dividend: Operand, divisor: Operand) -> Column:
    """Divide and truncate toward zero."""
    is_nonzero_literal = isinstance(divisor, int) and divisor != 0
    return F.call_function(
        "div",
        _as_operand(dividend),
        F.lit(divisor) if is_nonzero_literal else F.nullifzero(_as_operand(divisor)),
    )


def _rounded_in_tenths(dividend: Operand, divisor: Operand, scale: int) -> Column:
    # Truncating to one extra digit is sufficient for exact rounding.
    return F.round(
        truncated_quotient(_as_operand(dividend) * (scale * 10), divisor), -1
    )


def rounded_quotient(dividend: Operand, divisor: Operand) -> Column:
    """Divide and round to the nearest integer."""
    return truncated_quotient(_rounded_in_tenths(dividend, divisor, 1), 10)


def rounded_ratio(dividend: Operand, divisor: Operand, digits: int) -> Column:
    """Divide and round to ``digits`` decimal places, returning a double."""
    return _rounded_in_tenths(dividend, divisor, 10**digits) / 10 ** (digits + 1)


def rounded_percent(part: Operand, total: Operand, digits: int) -> Column:
    """Compute ``part`` as a percentage of ``total``, returning a double rounded to ``digits`` decimal places."""
    return _rounded_in_tenths(part, total, 100 * 10**digits) / 10 ** (digits + 1)


def percent_of(amount: ColumnOrName, percent: Operand) -> Column:
    """Compute an integer percentage of an amount, rounded to the nearest integer, without intermediate overflow."""
    amount = as_column(amount)
    percent = _as_operand(percent)
    return truncated_quotient(amount, 100) * percent + truncated_quotient(
        F.round(amount % 100 * percent, -2), 100
    )


def rounded_mean(value: ColumnOrName, digits: int, unit: int = 1) -> Column:
    """Aggregate non-null integers to their mean, divided by ``unit`` and rounded to ``digits`` decimal places."""
    # Cast to decimal so that even the largest sum cannot overflow when scaled for rounding.
    return rounded_ratio(
        F.sum(value).cast("decimal(19,0)"), F.count(value) * unit, digits
    )


def strict_greatest(*columns: ColumnOrName) -> Column:
    """Return the greatest value across the columns, or null if any is null."""
    return F.when(~any_null(*columns), F.greatest(*columns))


def strict_least(*columns: ColumnOrName) -> Column:
    """Return the least value across the columns, or null if any is null."""
    return F.when(~any_null(*columns), F.least(*columns))


def seeded_randint(bound: int, key: ColumnOrName, seed: int, stream: str) -> Column:
    """Generate a uniform integer from 0 to ``bound - 1`` that depends only on the key, seed and stream name.

    Unlike ``rand``, the result is deterministic regardless of partitioning and task retries.
    """
    return F.pmod(F.xxhash64(F.lit(f"{seed}/{stream}"), key), F.lit(bound))
