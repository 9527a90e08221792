"""Series generation: calendar gap filling and recurrence schedules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources.scratch import checkpoint


def fill_calendar(periods: DataFrame, start_column: str, interval: str) -> DataFrame:
    """Zero-fill missing periods between the first and last date, at an ``interval`` such as '7 days'.

    ``periods`` has one row per date in ``start_column``, so its size is bounded by the date range. The
    result includes a 1-based ``period`` index.
    """
    periods = checkpoint(periods)
    start_dates = F.sequence(
        F.min(start_column), F.max(start_column), F.expr(f"INTERVAL {interval}")
    )
    calendar = periods.agg(start_dates.alias(start_column)).select(
        F.posexplode(start_column).alias("period", start_column)
    )
    zero_filled = {
        name: F.coalesce(name, F.lit(0))
        for name in periods.columns
        if name != start_column
    }
    return calendar.join(periods, start_column, "left").withColumns(
        {**zero_filled, "period": F.col("period") + 1}
    )


def expand_recurrence(
    df: DataFrame,
    seed: str,
    step_fn: Callable[[Column], Column],
    num_steps: int,
    index: str,
    value: str,
) -> DataFrame:
    """Expand each row into ``num_steps + 1`` rows: ``seed`` at index 0, then ``step_fn`` of the previous value.

    Each step is a separate projection, and Spark fuses them into one loop without a shuffle.
    """
    state_columns = [seed, *(f"_step_{step}" for step in range(1, num_steps + 1))]
    next_value = step_fn(F.col("_previous"))
    expanded = df
    for previous, current in zip(state_columns, state_columns[1:]):
        expanded = expanded.withColumn("_previous", F.col(previous)).withColumn(
            current, next_value
        )
    return expanded.select(
        *df.columns, F.posexplode(F.array(*state_columns)).alias(index, value)
    )
