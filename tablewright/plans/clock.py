"""Logical run time for jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jobs take their run time as an argument instead of reading the system clock, so reruns are deterministic.
DEFAULT_RUN_TIME = "2026-01-01 00:00:00"


def moment(timestamp: str) -> Column:
    """Convert an ISO timestamp string to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp).cast("timestamp_ntz")
