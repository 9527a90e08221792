"""Deterministic sampling: pseudorandom values derived from row keys, and bounded samples for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hash of ``keys``, regardless of partitioning.

    The table is counted first so that a map-side filter can reduce it to about twice that many rows before sorting.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(*keys), 1)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash <= fraction * 2.0**63)
        .orderBy(key_hash, *keys)
        .limit(max_rows)
    )


def seeded_digest(seed: int, *keys: str) -> Column:
    """Return the hex SHA-256 digest of the colon-separated seed and keys. Nulls are treated as empty strings."""
    parts = [F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys]
    return F.sha2(F.concat_ws(":", F.lit(str(seed)), *parts), 256)


def seeded_uniform(seed: int, *keys: str) -> Column:
    """Map the first 32 bits of ``seeded_digest`` to a uniform value in the open interval (0, 1)."""
    return (
        F.conv(F.substring(seeded_digest(seed, *keys), 1, 8), 16, 10).cast("long") + 0.5
    ) / 2.0**32
