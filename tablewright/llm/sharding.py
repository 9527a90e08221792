"""Sharding by jump consistent hashing (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm")."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.core.workers import ship_package
from tablewright.operators.windows import with_row_number
from tablewright.sources.scratch import stage

# The multiplier of the algorithm's 64-bit linear congruential generator.
JUMP_HASH_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map unsigned 64-bit keys to shard ids. Each key jumps forward from shard 0 until the next jump is out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * JUMP_HASH_MULTIPLIER + 1
        next_shard = (
            (shard_ids[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def compute_shard_id(spark: SparkSession, key: str, num_shards: int) -> Column:
    """Return the zero-based shard id for each value of the ``key`` column.

    The id depends only on the key's string form and ``num_shards``, so widening the key's type moves no rows. Growing
    from n to m shards moves a fraction 1 - n/m of the keys, all to the new shards. Null is hashed like any other key.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    ship_package(spark)

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(_key_hash(key))


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a consecutive zero-based position within the shard.

    Slots are ordered by key hash, giving a deterministic pseudorandom order. Rows with equal keys, including null,
    share a shard and get adjacent slots in input order. Each shard is numbered in slices, so neither a shard nor a
    hot key has to fit in one task. Existing ``shard`` and ``slot`` columns are replaced, and all other columns pass
    through regardless of type. Empty input produces empty output.
    """
    shard = compute_shard_id(df.sparkSession, key, num_shards).alias("shard")
    sort_cols = [
        _key_hash(key).alias("hash"),
        F.monotonically_increasing_id().alias("arrival"),
    ]
    sharded_df = stage(df.select(F.struct("*").alias("row"), shard, *sort_cols))
    numbered_df = with_row_number(sharded_df, "number", ["hash", "arrival"], ["shard"])
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(
        *passthrough_cols, "shard", (F.col("number") - 1).alias("slot")
    )


def get_rows_to_move(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when shards are added, with their current ``shard`` and new ``grown_shard``."""
    spark = df.sparkSession
    shard_cols = {
        "shard": compute_shard_id(spark, key, num_shards),
        "grown_shard": compute_shard_id(spark, key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter(F.col("shard") != F.col("grown_shard"))


def write_shards(df: DataFrame, key: str, num_shards: int, path: str) -> None:
    """Write Parquet files to a new directory, partitioned as ``shard=N``. Large shards are split across tasks."""
    sharded_df = df.withColumn(
        "shard", compute_shard_id(df.sparkSession, key, num_shards)
    )
    sharded_df.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")


def _key_hash(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))
