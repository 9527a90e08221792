"""Hash bucketing: write a table so that joins and lookups on the bucket key avoid shuffling it."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.sources import files
from tablewright.sources.names import ensure_database, drop_external_table

SAMPLED_ROWS_PER_BUCKET = 100
# Spark supports bucketed writes only for catalog tables, so each write temporarily registers one in this database.
_WRITING = "tablewright_writing"


@dataclass(frozen=True)
class BucketLayout:
    """Hash bucketing on a join key, so that tables written with the same layout join without a shuffle.

    Each bucket is read by a single task, and Spark cannot split a skewed bucket. Rows with hot keys therefore
    go into their own partition, which is joined separately. ``hot_keys`` maps each hot key to
    its number of write tasks.
    """

    key: str
    buckets: int
    hot_keys: Mapping[object, int] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, key: str, num_buckets: int) -> BucketLayout:
        """Build a layout by sampling for hot keys, which fill over half a bucket. There are at most two per bucket."""
        fraction = min(1.0, num_buckets * SAMPLED_ROWS_PER_BUCKET / max(df.count(), 1))
        key_counts = (
            df.select(key)
            .sample(fraction=fraction, seed=0)
            .dropna()
            .groupBy(key)
            .count()
        )
        hot_threshold = SAMPLED_ROWS_PER_BUCKET / 2
        hot_key_counts = key_counts.filter(F.col("count") > hot_threshold).collect()
        return cls(
            key,
            num_buckets,
            {
                value: math.ceil(count / hot_threshold)
                for value, count in hot_key_counts
            },
        )

    @classmethod
    def of_dict(cls, data: dict) -> BucketLayout:
        """Deserialize a layout from the output of ``as_dict``."""
        return cls(data["key"], data["count"], dict(data["hot_keys"]))

    def as_dict(self) -> dict:
        """Serialize the layout to a JSON-compatible dict. Hot keys must be strings or numbers."""
        return {
            "key": self.key,
            "count": self.buckets,
            "hot_keys": list(self.hot_keys.items()),
        }

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed files to an unused ``path``, recomputing the ``is_hot`` column."""
        spark = df.sparkSession
        ensure_database(spark, _WRITING)
        self.save(
            df.drop("is_hot"),
            temp_table := f"{_WRITING}.t{uuid4().hex}",
            files.qualify_path(spark, path),
        )
        drop_external_table(spark, temp_table)

    def tasks(self, df: DataFrame) -> Column:
        """Return the number of tasks allocated to a row's key, or null if the key is not hot."""
        if not self.hot_keys:
            return F.lit(None).cast("int")
        hot_keys = F.lit([*self.hot_keys]).cast(ArrayType(df.schema[self.key].dataType))
        return F.map_from_arrays(hot_keys, F.lit([*self.hot_keys.values()]))[
            F.col(self.key)
        ]

    def save(self, df: DataFrame, table: str, path: str) -> None:
        """Write an external catalog table to an unused ``path``, with one sorted file per bucket."""
        key = F.col(self.key)
        num_tasks = F.when(key.isNull(), self.buckets).otherwise(self.tasks(df))
        # Regular rows go to their bucket's task. Hot rows are salted across consecutive tasks starting at that one.
        task_id = F.pmod(F.hash(key), self.buckets) + F.zeroifnull(
            F.pmod(F.hash(*df.columns), num_tasks)
        )
        output_df = df.withColumn("is_hot", num_tasks.isNotNull()).repartitionById(
            self.buckets, task_id % self.buckets
        )
        drop_external_table(df.sparkSession, table)
        writer = (
            output_df.write.partitionBy("is_hot")
            .bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        writer.option("path", path).saveAsTable(table, format="parquet")


def join_bucketed(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Inner-join two tables saved with the same ``BucketLayout``, without shuffling either.

    ``key`` is unique in ``parent_df``, so the broadcast partition has at most two rows per bucket.
    """

    def get_partition(df: DataFrame, is_hot: bool) -> DataFrame:
        return df.filter(F.col("is_hot") == is_hot).drop("is_hot")

    regular_df = get_partition(child_df, False).join(
        get_partition(parent_df, False), key
    )
    return regular_df.unionByName(
        get_partition(child_df, True).join(
            F.broadcast(get_partition(parent_df, True)), key
        )
    )


def look_up_bucketed(
    table_df: DataFrame, layout: BucketLayout, probe_df: DataFrame
) -> DataFrame:
    """Inner-join an arbitrary ``probe_df`` to a table saved with ``layout``. Both sides may have duplicate keys.

    Table rows with regular keys are not shuffled. Keys that are hot on either side use two-dimensional salting: each
    side is hashed on one salt column and replicated across the other, so each matching pair joins exactly once.
    """
    probe_layout = BucketLayout.fit(probe_df, layout.key, layout.buckets)
    is_hot = F.col(layout.key).isin([*layout.hot_keys, *probe_layout.hot_keys])
    regular_df = (
        table_df.filter(~F.col("is_hot") & ~is_hot)
        .drop("is_hot")
        .join(probe_df.filter(~is_hot), layout.key)
    )
    join_keys = [layout.key, "_row", "_column"]

    def add_salt(
        df: DataFrame,
        salt_col: str,
        own: BucketLayout,
        replica_col: str,
        other: BucketLayout,
    ) -> DataFrame:
        salts, replicas = (
            F.coalesce(side.tasks(df), F.lit(1)) for side in (own, other)
        )
        cols = {
            salt_col: F.pmod(F.hash(*df.columns), salts),
            replica_col: F.explode(F.sequence(F.lit(0), replicas - 1)),
        }
        return (
            df.filter(is_hot).withColumns(cols).repartition(layout.buckets, *join_keys)
        )

    salted_table_df = add_salt(
        table_df.drop("is_hot"), "_row", layout, "_column", probe_layout
    )
    hot_df = salted_table_df.join(
        add_salt(probe_df, "_column", probe_layout, "_row", layout), join_keys
    )
    return regular_df.unionByName(hot_df.drop("_row", "_column"))
