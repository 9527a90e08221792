"""File clustering and compaction, the columnar equivalents of a row store's indexes and vacuuming."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import shuffle_partitions
from tablewright.sources import files
from tablewright.sources.store import Draft, Layout

TARGET_FILE_BYTES = 128 * 2**20


def replace_ordered(
    draft: Draft, name: str, df: DataFrame, layout: Layout
) -> DataFrame:
    """Overwrite a table sorted within and across files, so that Parquet min/max statistics enable data skipping.

    Ending the sort order with a unique key lets a skewed value span several files.
    """
    return draft.replace(name, layout.ordered(df), layout)


def replace_in_ranges(
    draft: Draft, name: str, df: DataFrame, layout: Layout, source_paths: Sequence[str]
) -> DataFrame:
    """Overwrite a table as sorted, range-partitioned files, so that updating adjacent rows rewrites little data.

    Writes one file per shuffle partition, or more if the size of ``source_paths`` suggests they would be too large.
    """
    total_bytes = sum(files.size_in_bytes(draft.spark, path) for path in source_paths)
    file_count = max(
        shuffle_partitions(draft.spark), math.ceil(total_bytes / TARGET_FILE_BYTES)
    )
    partitioned_df = df.repartitionByRange(
        file_count, *layout.partition_by, *layout.order_by
    )
    return draft.replace(name, layout.sorted_within_files(partitioned_df), layout)


def replace_keeping_layout(draft: Draft, name: str, df: DataFrame) -> None:
    """Overwrite a table with ``df``, a row-wise transform of it, preserving bucketing, partitioning and sort order."""
    if buckets := draft.buckets(name):
        draft.replace_bucketed(name, df, buckets)
    else:
        draft.replace(
            name, draft.layout(name).sorted_within_files(df), draft.layout(name)
        )


def compact(
    draft: Draft,
    name: str,
    df: DataFrame,
    old_paths: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, int]:
    """Rewrite ``df``, read from ``old_paths``, as a table of evenly sized files of about ``target_bytes``.

    Preserves partitioning, sort order and bucketing. Returns the file and byte counts before and after.
    """
    spark = df.sparkSession
    layout = draft.layout(name)

    def get_file_stats(paths: Sequence[str], suffix: str) -> dict[str, int]:
        count = len(
            spark.read.schema(df.schema)
            .parquet(*paths, recursiveFileLookup=True)
            .inputFiles()
        )
        return {
            f"files_{suffix}": count,
            f"bytes_{suffix}": sum(files.size_in_bytes(spark, path) for path in paths),
        }

    stats_before = get_file_stats(old_paths, "before")
    if draft.buckets(name):
        replace_keeping_layout(draft, name, df)
        return stats_before | get_file_stats(draft.folders(name), "after")
    file_count = max(1, math.ceil(stats_before["bytes_before"] / target_bytes))
    if any(layout):
        # Without a sort order, use a row hash so that a large partition can be split into several files.
        keys = [*layout.partition_by, *(layout.order_by or [F.xxhash64(*df.columns)])]
        output_df = df.repartitionByRange(file_count, *keys).sortWithinPartitions(
            *layout.partition_by, *layout.order_by
        )
    else:
        output_df = df.repartition(file_count)
    draft.replace(name, output_df, layout)
    return stats_before | get_file_stats(draft.folders(name), "after")


def compact_small_writes(draft: Draft, name: str, max_folders: int) -> None:
    """Compact a frequently appended table to keep it within ``max_folders`` folders.

    Merges the latest folders, including older ones only if they are of similar size, to limit write amplification.
    """
    folders = draft.folders(name)
    if len(folders) > max_folders:
        sizes = [files.size_in_bytes(draft.spark, folder) for folder in folders]
        merge_count = 2
        while merge_count < len(sizes) and sizes[-merge_count - 1] <= sum(
            sizes[-merge_count:]
        ):
            merge_count += 1
        draft.merge_latest(
            name, merge_count, sum(sizes[-merge_count:]) // TARGET_FILE_BYTES + 1
        )
