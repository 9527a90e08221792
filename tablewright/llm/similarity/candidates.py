"""Build candidate groups from signatures, such that every pair of similar texts shares at least one group.

Texts are identified by a 64-bit ``key``. A hash collision makes both texts candidates, so no matches are lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.core.words import (
    to_binary_array,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    positions_within_runs,
)
from tablewright.llm.core.workers import iter_text_slices, text_udf
from tablewright.llm.similarity.partenum import PartEnum
from tablewright.llm.similarity.shingles import ShingleSets, Similarity
from tablewright.operators.aggregates import aggregate_by_key
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import release_staged, stage, stage_and_measure

# Signatures are packed into 12 bytes each for the shuffle. A task packs, and later sorts, about this many at a time.
SIGNATURE_BATCH_SIZE = 2**20
# A signature with fewer entries than this is rare, and all its entries are guaranteed to reach the same task.
RARE_SIGNATURE_THRESHOLD = 8
# Copying a shingle set to a candidate group costs about as much as this many comparisons within the group.
COMPARISONS_PER_COPY = 256
# A set's two bands are adjacent, so they can be distinguished by parity.
PROFILE_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("spare_in_even_band", pa.int64()),
        ("spare_in_odd_band", pa.int64()),
    ]
)


def text_key(text: str) -> Column:
    """Hash a text to an even key. Adding a band's lowest bit gives the id of the text's *entry* in that band."""
    return F.xxhash64(text).bitwiseAND(-2)


def profile_text(spark: SparkSession, text: str, similarity: Similarity) -> Column:
    """Return a ``PROFILE_TYPE`` struct with a text's shingle count and the number of prunable signatures per band."""
    scheme = PartEnum(similarity)

    def compute_profiles(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, similarity.words)
        spare_counts = np.zeros((2, len(texts)), np.int64)
        for cells in scheme.partition(shingle_sets):
            spare_counts[cells.band % 2, cells.rows] = cells.spare
        return pa.StructArray.from_arrays(
            [shingle_sets.sizes, *spare_counts], fields=list(PROFILE_TYPE)
        )

    return text_udf(spark, compute_profiles, PROFILE_TYPE)(text)


def build_candidate_groups(
    texts: DataFrame, profiles: DataFrame, total_shingles: int, similarity: Similarity
) -> DataFrame:
    """Return a staged DataFrame of candidate group memberships (``key``, ``leader``).

    Among the texts that retain a signature, the one with the most shared signatures becomes the leader. Texts with
    the same leader form a group, so the row count scales with the number of texts rather than pairs. Overlapping
    groups that would repeatedly compare the same pairs are merged.
    """
    num_buckets = max(
        4 * shuffle_partitions(texts.sparkSession),
        total_shingles // SIGNATURE_BATCH_SIZE,
    )
    shared_df = stage(_find_shared_signatures(texts, similarity, num_buckets))
    retained_df = stage(_prune_frequent_signatures(shared_df, profiles))
    centrality = F.shiftleft("shared", 32) + F.shiftrightunsigned("key", 32)
    leaders = aggregate_by_key(
        retained_df, "signature", leader=F.max_by("key", centrality), texts=F.count("*")
    )
    members = stage(
        retained_df.join(leaders.filter("texts > 1"), "signature")
        .select("key", "leader")
        .distinct()
    )
    release_staged(shared_df, retained_df)
    return _merge_overlapping_groups(members)


def _verification_cost(size: Column) -> Column:
    return size.cast("double") * (size + COMPARISONS_PER_COPY)


def _assign_merge_targets(members: DataFrame) -> DataFrame:
    """Return each group's ``size`` and merge target (``family``).

    Each member votes for the largest group it belongs to, and the group with the most votes becomes the target.
    """
    sized_df = members.join(
        aggregate_by_key(members, "leader", size=F.count("*")), "leader"
    )
    largest_group = F.max(F.struct("size", "leader")).over(Window.partitionBy("key"))
    votes = sized_df.withColumn("home", largest_group).groupBy("leader", "home").count()
    return aggregate_by_key(
        votes,
        "leader",
        size=F.sum("count"),
        family=F.max(F.struct("count", "home"))["home"]["leader"],
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge groups with the same merge target when doing so lowers the verification cost.

    Variants of one text share many signatures, each with a different subset of the others. After merging, each pair
    is compared in a single group. Groups with little overlap stay separate, so the cost never increases. Merging
    repeats as long as each iteration at least halves the cost.
    """
    cost_halved = True
    while cost_halved:
        merge_targets, baseline = stage_and_measure(
            _assign_merge_targets(members),
            cost=F.sum(_verification_cost(F.col("size"))),
        )
        assigned_df = members.join(merge_targets, "leader")
        costs = alias_columns(
            apart=F.sum(F.col("size") + COMPARISONS_PER_COPY),
            merged=_verification_cost(F.count_distinct("key")),
        )
        beneficial_merges = (
            assigned_df.groupBy("family").agg(*costs).filter("merged < apart")
        )
        staged_merges, savings = stage_and_measure(
            beneficial_merges, cost=F.sum(F.col("apart") - F.col("merged"))
        )
        to_release = [merge_targets, staged_merges]
        if savings["cost"]:
            to_release.append(members)
            leader = F.expr("if(merged IS NULL, leader, family) AS leader")
            members = stage(
                assigned_df.join(staged_merges, "family", "left")
                .select("key", leader)
                .distinct()
            )
        release_staged(*to_release)
        cost_halved = bool(savings["cost"]) and savings["cost"] >= baseline["cost"] / 2
    return members


def _find_shared_signatures(
    texts: DataFrame, similarity: Similarity, num_buckets: int
) -> DataFrame:
    """Return the entries of each signature that has more than one. Only these few are expanded into rows.

    Rare signatures with identical entries are collapsed into one, with their count as its ``weight``.
    """
    scheme = PartEnum(similarity)

    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for signatures, entries in _iter_signature_batches(
            batches, scheme, similarity.words
        ):
            yield from _partition_signatures(signatures, entries, num_buckets)

    keyed_df = texts.select("text", text_key("text").alias("key"))
    packets = keyed_df.mapInArrow(
        pack_signatures, "bucket long, salt long, fingerprints binary, entries binary"
    )
    shared_df = packets.groupBy("bucket", "salt").applyInArrow(
        _filter_shared_signatures, "signature long, entry long, is_rare boolean"
    )
    return shared_df.groupBy("signature", "entry").agg(
        F.greatest(F.count_if("is_rare"), F.lit(1)).alias("weight")
    )


def _iter_signature_batches(
    batches: Iterator[pa.RecordBatch], scheme: PartEnum, shingle_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield signatures and their entries in bounded batches. Texts are deduplicated within each output batch."""
    signatures, entries, seen = [], [], set()
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            unseen_rows = {
                key: row
                for row, key in enumerate(batch["key"][text_slice].tolist())
                if key not in seen
            }
            seen.update(unseen_rows)
            keys, row_indices = (
                np.fromiter(values, np.int64)
                for values in (unseen_rows, unseen_rows.values())
            )
            for band_signatures in scheme.sign(
                ShingleSets.of(
                    batch["text"][text_slice].take(row_indices), shingle_size
                )
            ):
                signatures.append(band_signatures.values)
                entries.append(
                    np.repeat(
                        keys[band_signatures.rows] + band_signatures.band % 2,
                        band_signatures.counts,
                    )
                )
            if sum(map(len, signatures)) + len(seen) >= SIGNATURE_BATCH_SIZE:
                yield np.concatenate(signatures), np.concatenate(entries)
                signatures, entries, seen = [], [], set()
    if signatures:
        yield np.concatenate(signatures), np.concatenate(entries)


def _run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values) + 1, bool)
    is_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.diff(np.flatnonzero(is_start))


def _partition_signatures(
    signatures: np.ndarray, entries: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Range-partition a batch of signatures into buckets, salting frequent signatures.

    A bucket needs only a few entries to detect that a signature is not rare. If the batch has at least two more,
    they go to a separate salted group, where they are enough to detect that the signature is shared.
    """
    order = np.argsort(signatures)
    run_lengths = _run_lengths(signatures[order])
    is_overflow = (
        np.repeat(run_lengths, run_lengths) >= RARE_SIGNATURE_THRESHOLD + 2
    ) & (positions_within_runs(run_lengths) >= RARE_SIGNATURE_THRESHOLD)
    for indices, salt in (order[~is_overflow], 0), (
        order[is_overflow],
        entries.sum() | 1,
    ):
        sorted_signatures = signatures[indices]
        bucket = (sorted_signatures >> 32) * num_buckets >> 32
        offsets = counts_to_offsets(_run_lengths(bucket))
        yield pa.record_batch(
            {
                "bucket": bucket[offsets[:-1]].astype(np.int64),
                "salt": np.full(len(offsets) - 1, salt, np.int64),
                "fingerprints": to_binary_array(
                    sorted_signatures.astype(np.uint32), offsets
                ),
                "entries": to_binary_array(entries[indices], offsets),
            }
        )


def _filter_shared_signatures(
    group: tuple[pa.Scalar, pa.Scalar], packets: pa.Table
) -> pa.Table:
    """Drop signatures with only one distinct entry, and identify each rare signature by a hash of its entries."""
    bucket, salt = (value.as_py() for value in group)
    fingerprints = flatten_bytes(packets["fingerprints"].combine_chunks())[0].view(
        np.uint32
    )
    entries = flatten_bytes(packets["entries"].combine_chunks())[0].view(np.int64)
    sort_keys = np.sort(
        fingerprints.astype(np.uint64) << 32 | np.arange(len(entries), dtype=np.uint64)
    )
    run_lengths = _run_lengths(sort_keys >> 32)
    sort_keys = sort_keys[np.repeat(run_lengths > 1, run_lengths)]
    duplicates = pa.table(
        {
            "fingerprint": (sort_keys >> 32).astype(np.int64),
            "entry": entries[sort_keys.astype(np.uint32)],
        }
    )
    grouped = duplicates.group_by("fingerprint", use_threads=False).aggregate(
        [("entry", "distinct"), ("entry", "count")]
    )
    shared = grouped.filter(
        pc.greater(pc.list_value_length(grouped["entry_distinct"]), 1)
    )
    sizes = pc.list_value_length(shared["entry_distinct"]).to_numpy()
    shared_entries = pc.list_flatten(shared["entry_distinct"]).to_numpy()
    entry_set_hash = np.add.reduceat(
        mix64(shared_entries.view(np.uint64)), counts_to_offsets(sizes)[:-1]
    ).view(np.int64)
    is_rare = (shared["entry_count"].to_numpy() < RARE_SIGNATURE_THRESHOLD) & (
        salt == 0
    )
    signature_ids = np.where(
        is_rare, entry_set_hash, bucket << 32 | shared["fingerprint"].to_numpy()
    )
    return pa.table(
        {
            "signature": np.repeat(signature_ids, sizes),
            "entry": shared_entries,
            "is_rare": np.repeat(is_rare, sizes),
        }
    )


def _prune_frequent_signatures(shared_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Drop each entry's most frequent signatures, up to its pruning budget (``spare``)."""
    by_band = profiles.select(
        "key", F.posexplode(F.array("spare_in_even_band", "spare_in_odd_band"))
    )
    budgets = by_band.groupBy((F.col("key") + F.col("pos")).alias("entry")).agg(
        F.min("col").alias("spare")
    )
    counts_df = shared_df.join(
        aggregate_by_key(shared_df, "signature", count=F.count("*")), "signature"
    ).join(budgets, "entry")
    most_frequent_first = Window.partitionBy("entry").orderBy(
        F.desc("count"), "signature"
    )
    cumulative_weight, total_weight = (
        F.sum("weight").over(
            most_frequent_first.rowsBetween(Window.unboundedPreceding, end)
        )
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    retained_df = counts_df.withColumns(
        {"so_far": cumulative_weight, "shared": total_weight}
    ).filter("so_far > spare")
    return retained_df.select(
        "signature", F.col("entry").bitwiseAND(-2).alias("key"), "shared"
    )
