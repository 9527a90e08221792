"""Best-fit-decreasing packing into token matrices (Ding et al., "Fewer Truncations Improve Language Modeling", 2024)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewright.llm.core.words import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    positions_within_runs,
)
from tablewright.llm.packing.pieces import Batches, SequenceFormat, pack_partitions

# Number of tokens a task sorts and packs at a time. A pool of a few thousand sequences needs almost no padding.
POOL_TOKENS = 2**23
TOKENS_PER_OUTPUT_BATCH = 2**19


class CapacityTree:
    """Segment tree indexed by free space. Each node stores the largest free space of any bin within its range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, present: bool) -> None:
        """Record whether any bin has exactly ``free_space`` remaining."""
        node = self._leaves + free_space
        largest = self._largest
        largest[node] = free_space if present else 0
        while node > 1 and largest[node // 2] != (
            parent_max := max(largest[node], largest[node ^ 1])
        ):
            node //= 2
            largest[node] = parent_max

    def tightest(self, size: int) -> int | None:
        """Return the smallest free space that fits ``size``, or None if no bin has room."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        return node - self._leaves


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indices. Items of equal size are placed in input order."""
    tree = CapacityTree(capacity)
    bins = []
    bins_by_space = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        if (free_space := tree.tightest(size)) is None:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            target_bin = bins_by_space[free_space].pop()
            tree.mark(free_space, bool(bins_by_space[free_space]))
        target_bin.append(item_idx)
        if free_space > size:
            bins_by_space[free_space - size].append(target_bin)
            tree.mark(free_space - size, True)
    return bins


def pack_matrices(
    docs: DataFrame,
    seq_format: SequenceFormat,
    doc_id: str = "doc_id",
    text: str = "text",
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into sequences and return one row per sequence. Other input columns are dropped.

    ``input_ids`` and ``position_ids`` each hold ``seq_format.length`` little-endian unsigned integers, so a column's
    buffer can be viewed as a matrix (see ``as_matrix``). Values are 16-bit if all ids and positions fit, else 32-bit.
    Positions restart at 0 for each segment. After the first ``n_tokens``, ids are padded with ``end_id`` and
    positions with 0. ``cu_seqlens`` holds the cumulative segment lengths, starting at 0. ``doc_ids`` and
    ``doc_starts`` give each segment's source document and token offset, so every document can be reconstructed.

    Only documents longer than a sequence are split. Null or empty text is encoded as a single ``end_id``, and rows
    with duplicate or null ids are packed normally. Empty input produces no sequences.
    """
    max_value = max(
        *Tokenizer.from_file(seq_format.tokenizer_path).get_vocab().values(),
        seq_format.end_id,
        seq_format.length - 1,
    )
    dtype = "<u2" if max_value < 2**16 else "<u4"
    rows_per_batch = max(1, TOKENS_PER_OUTPUT_BATCH // seq_format.length)

    def pack(batches: Batches, sequence_id: int) -> Batches:
        for pool in _iter_pools(batches, pool_tokens):
            bins = best_fit_decreasing(pool["length"].to_numpy(), seq_format.length)
            for start in range(0, len(bins), rows_per_batch):
                yield _build_sequences(
                    pool,
                    bins[start : start + rows_per_batch],
                    sequence_id + start,
                    seq_format,
                    dtype,
                )
            sequence_id += len(bins)

    schema = (
        "sequence_id long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
        f"doc_ids array<{docs.select(doc_id).dtypes[0][1]}>, doc_starts array<long>"
    )
    return pack_partitions(docs, doc_id, text, seq_format, pack, schema)


def write_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write the output of ``pack_matrices`` as Parquet and read it back. ``path`` must not already exist."""
    sequences.write.option("parquet.enable.dictionary", "false").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """View a PyArrow ``input_ids`` or ``position_ids`` column as a matrix with one sequence per row."""
    data, _ = flatten_bytes(column)
    return data.view("<u2" if len(data) == 2 * length * len(column) else "<u4").reshape(
        len(column), length
    )


def _iter_pools(batches: Batches, pool_tokens: int) -> Iterator[pa.RecordBatch]:
    pending, num_tokens = [], 0
    for batch in batches:
        pending.append(batch)
        num_tokens += pc.sum(batch["length"], min_count=0).as_py()
        if num_tokens >= pool_tokens:
            pool = pa.concat_batches(pending)
            pending = []
            num_tokens = 0
            yield pool
    if pending:
        yield pa.concat_batches(pending)


def _build_sequences(
    pool: pa.RecordBatch,
    bins: list[list[int]],
    first_sequence_id: int,
    seq_format: SequenceFormat,
    dtype: str,
) -> pa.RecordBatch:
    """Concatenate each bin's chunks into one padded sequence row."""
    chunks = pool.take([chunk_idx for bin_items in bins for chunk_idx in bin_items])
    lengths = chunks["length"].to_numpy()
    bin_offsets = counts_to_offsets(
        np.array([len(bin_items) for bin_items in bins])
    ).astype(np.int32)
    cu_seqlens = [
        counts_to_offsets(lengths[start:end])
        for start, end in zip(bin_offsets, bin_offsets[1:])
    ]
    token_counts = np.array([offsets[-1] for offsets in cu_seqlens], np.int32)
    is_token = np.arange(seq_format.length) < token_counts[:, None]
    ids = np.full(is_token.shape, seq_format.end_id, dtype)
    positions = np.zeros(is_token.shape, dtype)
    ids[is_token], positions[is_token] = flatten_bytes(chunks["ids"])[0].view(
        "<u4"
    ), positions_within_runs(lengths)
    row_offsets = np.arange(len(bins) + 1) * seq_format.length
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(bins)),
            "n_tokens": token_counts,
            "input_ids": to_binary_array(ids.ravel(), row_offsets),
            "position_ids": to_binary_array(positions.ravel(), row_offsets),
            "cu_seqlens": pa.array(
                [offsets.tolist() for offsets in cu_seqlens], pa.list_(pa.int32())
            ),
            "doc_ids": pa.ListArray.from_arrays(bin_offsets, chunks["doc_id"]),
            "doc_starts": pa.ListArray.from_arrays(bin_offsets, chunks["start"]),
        }
    )
