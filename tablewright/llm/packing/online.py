"""Bounded-space online best-fit packing: each chunk is assigned on arrival and never moved, using constant memory."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.packing.pieces import Batches, SequenceFormat, pack_partitions

MAX_OPEN_SEQUENCES = 1024


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Track up to ``limit`` open bins, with 0-based ids. Bit ``n`` of a bitset is set while a bin has free space ``n``."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._open = self._used = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin and return the bin id and the item's offset.

        If no bin has room, open a new one, closing the fullest bin if needed to stay within the limit.
        """
        if fit_mask := self._free_spaces >> size:
            free_space = size + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and size < self._capacity:
                self._take(_lowest_bit(self._free_spaces))
            free_space, bin_id = self._capacity, self._used
            self._used += 1
        if free_space > size:
            self._bins_by_space[free_space - size].append(bin_id)
            self._free_spaces |= 1 << (free_space - size)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_online(
    docs: DataFrame,
    seq_format: SequenceFormat,
    doc_id: str = "doc_id",
    text: str = "text",
    open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Assign every document chunk a sequence and an offset in a single scan.

    Returns one row per chunk: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (contiguous from 0). Other input columns
    are dropped. Only documents longer than a sequence are split. Null or empty text is encoded as a single
    ``end_id``. Rows with duplicate or null ids are packed normally, and best-fit ties go to the most recently used
    sequence. Empty input produces no chunks.
    """
    if open_sequences < 1:
        raise ValueError("At least one sequence must be open")

    def pack(batches: Batches, first_sequence_id: int) -> Batches:
        bins = OpenBins(seq_format.length, open_sequences)
        for batch in batches:
            placements = np.array(
                [bins.place(size) for size in batch["length"].tolist()], np.int64
            ).reshape(-1, 2)
            assigned_batch = batch.append_column(
                "sequence_id", pa.array(first_sequence_id + placements[:, 0])
            )
            yield assigned_batch.append_column("offset", pa.array(placements[:, 1]))

    id_type = docs.select(doc_id).dtypes[0][1]
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return pack_partitions(docs, doc_id, text, seq_format, pack, schema)
