"""Represent texts as sets of hashed word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.core.words import (
    WordSpans,
    mix64,
    counts_to_offsets,
    positions_within_runs,
)

# An odd multiplier (2**64 divided by the golden ratio) that makes a shingle's hash depend on word order.
ORDER_MULTIPLIER = 0x9E3779B97F4A7C15

Numbers = TypeVar("Numbers")


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the shingle width in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 50 to 100 percent"
            )

    def links(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Check whether sets sharing ``overlap`` elements meet the threshold. Accepts integers, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, concatenated into a flat array."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingle sets after lowercasing A-Z and splitting on ASCII whitespace.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = WordSpans.split(pc.ascii_lower(texts))
        pad_offsets = np.arange(len(texts)) * (width - 1)
        padded_hashes = np.zeros(
            len(words.starts) + (len(texts) + 1) * (width - 1), np.uint64
        )
        padded_hashes[
            np.arange(len(words.starts)) + np.repeat(pad_offsets, words.counts)
        ] = words.hashes()
        window_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for i in range(width):
            window_hashes = (
                window_hashes * ORDER_MULTIPLIER
                + padded_hashes[i : i + len(window_hashes)]
            )
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        values = mix64(
            window_hashes[
                np.repeat(words.first[:-1] + pad_offsets, counts)
                + positions_within_runs(counts)
            ]
        )
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        return cls(values[is_first[:-1]], np.diff(counts_to_offsets(is_first)[offsets]))

    def only(self, mask: np.ndarray) -> ShingleSets:
        """Filter the sets by a boolean mask."""
        return ShingleSets(self.values[np.repeat(mask, self.sizes)], self.sizes[mask])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array of int64, since Spark has no unsigned integer types."""
        return pa.ListArray.from_arrays(
            counts_to_offsets(self.sizes).astype(np.int32), self.values.view(np.int64)
        )
