"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets are close in size, so they are compared within a size band, where the threshold bounds their Hamming
distance k. The hash domain is partitioned into more than k/2 parts, and each part into three cells. At least one part
then contains at most one difference, so the sets agree on two of its three cells. Each set therefore emits a signature
for every pair of cells in every part, and similar sets are guaranteed to share a signature.

Using more parts than this guarantee requires gives each set some *spare* signatures that can be pruned. If all sets
prune in the same order, similar sets still share their last common signature in that order. This module prunes
signatures of empty cells first; the most frequent signatures are pruned later, once they have been counted. This
prevents boilerplate from generating candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tablewright.llm.core.words import mix64, counts_to_offsets, positions_within_runs
from tablewright.llm.similarity.shingles import ShingleSets, Similarity

CELLS_PER_PART = 3
DIFFERENCES_PER_PART = 1
SUBSETS = list(
    combinations(range(CELLS_PER_PART), CELLS_PER_PART - DIFFERENCES_PER_PART)
)
SPARE_PARTS_PERCENT = 25
MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class Cells:
    """Per-cell hash sums for the sets in ``rows``. ``needs_empty`` flags sets that need empty-cell signatures too."""

    rows: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    needs_empty: np.ndarray
    contents: np.ndarray


@dataclass(frozen=True)
class Signatures:
    """Signatures for the sets in ``rows``, in one ``band`` per set. ``spare`` is how many each set can safely prune."""

    rows: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    counts: np.ndarray
    values: np.ndarray


class PartEnum:
    """Size bands and partitions for a similarity threshold. Two sets are compared in the smaller set's band."""

    def __init__(self, similarity: Similarity):
        self._percent = similarity.percent
        upper_bounds = [8]
        while upper_bounds[-1] < MAX_SET_SIZE:
            # Each band is wide enough that a set's matches fall in the same band or an adjacent one.
            upper_bounds.append(
                max(
                    upper_bounds[-1] * 3 // 2,
                    self._largest_partner(upper_bounds[-1]) + 1,
                )
            )
        self._tops = np.array(upper_bounds)
        min_parts = (
            self._differences(self._tops, self._largest_partner(self._tops))
            // (DIFFERENCES_PER_PART + 1)
            + 1
        )
        self._parts = min_parts * (100 + SPARE_PARTS_PERCENT) // 100 + 2

    def sign(self, sets: ShingleSets) -> Iterator[Signatures]:
        """Generate signatures for non-empty sets in their own band, then for those that may match in the band below."""
        return map(self._sign, self.partition(sets))

    def partition(self, sets: ShingleSets) -> Iterator[Cells]:
        """Partition the sets into cells for the bands used by ``sign``, and count their spare signatures."""
        sizes = sets.sizes
        band = np.searchsorted(self._tops, sizes)
        yield self._partition(sets, sizes > 0, band, self._largest_partner(sizes))
        prev_band_max = np.where(band > 0, self._tops[band - 1], 0)
        yield self._partition(
            sets,
            (band > 0) & (sizes <= self._largest_partner(prev_band_max)),
            band - 1,
            prev_band_max,
        )

    def _largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self._percent

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self._percent) // (100 + self._percent)

    def _partition(
        self,
        sets: ShingleSets,
        mask: np.ndarray,
        band: np.ndarray,
        max_match_size: np.ndarray,
    ) -> Cells:
        sets, band = sets.only(mask), band[mask]
        num_parts = self._parts[band]
        part_offsets = counts_to_offsets(num_parts)
        num_cells = np.repeat(num_parts * CELLS_PER_PART, sets.sizes).astype(np.uint64)
        cell_idx = ((sets.values >> 33) * num_cells >> 31).astype(np.int64)
        cell_sums = np.zeros((part_offsets[-1], CELLS_PER_PART), np.uint64)
        np.add.at(
            cell_sums.ravel(),
            np.repeat(part_offsets[:-1] * CELLS_PER_PART, sets.sizes) + cell_idx,
            sets.values,
        )

        # Differences needed to change all of a part's non-empty signatures. Pruning one lowers this by at most one.
        min_diffs = np.minimum(
            sum(column != 0 for column in cell_sums.T), DIFFERENCES_PER_PART + 1
        )
        spare = (
            np.diff(counts_to_offsets(min_diffs)[part_offsets])
            - self._differences(sets.sizes, max_match_size[mask])
            - 1
        )
        return Cells(
            np.flatnonzero(mask), band, np.maximum(spare, 0), spare < 0, cell_sums
        )

    def _sign(self, cells: Cells) -> Signatures:
        band, cell_sums = cells.band, cells.contents
        num_parts = self._parts[band]
        projections = np.stack(
            [sum(cell_sums[:, cell] for cell in subset) for subset in SUBSETS], axis=1
        )
        emit_mask = (projections != 0) | np.repeat(cells.needs_empty, num_parts)[
            :, None
        ]
        part_salt = mix64(
            (
                np.repeat(band << 32, num_parts) + positions_within_runs(num_parts)
            ).astype(np.uint64)
        )
        values = mix64(
            (
                projections
                + part_salt[:, None]
                + np.arange(len(SUBSETS), dtype=np.uint64)
            )[emit_mask]
        )
        counts = np.diff(
            counts_to_offsets(emit_mask.ravel())[
                counts_to_offsets(num_parts) * len(SUBSETS)
            ]
        )
        return Signatures(cells.rows, band, cells.spare, counts, values)
