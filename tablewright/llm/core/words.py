"""Vectorised word tokenisation and hashing of text batches using flat arrays."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for each byte that matches the regex and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_WHITESPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each run in ``values``. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and word ``first[t]``."""

    data: np.ndarray
    in_word: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_mask: bytes = NOT_WHITESPACE) -> WordSpans:
        """Tokenise into maximal runs of bytes in ``byte_mask`` (see ``build_byte_mask``). Null texts have no words."""
        data, text_starts = flatten_bytes(texts)
        in_word = np.frombuffer(data.tobytes().translate(byte_mask), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            in_word,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(counts_to_offsets(values)[self.first])

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.in_word], counts_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = (ends - starts).astype(np.uint64)
            return mix64(
                mix64(
                    uint64_windows[starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
                )
                + remaining_bytes
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_word_indices = np.flatnonzero(self.ends - self.starts > 8)
        extra_chunk_counts = (
            self.ends[long_word_indices] - self.starts[long_word_indices] - 1
        ) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices]
                + 8
                + 8 * positions_within_runs(extra_chunk_counts),
                self.ends[word_indices],
            ),
        )
        return hashes
