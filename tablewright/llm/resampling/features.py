"""Hashed word n-gram features, computed directly from UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

# Lowercases A-Z, keeps a-z, digits and non-ASCII bytes, and replaces everything else with a space.
NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# A word list uses tens of times the memory of its text, so long texts are split in chunks of about this size.
SPLIT_BYTES = 2**18


@dataclass(frozen=True)
class NgramFeatures:
    """Feature hasher that maps each space-joined n-gram of 1 to ``longest`` words to its CRC-32 modulo ``buckets``."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or self.buckets < 1:
            raise ValueError(
                "A feature needs a word, and there must be a bucket for it"
            )

    def of(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(n, bucket_ids)`` batches covering all n-grams in the text, where ``n`` is the length in words.

        N-grams are never materialised: each n-gram's checksum seeds the checksum of the (n + 1)-gram that extends it.
        """
        overlap: list[bytes] = []
        num_buckets = self.buckets
        for chunk_words in _words(text.translate(NORMALISATION_TABLE)):
            words = overlap + chunk_words
            prefixed_words, checksums = [b" " + word for word in words], list(
                map(crc32, words)
            )
            for n in range(1, self.longest + 1):
                if n > 1:
                    checksums = list(map(crc32, prefixed_words[n - 1 :], checksums))
                yield n, [
                    checksum % num_buckets
                    for checksum in checksums[max(len(overlap) + 1 - n, 0) :]
                ]
            overlap = words[max(len(words) + 1 - self.longest, 0) :]


def _words(normalised_text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while (end := normalised_text.find(b" ", start + SPLIT_BYTES)) >= 0:
        yield normalised_text[start:end].split()
        start = end
    yield normalised_text[start:].split()
