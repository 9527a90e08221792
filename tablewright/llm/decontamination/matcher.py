"""Match batches of normalised text against the suffix automata of the benchmark items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.core.words import WordSpans, build_byte_mask, mix64
from tablewright.llm.core.workers import to_struct_array
from tablewright.llm.decontamination.automaton import (
    SuffixAutomaton,
    build_automaton_arrays,
)

# Word characters after ASCII lowercasing: ASCII letters, digits and all non-ASCII characters.
WORD_BYTES = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# Slots per item word in the two hash tables that prefilter which text segments to scan.
SLOTS_PER_WORD = 8

Span = tuple[int, int]
MATCHES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("longest_match", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def split_normalised_words(texts: pa.Array) -> WordSpans:
    """Split texts into words, ignoring ASCII case, punctuation and whitespace."""
    return WordSpans.split(pc.ascii_lower(texts), WORD_BYTES)


def compile_matcher(item_ids: pa.Array, texts: pa.Array, window: int) -> bytes:
    """Build and serialise the ``ItemMatcher`` data for the given items. Words are represented by 64-bit hashes."""
    words = split_normalised_words(texts)
    codes = words.hashes()
    arrays = build_automaton_arrays(
        [codes[start:end] for start, end in zip(words.first, words.first[1:])], window
    )
    n_slots = 1 << (SLOTS_PER_WORD * len(codes)).bit_length()
    is_bigram = np.zeros(n_slots, np.uint8)
    is_bigram[_hash_slots(_bigram_hashes(codes), n_slots)] = 1
    # Minimum length of a window that can end with each item word; 0 for all other words.
    min_lengths = np.zeros(n_slots, np.min_scalar_type(window))
    min_lengths[_hash_slots(codes, n_slots)] = window
    short_items = np.flatnonzero((words.counts > 0) & (words.counts < window))
    np.minimum.at(
        min_lengths,
        _hash_slots(codes[words.first[short_items + 1] - 1], n_slots),
        words.counts[short_items].astype(min_lengths.dtype),
    )

    columns = {
        name: pa.array(values)
        for name, values in (
            arrays | {"is_pair": is_bigram, "fewest": min_lengths}
        ).items()
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(col)], col)
        for name, col in (columns | {"ids": item_ids}).items()
    }
    batch = pa.record_batch(list_columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _bigram_hashes(codes: np.ndarray) -> np.ndarray:
    return mix64(codes[:-1]) + codes[1:]


def _hash_slots(codes: np.ndarray, n_slots: int) -> np.ndarray:
    return codes.view(np.int64) & (n_slots - 1)


class BatchMatchState:
    """Holds the words of a batch of texts and the matches accumulated across automata."""

    def __init__(self, texts: pa.Array):
        self.words = split_normalised_words(texts)
        self.codes = self.words.hashes()
        self.pair_codes = _bigram_hashes(self.codes)
        self.owners = np.repeat(np.arange(len(texts)), self.words.counts)
        self.longest = np.zeros(len(texts), np.int64)
        self.spans: dict[int, list[Span]] = defaultdict(list)
        self.item_ids: dict[int, set[str]] = defaultdict(set)

    def to_arrow(self) -> pa.StructArray:
        """Return one ``MATCHES_TYPE`` struct per text."""
        merged_spans = [
            _merge(self.spans.get(row, ())) for row in range(len(self.longest))
        ]
        hit_counts = [
            sum(end - start for start, end in spans) for spans in merged_spans
        ]
        sorted_ids = [
            sorted(self.item_ids.get(row, ())) for row in range(len(self.longest))
        ]
        return to_struct_array(
            MATCHES_TYPE,
            self.words.counts,
            hit_counts,
            self.longest,
            merged_spans,
            sorted_ids,
        )


class ItemMatcher:
    """Finds benchmark item windows in texts, using the output of ``compile_matcher`` without copying it."""

    def __init__(self, content: bytes | pa.Buffer, window: int):
        batch = pa.ipc.open_stream(content).read_next_batch()
        arrays = {
            name: batch[name].values.to_numpy()
            for name in batch.schema.names
            if name != "ids"
        }
        self._item_ids = batch["ids"].values
        self._is_pair = arrays.pop("is_pair").view(bool)
        self._fewest = arrays.pop("fewest")
        self._automaton = SuffixAutomaton(arrays, window)

    def search(self, batch_state: BatchMatchState) -> None:
        """Scan the segments that could contain a window or exceed their text's longest match, longest first."""
        min_lengths = self._fewest[_hash_slots(batch_state.codes, len(self._fewest))]
        starts, ends = self._stretches(batch_state, min_lengths > 0)
        rows = batch_state.owners[starts]
        lengths = np.minimum(ends - starts, self._automaton.window)
        may_hit = lengths == self._automaton.window
        short_ends = np.flatnonzero(
            (min_lengths > 0) & (min_lengths < self._automaton.window)
        )
        segment_ids = np.searchsorted(starts, short_ends, "right") - 1
        may_hit[
            segment_ids[short_ends + 1 - starts[segment_ids] >= min_lengths[short_ends]]
        ] = True
        for length in np.flatnonzero(np.bincount(lengths))[::-1].tolist():
            candidates = np.flatnonzero(lengths == length)
            candidates = candidates[
                may_hit[candidates] | (batch_state.longest[rows[candidates]] < length)
            ]
            for row, start, end, must_scan in zip(
                *(arr[candidates].tolist() for arr in (rows, starts, ends, may_hit))
            ):
                if must_scan or batch_state.longest[row] < length:
                    self._stream(batch_state, row, start, end)

    def _stretches(
        self, batch_state: BatchMatchState, is_known: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return segment bounds, splitting at bigrams found in no item because a match cannot span them."""
        is_linked = np.zeros(len(is_known) + 1, bool)
        is_linked[1:-1] = (
            self._is_pair[_hash_slots(batch_state.pair_codes, len(self._is_pair))]
            & is_known[:-1]
            & is_known[1:]
        )
        is_linked[batch_state.words.first] = False
        return (
            np.flatnonzero(is_known & ~is_linked[:-1]),
            np.flatnonzero(is_known & ~is_linked[1:]) + 1,
        )

    def _stream(
        self, batch_state: BatchMatchState, row: int, start: int, end: int
    ) -> None:
        codes = batch_state.codes[start:end]
        longest = 0
        window_states = set()
        steps = zip(
            self._automaton.stream(codes.tolist()),
            self._fewest[_hash_slots(codes, len(self._fewest))].tolist(),
        )
        for position, ((state, match_length), min_length) in enumerate(
            steps, start - int(batch_state.words.first[row]) + 1
        ):
            longest = max(longest, match_length)
            if match_length >= min_length:
                for window_state, length in self._automaton.windows_ending(
                    state, match_length
                ):
                    window_states.add(window_state)
                    batch_state.spans[row].append((position - length, position))
        batch_state.longest[row] = max(batch_state.longest[row], longest)
        if item_indices := sorted(
            {
                item
                for state in window_states
                for item in self._automaton.items_of(state)
            }
        ):
            batch_state.item_ids[row].update(
                self._item_ids.take(item_indices).drop_null().to_pylist()
            )


def match_texts(texts: pa.Array, matchers: Sequence[ItemMatcher]) -> pa.StructArray:
    """Run all ``matchers`` and return one ``MATCHES_TYPE`` struct per text. The texts are split only once."""
    batch_state = BatchMatchState(texts)
    for matcher in matchers:
        matcher.search(batch_state)
    return batch_state.to_arrow()


def _merge(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def replace_spans(texts: pa.Array, spans: pa.ListArray, replacement: str) -> pa.Array:
    """Replace each word span with ``replacement``. Return null for texts with no spans."""
    result: list[bytes | None] = [None] * len(texts)
    rows = np.flatnonzero(pc.list_value_length(spans))
    matched_texts = texts.take(rows)
    words = split_normalised_words(matched_texts)
    for i, (row, text) in enumerate(
        zip(rows.tolist(), matched_texts.cast(pa.binary()).to_pylist())
    ):
        word_offset, byte_offset = words.first[i], words.text_starts[i]
        row_spans = spans[row].as_py()
        clean_starts = [
            0,
            *(
                words.ends[word_offset + span["end"] - 1] - byte_offset
                for span in row_spans
            ),
        ]
        clean_ends = [
            *(
                words.starts[word_offset + span["start"]] - byte_offset
                for span in row_spans
            ),
            len(text),
        ]
        result[row] = replacement.encode().join(
            text[start:end] for start, end in zip(clean_starts, clean_ends)
        )
    return pa.array(result, pa.binary()).view(pa.string())
