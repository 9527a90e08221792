"""Linear-time greedy WordPiece token counting (Song et al., "Fast WordPiece Tokenization", 2021)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewright.llm.core.words import WordSpans, flatten_bytes
from tablewright.llm.core.workers import to_struct_array, text_udf, with_struct_fields
from tablewright.llm.tokens.vocabulary import PieceVocabulary

OPENING_ROOT, CONTINUING_ROOT, NOWHERE = 0, 1, -1
# No piece contains a space, so appending one to a word makes the automaton flush all pending pieces.
END_OF_WORD = ord(" ")
# Words up to this length are vectorized, with one array operation per byte. Longer words are too rare to benefit.
LOCKSTEP_BYTES = 64
COUNTS_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_tokens", pa.int64()), ("n_unknown", pa.int64())]
)


class LongestMatchAutomaton:
    """A trie of word pieces with failure links, for longest-match tokenization without backtracking.

    When a node has no edge for the next byte, greedy matching emits ``pops[node]`` pieces and resumes at
    ``failure[node]``. The transition from ``node`` on ``byte`` is stored in slot ``base[node] + byte``, and is valid
    only if that slot's ``owner`` is the node.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (OPENING_ROOT, vocabulary.opening), (
            CONTINUING_ROOT,
            vocabulary.continuing,
        ):
            for piece in sorted(
                piece for piece in pieces if piece and END_OF_WORD not in piece
            ):
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        self.failure, self.pops = _build_failure_links(children, terminal_nodes)
        self.base, self.owner, self.target = _build_transition_table(children)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        tables = self.base, self.owner, self.target, self.failure, self.pops
        base, owner, target, failure, pops = map(memoryview, tables)
        node, count = OPENING_ROOT, 0
        for byte in word + bytes([END_OF_WORD]):
            while owner[base[node] + byte] != node:
                if failure[node] == NOWHERE:
                    return (
                        count if node == CONTINUING_ROOT and byte == END_OF_WORD else 0
                    )
                count, node = count + pops[node], failure[node]
            node = target[base[node] + byte]
        return count

    def count_all(self, words: pa.Array) -> np.ndarray:
        """Apply ``count`` to an array of words."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(words, b"", bytes([END_OF_WORD]))
        )
        counts = np.zeros(len(words), np.int64)
        is_long = np.diff(offsets) > LOCKSTEP_BYTES
        counts[is_long] = [
            self.count(word) for word in words.filter(is_long).to_pylist()
        ]
        word_idx = np.flatnonzero(~is_long)
        position = offsets[word_idx]
        node = np.full(len(word_idx), OPENING_ROOT)
        count = np.zeros(len(word_idx), np.int64)
        while len(word_idx):
            byte = data[position]
            slot = self.base[node] + byte
            has_edge = self.owner[slot] == node
            finished = np.flatnonzero((node == CONTINUING_ROOT) & (byte == END_OF_WORD))
            counts[word_idx[finished]] = count[finished]
            count += self.pops[node] * ~has_edge
            position += has_edge
            node = np.where(has_edge, self.target[slot], self.failure[node])
            active = np.flatnonzero(node != NOWHERE)
            word_idx = word_idx[active]
            position = position[active]
            node = node[active]
            count = count[active]
        return counts


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's failure link and pop count from its parent's, in breadth-first order."""
    failure = [NOWHERE] * len(children)
    pops = [0] * len(children)
    queue = [OPENING_ROOT, CONTINUING_ROOT]
    for parent in queue:
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], pops[node] = CONTINUING_ROOT, 1
                continue
            fallback = failure[parent]
            pop_count = pops[parent]
            while fallback != NOWHERE and byte not in children[fallback]:
                fallback, pop_count = failure[fallback], pop_count + pops[fallback]
            if fallback != NOWHERE:
                failure[node], pops[node] = children[fallback][byte], pop_count
    return np.array(failure), np.array(pops)


def _build_transition_table(
    children: list[dict[int, int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the trie into a flat table padded at both ends. Each node gets slots from its lowest to its highest byte."""
    base = np.zeros(len(children), np.int64)
    next_slot = 256
    for node, edges in enumerate(children):
        if edges:
            base[node] = next_slot - min(edges)
            next_slot += max(edges) - min(edges) + 1
    transitions = [
        (node, byte, child)
        for node, edges in enumerate(children)
        for byte, child in edges.items()
    ]
    nodes, labels, targets = np.array(transitions, np.int64).reshape(-1, 3).T
    owner = np.full(next_slot + 256, NOWHERE, np.int32)
    target = np.full(next_slot + 256, NOWHERE, np.int32)
    owner[base[nodes] + labels], target[base[nodes] + labels] = nodes, targets
    return base, owner, target


def count_tokens(
    docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns, without materializing tokens or shuffling.

    Text is split on ASCII whitespace, and each word is tokenized by greedy longest match. A word that cannot be fully
    tokenized is unknown and counts as one token. There is no limit on word length. Null or empty text gets zero for
    all three counts, and duplicate rows are counted independently. An empty input returns an empty DataFrame, and
    existing columns with these names are overwritten.
    """
    spark = docs.sparkSession
    automaton = spark.sparkContext.broadcast(LongestMatchAutomaton(vocabulary))

    def count_batch(texts: pa.Array) -> pa.Array:
        words = WordSpans.split(texts)
        encoded_words = pc.dictionary_encode(words.to_arrow())
        piece_counts = automaton.value.count_all(encoded_words.dictionary)[
            encoded_words.indices.to_numpy()
        ]
        n_unknown = words.sum_by_text(piece_counts == 0)
        return to_struct_array(
            COUNTS_TYPE,
            words.counts,
            words.sum_by_text(piece_counts) + n_unknown,
            n_unknown,
        )

    return with_struct_fields(docs, text_udf(spark, count_batch, COUNTS_TYPE)(text))
