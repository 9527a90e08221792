"""Encode batches of texts as token ids, matching the output of the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tablewright.llm.core.words import (
    to_binary_array,
    build_byte_mask,
    flatten_bytes,
    counts_to_offsets,
)
from tablewright.llm.tokens.vocabulary import byte_level_ids

# The pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that never start a whitespace character. The pattern always splits before a space followed by such a byte.
DEFINITE_NON_WHITESPACE = np.frombuffer(
    build_byte_mask(rb"[^\x09-\x0D\x1C-\x20\xC2\xE1-\xE3]"), bool
)
# The separator contains two such split points, so it cannot occur inside a word.
SEPARATOR = " \x00 \x01"
REMEMBERED_WORDS = 2**18
# The tiktoken regex engine overflows its stack on runs not much longer than this.
MAX_FAST_PATH_WORD_LENGTH = 100_000


class TextEncoder:
    """Encoder that supports any ``tokenizers`` definition.

    Special token strings in the input are encoded as special tokens, or as ordinary text if ``escape_special`` is set.
    """

    def __init__(self, definition: str, escape_special: bool = False):
        self._definition = definition
        self._escape_special = escape_special

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._escape_special
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 32-bit token ids and the offsets of each text. Nulls are treated as empty strings."""
        encoded = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.array([token for tokens in encoded for token in tokens], np.uint32)
        return ids, counts_to_offsets(
            np.array([len(tokens) for tokens in encoded], np.int64)
        )


class WordwiseEncoder(TextEncoder):
    """A much faster equivalent of ``TextEncoder`` for plain byte-level BPE, where words are encoded independently.

    Each distinct word in a batch is encoded once, and the most frequently used words are cached across batches.
    """

    def __init__(
        self, definition: str, ranks: dict[bytes, int], special_tokens: dict[str, int]
    ):
        super().__init__(definition, escape_special=not special_tokens)
        # Whitespace is split differently before a special token, so don't start a word where one might begin.
        self._opens_word = DEFINITE_NON_WHITESPACE.copy()
        self._opens_word[[token.encode()[0] for token in special_tokens]] = False
        self._separator_id = max([*ranks.values(), *special_tokens.values()]) + 1
        special_tokens = {**special_tokens, SEPARATOR: self._separator_id}
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions] = self._opens_word[data[space_positions + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        id_bytes, id_offsets = flatten_bytes(
            self._ids_of(to_binary_array(data, word_offsets))
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        ids = pa.concat_arrays(
            [self._ids, self._merge(dict_encoded.dictionary[num_cached:])]
        )
        use_counts = np.bincount(
            dict_encoded.indices[num_cached:].to_numpy(), minlength=len(ids)
        ).astype(float)
        use_counts[:num_cached] += 0.99 * self._uses
        top_idx = (
            np.argpartition(-use_counts, REMEMBERED_WORDS)[:REMEMBERED_WORDS]
            if len(ids) > REMEMBERED_WORDS
            else None
        )
        self._words, self._ids, self._uses = (
            values if top_idx is None else values.take(top_idx)
            for values in (dict_encoded.dictionary, ids, use_counts)
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _merge(self, words: pa.Array) -> pa.Array:
        is_long = pc.greater(pc.binary_length(words), MAX_FAST_PATH_WORD_LENGTH)
        long_ids = to_binary_array(
            *super().encode(words.filter(is_long).cast(pa.string()))
        )
        return pc.replace_with_mask(
            self._merge_quickly(pc.if_else(is_long, b"", words)), is_long, long_ids
        )

    def _merge_quickly(self, words: pa.Array) -> pa.Array:
        joined, _ = flatten_bytes(
            pc.binary_join_element_wise(words, b"", SEPARATOR.encode())
        )
        ids = self._merger.encode_to_numpy(
            joined.tobytes().decode(), allowed_special="all"
        )
        is_separator = ids == self._separator_id
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_binary_array(ids[~is_separator], np.concatenate([[0], end_offsets]))


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Check whether the definition pre-tokenizes with ``SPLIT_PATTERN`` only and assigns token ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in definition["added_tokens"]:
        unsupported += [
            not token["special"],
            " " in token["content"],
            *map(token.get, ("lstrip", "rstrip", "single_word")),
        ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


@lru_cache(maxsize=1)
def encoder_for(definition: str, escape_special: bool = False) -> TextEncoder:
    """Return an encoder for the contents of a ``tokenizers`` file, cached per process."""
    parsed = json.loads(definition)
    if _is_plain_byte_bpe(parsed):
        special_tokens = (
            {}
            if escape_special
            else {token["content"]: token["id"] for token in parsed["added_tokens"]}
        )
        return WordwiseEncoder(definition, byte_level_ids(parsed), special_tokens)
    return TextEncoder(definition, escape_special)
