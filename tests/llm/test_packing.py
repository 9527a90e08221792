"""Tests for tokenization and sequence packing.

Token ids are compared with the ``tokenizers`` library. Both packers are compared with naive best-fit
implementations and checked with round-trip tests.
"""

import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import jobs
from tablewright.llm.packing import (
    SequenceFormat,
    as_matrix,
    pack_matrices,
    pack_online,
    write_matrices,
)
from tablewright.llm.packing.decreasing import best_fit_decreasing
from tablewright.llm.packing.online import OpenBins
from tablewright.llm.tokens import encoding, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text, read_sample_rows
from tests.support.compare import assert_same_rows, get_query_plan

property_test_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x00",
    "\x01",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'s",
    "'",
    "a",
    "The",
    "7",
]


@cache
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@cache
def encoder():
    return encoding.encoder_for(Path(tokenizer_file()).read_text(encoding="utf-8"))


@cache
def ids_of(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def encode_to_lists(texts):
    ids, offsets = encoder().encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def expected_pieces(rows, seq_length):
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -seq_length))):
            yield doc_id, piece_index, max(end - seq_length, 0), ids[
                max(end - seq_length, 0) : end
            ]


def assert_contiguous_packing(pieces, seq_length):
    tokens_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == tokens_by_sequence[piece.sequence_id]
        tokens_by_sequence[piece.sequence_id] += piece.length
    assert max(tokens_by_sequence.values()) <= seq_length
    return sum(tokens_by_sequence.values()) / len(tokens_by_sequence) / seq_length


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, " a" * 31, " a" * 32, " a" * 63, random_text(rng, 5000)]
    rows = list(
        enumerate(texts + [random_text(rng, rng.randint(1, 9)) for _ in range(60)])
    )
    return [*rows, rows[9], (None, "no id")]


@property_test_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "é", "字", "😀", "—", "!", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_wordwise_encoder_matches_reference_tokenizer(texts):
    assert isinstance(encoder(), encoding.WordwiseEncoder)
    assert encode_to_lists([None, *texts]) == [[], *map(ids_of, texts)]


def test_cache_eviction_and_long_words_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 20)
    for text in [
        *(random_text(random.Random(seed), 300) for seed in range(3)),
        "\n" * 120_000 + "x",
        "ab" * 20_000,
    ]:
        assert encode_to_lists([text]) == [ids_of(text)]


def test_only_very_long_words_use_fallback_encoder(monkeypatch):
    fallback_inputs = []
    original_encode = encoding.TextEncoder.encode
    monkeypatch.setattr(
        encoding.TextEncoder,
        "encode",
        lambda self, batch: fallback_inputs.extend(batch.tolist())
        or original_encode(self, batch),
    )
    long_word = " " + "xy" * 60_000 + "<|endoftext|>"
    texts = ["short words", f"before{long_word} after", ""]
    assert encode_to_lists(texts) == list(map(ids_of, texts)) and fallback_inputs == [
        long_word
    ]


@pytest.mark.parametrize("escape, count", [(False, 4), (True, 9)])
def test_special_token_literal_encodes_as_special_token_unless_escaped(
    spark, escape, count
):
    text = "a <|endoftext|> b"
    seq_format = SequenceFormat(tokenizer_file(), escape_special=escape)
    *ids, _ = np.frombuffer(
        pack_online(make_df(spark, [(1, text)]), seq_format).first().ids, "<u4"
    ).tolist()
    assert len(ids) == count and (ids == [64, 220, 50256, 275]) != escape
    assert tokenizer().decode(ids, skip_special_tokens=False) == text


def test_encoder_delegates_to_other_tokenizer_types():
    path = tokenizer_file("word_bpe_49k.json")
    ids, _ = encoding.encoder_for(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(["Two  WORDS"])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode("two words", add_special_tokens=False).ids
    )


@property_test_settings
@given(st.lists(st.integers(1, 16)), st.integers(1, 4))
def test_online_packing_matches_linear_scan_of_open_bins(sizes, max_open_bins):
    bins, loads, load_by_bin = OpenBins(16, max_open_bins), [], defaultdict(int)
    for size in sizes:
        expected_offset = max((load for load in loads if load + size <= 16), default=0)
        if expected_offset or len(loads) == max_open_bins and size < 16:
            loads.remove(expected_offset or max(loads))
        loads += [expected_offset + size] * (expected_offset + size < 16)
        bin_id, actual_offset = bins.place(size)
        assert actual_offset == expected_offset == load_by_bin[bin_id]
        load_by_bin[bin_id] += size


@property_test_settings
@given(st.lists(st.integers(1, 13)), st.sampled_from([13, 16]))
def test_segment_tree_packing_matches_linear_scan_of_all_bins(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        if load := max((load for load in loads if load + size <= capacity), default=0):
            loads.remove(load)
        loads.append(load + size)
    bins = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(item for members in bins for item in members) == list(
        range(len(sizes))
    )
    assert sorted(sum(sizes[item] for item in members) for members in bins) == sorted(
        loads
    )


def test_online_packing_emits_each_token_exactly_once(spark, odd_rows):
    colliding_schema = "id bigint, body string, doc_id string, partition string"
    docs_df = make_df(spark, [(*row, "x", "y") for row in odd_rows], colliding_schema)
    pieces = pack_online(
        docs_df, SequenceFormat(tokenizer_file(), 32), "id", "body", open_sequences=3
    ).collect()
    actual = [
        (row.doc_id, row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in pieces
    ]
    assert_same_rows(actual, expected_pieces(odd_rows, 32))
    assert_contiguous_packing(pieces, 32)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_written_matrices_round_trip_every_document(
    spark, odd_rows, output_dir, end_id
):
    seq_format = SequenceFormat(tokenizer_file(), 32, end_id)
    write_matrices(
        pack_matrices(make_df(spark, odd_rows), seq_format, pool_tokens=500), output_dir
    )
    table = pq.read_table(output_dir).combine_chunks()
    actual = []
    matrices = [
        as_matrix(table[name].chunk(0), 32) for name in ("input_ids", "position_ids")
    ]
    for row, ids, positions in zip(table.to_pylist(), *matrices):
        boundaries = row["cu_seqlens"]
        assert (
            boundaries[-1] == row["n_tokens"]
            and set(ids[boundaries[-1] :]) <= {end_id}
            and not positions[boundaries[-1] :].any()
        )
        for doc_id, doc_start, start, end in zip(
            row["doc_ids"], row["doc_starts"], boundaries, boundaries[1:]
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            actual.append(
                (
                    doc_id,
                    doc_start,
                    [
                        0 if token_id == end_id else token_id
                        for token_id in ids[start:end].tolist()
                    ],
                )
            )
    assert_same_rows(
        actual,
        [
            (doc_id, start, ids)
            for doc_id, _, start, ids in expected_pieces(odd_rows, 32)
        ],
    )
    assert len(set(table["sequence_id"].to_pylist())) == len(table)


def test_empty_table_returns_no_sequences(spark, output_dir):
    seq_format = SequenceFormat(tokenizer_file())
    assert pack_online(make_df(spark, []), seq_format).isEmpty()
    assert write_matrices(
        pack_matrices(make_df(spark, []), seq_format), output_dir
    ).isEmpty()


def test_jobs_pack_all_documents_with_high_utilisation_without_shuffle(
    spark, sample_dir
):
    expected = list(
        expected_pieces(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2048
        )
    )
    online_df = jobs.sequence_packing(spark, sample_dir)
    pieces = online_df.collect()
    expected_with_checksums = [
        (*location, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *location, ids in expected
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected_with_checksums)
    assert assert_contiguous_packing(
        pieces, 2048
    ) > 0.98 and "Exchange" not in get_query_plan(online_df)
    token_counts = [
        row.n_tokens for row in jobs.packed_token_matrices(spark, sample_dir).collect()
    ]
    assert (
        sum(token_counts)
        == sum(piece.length for piece in pieces)
        > 0.995 * 2048 * len(token_counts)
    )
