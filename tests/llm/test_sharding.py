"""Test jump consistent hashing against the published algorithm, and check shard and slot invariants."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tablewright.llm import jobs
from tablewright.llm.sharding import (
    JUMP_HASH_MULTIPLIER,
    assign_shards,
    jump_hash,
    get_rows_to_move,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, read_sample_rows
from tests.support.compare import assert_same_rows, rows_of

KEYS = np.random.default_rng(11).integers(0, 2**64, 20_000, np.uint64)
SPARK_HASH_SEED = 42


def reference_jump_hash(key, num_shards):
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * JUMP_HASH_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def expected_shard(key, num_shards):
    key_hash = (
        SPARK_HASH_SEED
        if key is None
        else xxhash.xxh64_intdigest(str(key).encode(), SPARK_HASH_SEED)
    )
    return reference_jump_hash(key_hash, num_shards)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 8, 100_000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    assert jump_hash(KEYS[:2000], shards).tolist() == [
        reference_jump_hash(key, shards) for key in KEYS[:2000].tolist()
    ]


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    before = jump_hash(KEYS, 8)
    after = jump_hash(KEYS, 9)
    assert set(after[before != after]) == {8}
    assert np.bincount(after) / len(KEYS) == pytest.approx(1 / 9, rel=0.1)


def test_assign_shards_handles_hot_key_null_keys_and_column_collisions(spark):
    rows = [(key, "old", "mine") for key in [*range(1500), *[7] * 1000, *[None] * 50]]
    sharded_rows = assign_shards(
        make_df(spark, rows, "id int, slot string, hash string"), "id", 4
    ).collect()
    assert_same_rows(
        [row[:3] for row in sharded_rows],
        [(key, "mine", expected_shard(key, 4)) for key, *_ in rows],
    )
    assert_contiguous_slots(sharded_rows)
    assert assign_shards(make_df(spark, []), "doc_id", 4).isEmpty()


def test_slots_are_independent_of_input_order(spark):
    rows = [(key, None) for key in range(900)]
    assert_same_rows(
        *(
            assign_shards(make_df(spark, input_rows), "doc_id", 3)
            for input_rows in (rows, rows[::-1])
        )
    )


def test_applying_moves_rebalances_written_shards(spark, output_dir):
    docs = make_df(spark, [(key, "x" * key) for key in range(300)])
    write_shards(docs, "doc_id", 3, output_dir)
    stored_shards = dict(
        rows_of(spark.read.parquet(output_dir).select("doc_id", "shard"))
    )
    moves = dict(
        rows_of(get_rows_to_move(docs, "doc_id", 3, 5).select("doc_id", "grown_shard"))
    )
    assert stored_shards | moves == {
        key: expected_shard(key, 5) for key in range(300)
    } and set(moves.values()) == {3, 4}


def test_document_shards_job_assigns_every_document(spark, sample_dir):
    sharded_rows = jobs.document_shards(spark, sample_dir).collect()
    expected = [
        (
            key,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "key",
            expected_shard(key, 8),
            expected_shard(key, 9),
        )
        for key, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([(*row[:5], row.grown_shard) for row in sharded_rows], expected)
    assert_contiguous_slots(sharded_rows)


def test_document_shards_job_computes_size_and_checksum_for_edge_cases(spark, tmp_path):
    make_df(spark, list(enumerate(EDGE_CASE_TEXTS))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    contents = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (key, len(content) + 1, zlib.crc32(content))
        for key, content in enumerate(contents)
    ]
    assert_same_rows(
        jobs.document_shards(spark, str(tmp_path)).select(
            "doc_id", "size", "text_crc32"
        ),
        expected,
    )
