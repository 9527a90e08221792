"""Test importance resampling against a reference that materializes and hashes every n-gram."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.resampling import (
    ImportanceModel,
    NgramFeatures,
    features,
    rank_by_importance,
    resample,
)
from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def buckets_of(text, longest=3):
    words = tokenize_words(text)
    ngrams = (
        words[start : start + size]
        for size in range(1, longest + 1)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def brute_force_resample(rows, targets, percent, seed):
    doc_buckets = [buckets_of(text) for _, text in rows]
    raw_counts, target_counts = (
        Counter(bucket for buckets in dataset for bucket in buckets)
        for dataset in (doc_buckets, map(buckets_of, targets))
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * raw_total
        / ((raw_counts[bucket] + 1) * target_total)
        for bucket in raw_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    scored = []
    for (doc_id, _), buckets in zip(rows, doc_buckets):
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, buckets))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [
        row for row, (_, text) in zip(scored, rows) if len(tokenize_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, sampled_row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        sampled_row[4] = rank
    return list(map(tuple, scored))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.text(st.characters(max_codepoint=0xFF) | st.sampled_from(" aB字😀")),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_incremental_ngram_checksums_match_reference_for_any_chunk_size(
    text, longest, split_bytes
):
    with patch.object(features, "SPLIT_BYTES", split_bytes):
        actual = [
            bucket
            for _, buckets in NgramFeatures(longest).of(text.encode())
            for bucket in buckets
        ]
    assert sorted(actual) == sorted(buckets_of(text, longest))


def test_ranking_handles_edge_cases_duplicates_and_column_collisions(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(18, 40)) for _ in range(200)),
        random_text(rng, 100_000),
    ]
    rows = [
        *enumerate(texts),
        *[(500, random_text(rng, 20))] * 100,
        (None, random_text(rng, 20)),
    ]
    targets = [None, "", texts[30], texts[30], rows[-2][1]]
    docs = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        "rank bigint, weight string, text string, doc_id string",
    )
    model = ImportanceModel.fit(
        docs, make_df(spark, list(enumerate(targets))), "weight"
    )
    ranked = rank_by_importance(docs, model, 20, "rank", "weight", seed=3)
    assert_same_rows(
        ranked.select(RESULT_COLUMNS), brute_force_resample(rows, targets, 20, 3)
    )


def test_resample_selects_documents_similar_to_target(spark, tmp_path):
    rng = random.Random(2)

    def make_text(is_target):
        return " ".join(
            rng.choices("abcdefgh", [4, 1][:: 1 if is_target else -1] * 4, k=60)
        )

    rows = [(doc_id, make_text(doc_id % 10 == 0), "mine") for doc_id in range(300)]
    docs = make_df(spark, rows, "doc_id bigint, text string, digest string")
    target_rows = [(1, make_text(True)) for _ in range(50)]
    ImportanceModel.fit(
        docs, make_df(spark, target_rows), features=NgramFeatures(2, 64)
    ).save(spark, f"{tmp_path}/model.json")
    ranked = rank_by_importance(
        docs, ImportanceModel.load(spark, f"{tmp_path}/model.json"), 10
    )
    assert_same_rows(resample(docs, ranked), rows[::10])


def test_empty_input_yields_zero_gains_and_no_rows(spark):
    empty_df = make_df(spark, [])
    model = ImportanceModel.fit(empty_df, empty_df)
    assert set(model.gains) == {0} and rank_by_importance(empty_df, model, 5).isEmpty()


def test_importance_sample_job_matches_brute_force(spark, sample_dir):
    targets = [text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")]
    expected = brute_force_resample(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), targets, 5, 42
    )
    assert_same_rows(jobs.importance_sample(spark, sample_dir), expected)


def test_resampled_corpus_job_returns_sampled_documents(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ranked = brute_force_resample(
        docs,
        [text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")],
        5,
        42,
    )
    expected = [tuple(doc) for doc, (*_, rank) in zip(docs, ranked) if rank]
    assert_same_rows(
        jobs.resampled_corpus(spark, sample_dir).select("doc_id", "text"), expected
    )
