"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import jobs
from tablewright.llm.core import filters
from tablewright.llm.similarity import (
    Similarity,
    candidates,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
    verification,
)
from tablewright.llm.similarity.partenum import PartEnum
from tablewright.llm.similarity.shingles import ShingleSets
from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_sample_rows,
    words,
)
from tests.support.compare import assert_same_rows, rows_of


def shingles_of(text):
    tokens = (text or "").translate(ASCII_LOWER).encode().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_links(rows, should_compare=lambda i, j: True):
    shingle_sets = [set(map(hash, shingles_of(text))) for _, text in rows]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            should_compare(i, j)
            and left
            and 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                union_size := len(left) + len(right) - intersection_size
            ):
                yield i, j, intersection_size / union_size


def brute_force_groups(rows):
    labels = list(range(len(rows)))
    for left, right, _ in brute_force_links(rows, lambda i, j: labels[i] != labels[j]):
        labels = [labels[left] if label == labels[right] else label for label in labels]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label].append(doc_id)
    min_ids = [min(set(ids_by_label[label]) - {None}, default=None) for label in labels]
    return [
        (doc_id, len(shingles_of(text)), component)
        for (doc_id, text), component in zip(rows, min_ids)
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build pairs above and below the threshold, a chain, a large cluster, templated texts and edge cases."""
    rng, texts = random.Random(2), []
    for size in (5, 10, 15, 20, 45, 75, 500):
        base = words(rng, size + 4)
        texts += [base, base[size // 5 :], base[: -size // 5 - 1]]
    chain = words(rng, 300)
    texts += [chain[start : start + 104] for start in range(0, 190, 10)]
    base = words(rng, 120)
    for _ in range(150):
        edit_positions = set(rng.sample(range(120), rng.randint(1, 3)))
        texts.append(
            [
                f"edit{rng.randrange(3)}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    template = words(rng, 80)
    texts += [template + words(rng, rng.randint(8, 30)) for _ in range(60)]
    texts = [" ".join(text) for text in texts] + [
        "Same  TEXT",
        "same text",
        "É",
        "é",
        *["many copies"] * 40,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS))


def test_shingle_set_sizes_and_overlaps_match_reference(corpus):
    texts = [text for _, text in corpus] + [
        "a a a a a a a",
        "x" * 100 + "y",
        "x" * 101,
        "a\x00",
        "a",
    ]
    hashed_sets = ShingleSets.of(pa.array(texts), 5)
    reference_sets = list(map(shingles_of, texts))
    assert hashed_sets.sizes.tolist() == list(map(len, reference_sets))
    frequencies = Counter(
        shingle for shingles in reference_sets for shingle in shingles
    )
    assert sorted(Counter(hashed_sets.values.tolist()).values()) == sorted(
        frequencies.values()
    )


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
@pytest.mark.parametrize("domain_bits", [64, 61])
def test_signature_overlap_at_threshold_exceeds_both_spare_counts(percent, domain_bits):
    """Use evenly spaced differences (the worst case). The 61-bit domain leaves most PartEnum cells empty."""
    rng = np.random.default_rng(percent)
    scheme = PartEnum(Similarity(percent=percent))
    for size in [*range(1, 130), 460, 2000]:
        union = np.sort(rng.integers(1, 2**domain_bits, size, np.uint64))
        diff_indices = np.linspace(0, size - 1, size * (100 - percent) // 100).astype(
            int
        )
        for split in {0, len(diff_indices) // 2}:
            shuffled = rng.permutation(diff_indices)
            sets = np.delete(union, shuffled[:split]), np.delete(
                union, shuffled[split:]
            )
            by_band = defaultdict(list)
            for signatures in scheme.sign(
                ShingleSets(np.concatenate(sets), np.array(list(map(len, sets))))
            ):
                values_per_set = np.split(
                    signatures.values, np.cumsum(signatures.counts)
                )
                for band, spare, values in zip(
                    signatures.band, signatures.spare, values_per_set
                ):
                    by_band[band].append((set(values.tolist()), spare))
            shared_bands = [
                entries for entries in by_band.values() if len(entries) == 2
            ]
            assert any(
                len(left & right) > max(left_spare, right_spare)
                for (left, left_spare), (right, right_spare) in shared_bands
            )


def test_groups_match_brute_force_with_small_tiles_and_broadcast_disabled(
    spark, corpus, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_text = random_text(random.Random(3), 160_000)
    rows = [
        *corpus,
        corpus[7],
        (7, "another text"),
        (None, "many copies"),
        (None, "alone"),
    ]
    rows += [(900, long_text), (901, long_text[999:])]
    assert_same_rows(
        near_duplicate_groups(make_df(spark, rows), block_shingles=5000),
        brute_force_groups(rows),
    )


def test_jaccard_join_finds_all_similar_pairs_of_distinct_texts(spark, corpus):
    links, members = jaccard_join(make_df(spark, corpus), block_shingles=20_000)
    first_id_by_text = {
        text: doc_id for doc_id, text in reversed(corpus) if shingles_of(text)
    }
    distinct_rows = sorted((doc_id, text) for text, doc_id in first_id_by_text.items())
    expected = [
        (distinct_rows[i][0], distinct_rows[j][0], jaccard)
        for i, j, jaccard in brute_force_links(distinct_rows)
    ]
    assert_same_rows(links, expected)
    assert_same_rows(
        members,
        [(doc_id, first_id_by_text.get(text, doc_id)) for doc_id, text in corpus],
    )


def make_near_duplicates(num_docs, num_edits):
    """Copy a 500-word text, masking some of 41 fixed positions per copy. Many different subsets share signatures."""
    rng = random.Random(5)
    base = words(rng, 500)
    masks = [set(rng.sample(range(6, 498, 12), num_edits)) for _ in range(num_docs)]
    return list(
        enumerate(
            " ".join("x" if i in mask else word for i, word in enumerate(base))
            for mask in masks
        )
    )


@pytest.fixture
def comparisons(monkeypatch):
    """Count how often each pair of document IDs is compared."""
    pair_counts = Counter()
    original_compare = verification._compare

    def compare_spy(tiles, *args):
        ids_by_block = defaultdict(list)
        for *block_key, doc_id in tiles.select(
            "leader", "low", "high", "block", "node.doc_id"
        ).collect():
            ids_by_block[tuple(block_key)].append(doc_id)
        for leader, low, high in {block_key[:3] for block_key in ids_by_block}:
            left = ids_by_block[leader, low, high, low]
            right = ids_by_block[leader, low, high, high]
            pair_counts.update(
                map(
                    frozenset,
                    combinations(left, 2) if low == high else product(left, right),
                )
            )
        return original_compare(tiles, *args)

    monkeypatch.setattr(verification, "_compare", compare_spy)
    return pair_counts


def test_grouping_large_cluster_uses_few_comparisons_without_repeats(
    spark, comparisons
):
    rows = make_near_duplicates(2000, 8)
    assert_same_rows(
        near_duplicate_groups(make_df(spark, rows)), brute_force_groups(rows)
    )
    assert set(comparisons.values()) == {1} and len(comparisons) < 400 * len(rows)


def test_jaccard_join_finds_sparse_matches_without_repeated_comparisons(
    spark, comparisons
):
    rows = make_near_duplicates(300, 12)
    assert_same_rows(
        jaccard_join(make_df(spark, rows), block_shingles=50_000)[0],
        brute_force_links(rows),
    )
    assert set(comparisons.values()) == {1}


def test_merges_nested_groups_but_not_barely_overlapping_groups(spark):
    grid = [
        (key, leader) for key in range(1600) for leader in (key // 40, 40 + key % 40)
    ]
    nested = [
        (key, leader) for leader in range(2001, 2020) for key in range(2000, leader + 1)
    ]
    merged = candidates._merge_overlapping_groups(
        make_df(spark, grid + nested, "key bigint, leader bigint")
    )
    assert_same_rows(merged, grid + [(key, 2019) for key in range(2000, 2020)])


@pytest.mark.parametrize(
    "bitmap_words, most_passing", [(filters.BITMAP_WORDS, 101), (1, 1000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, bitmap_words, most_passing
):
    monkeypatch.setattr(filters, "BITMAP_WORDS", bitmap_words)
    docs = make_df(spark, [(doc_id or None, "x") for doc_id in range(1000)])
    target_docs = docs.filter("coalesce(doc_id, 0) % 10 = 0")
    candidate_rows, rejected_rows = map(
        rows_of,
        filters.split_by_bloom_filter(docs, "doc_id", target_docs.select("doc_id")),
    )
    assert (
        set(rows_of(target_docs)) <= set(candidate_rows)
        and len(candidate_rows) <= most_passing
    )
    assert_same_rows(candidate_rows + rejected_rows, docs)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(4), 100)
    expected = [
        (3, text + " end", "a", 1),
        (6, "twice", "b", 2),
        (7, None, "c", 3),
        (8, "", None, 4),
        (9, "", "e", 5),
    ]
    duplicates = [(5, text, "f", 6), (None, text, "g", 7), expected[1]]
    docs = make_df(
        spark, duplicates + expected, "id bigint, body string, digest string, text int"
    )
    assert_same_rows(drop_near_duplicates(docs, "id", "body"), expected)


def test_empty_input_yields_no_groups(spark):
    assert near_duplicate_groups(make_df(spark, [])).isEmpty()


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(jobs.near_duplicates(spark, sample_dir), expected)
