"""Test the longest-match automaton against brute-force greedy prefix matching."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.tokens import PieceVocabulary, count_tokens, tokenizer_file
from tablewright.llm.tokens.counts import LongestMatchAutomaton
from tests.llm.support import EDGE_CASE_TEXTS, make_df, read_sample_rows
from tests.support.compare import assert_same_rows, get_query_plan


def greedy_token_count(word, vocabulary):
    count = start = 0
    while start < len(word):
        pieces = vocabulary.continuing if start else vocabulary.opening
        start = next(
            (
                end
                for end in range(min(len(word), start + 130), start, -1)
                if word[start:end] in pieces
            ),
            None,
        )
        if start is None:
            return 0
        count += 1
    return count


def brute_force_token_counts(text, vocabulary):
    counts = [
        greedy_token_count(word, vocabulary) for word in (text or "").encode().split()
    ]
    return len(counts), sum(counts) + counts.count(0), counts.count(0)


vocabulary_strategy = st.frozensets(
    st.text("abé", min_size=1, max_size=4).map(str.encode), max_size=12
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(vocabulary_strategy, vocabulary_strategy, st.integers())
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, seed
):
    vocabulary = PieceVocabulary(initial_pieces, continuation_pieces)
    rng = random.Random(seed)
    prefixes = sorted(initial_pieces | {b"a"})
    suffixes = sorted(continuation_pieces | {b"b"})
    words = [
        rng.choice(prefixes) + b"".join(rng.choices(suffixes, k=k))
        for k in [0, 1, 2, 3, 5, 40] * 4
    ]
    automaton = LongestMatchAutomaton(vocabulary)
    expected = [greedy_token_count(word, vocabulary) for word in words]
    assert (
        automaton.count_all(pa.array(words)).tolist()
        == list(map(automaton.count, words))
        == expected
    )


def test_wordpiece_counts_handle_unknown_words_edge_cases_and_column_collisions(
    spark, tmp_path
):
    path = tmp_path / "pieces.txt"
    path.write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    rows = [
        ("abcdz abcdx\tabcz", -1),
        ("abcd", -1),
        ("abcd", -1),
        (None, None),
        ("", -1),
        ("a" + "b" * 300_000, -1),
    ]
    result = count_tokens(
        make_df(spark, rows, "body string, n_tokens int"),
        PieceVocabulary.load(str(path)),
        "body",
    )
    expected = [(3, 6, 1), (1, 1, 1), (1, 1, 1), (0, 0, 0), (0, 0, 0), (1, 300_001, 0)]
    assert_same_rows(result.select("n_words", "n_tokens", "n_unknown"), expected)
    assert count_tokens(
        make_df(spark, []), PieceVocabulary.of_word_pieces([])
    ).isEmpty()


def test_byte_level_vocabulary_yields_no_unknown_words(spark):
    vocabulary = PieceVocabulary.load(tokenizer_file())
    expected = [
        (doc_id, text, *brute_force_token_counts(text, vocabulary))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert not any(row[-1] for row in expected)
    assert_same_rows(
        count_tokens(make_df(spark, list(enumerate(EDGE_CASE_TEXTS))), vocabulary),
        expected,
    )


def test_token_counts_job_matches_brute_force_without_shuffle(spark, sample_dir):
    vocabulary = PieceVocabulary.load(tokenizer_file())
    result = jobs.token_counts(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        result,
        [
            (doc_id, *brute_force_token_counts(text, vocabulary))
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in get_query_plan(result)
