"""Tests for suffix automaton decontamination against a brute-force sliding-window reference."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.jobs import read_equivalent_sql
from tablewright.llm import jobs
from tablewright.llm.decontamination import decontaminate, find_contamination
from tablewright.llm.decontamination.matcher import (
    ItemMatcher,
    compile_matcher,
    match_texts,
)
from tests.llm.support import ASCII_LOWER, EDGE_CASE_TEXTS, make_df, random_text
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    rows_of,
)

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["n_words", "n_hit", "longest_match", "item_ids"]
TEN_WORDS = "one two three four five six seven eight nine ten"


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
    )


def brute_force_overlap(text, items, window_size):
    doc_words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngrams = {
            item_words[start:end]
            for end in range(len(item_words) + 1)
            for start in range(end)
        }
        width = min(window_size, len(item_words))
        for start in range(len(doc_words)):
            while (
                start + longest_match < len(doc_words)
                and doc_words[start : start + longest_match + 1] in ngrams
            ):
                longest_match += 1
            if (
                start + width <= len(doc_words)
                and doc_words[start : start + width] in ngrams
            ):
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        longest_match,
        sorted(map(str, matched_ids - {None})),
    )


short_text_strategy = st.lists(
    st.sampled_from(["a", "B", "b,", "c.", "é", "-"]), max_size=14
).map(" ".join)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(short_text_strategy, max_size=4),
    st.lists(st.none() | short_text_strategy, max_size=4),
    st.integers(1, 5),
)
def test_matcher_finds_all_windows_and_longest_match(item_texts, texts, window_size):
    items = list(enumerate(item_texts, 9))
    id_array, text_array = (
        pa.array(column, pa.string())
        for column in ([str(item_id) for item_id, _ in items], item_texts)
    )
    shards = [
        compile_matcher(id_array[part], text_array[part], window_size)
        for part in (slice(3), slice(3, 4))
    ]
    actual = match_texts(
        pa.array(texts, pa.string()),
        [ItemMatcher(shard, window_size) for shard in shards],
    ).to_pylist()
    assert [tuple(row[name] for name in RESULT_COLUMNS) for row in actual] == [
        brute_force_overlap(text, items, window_size) for text in texts
    ]


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 400])
def test_edge_cases_match_brute_force_regardless_of_benchmark_sharding(
    spark, automaton_text_bytes
):
    rng = random.Random(1)
    passages = [random_text(rng, num_words) for num_words in (3, 10, 11, 40, 40)]
    items = [
        *enumerate(passages, 8),
        (8, passages[1]),
        (None, "X"),
        (20, None),
        (21, "?!"),
    ]
    contaminated_texts = [
        f"{random_text(rng, 20)} {passage.replace(' ', ', ', 2)}.\n{passages[3][:90]}"
        for passage in passages
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *contaminated_texts,
        f"{random_text(rng, 150_000)} {passages[2]}",
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, contaminated_texts[0])]
    docs_df = make_df(spark, rows)
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, automaton_text_bytes=automaton_text_bytes
    )
    assert_same_rows(
        result_df.select("doc_id", *RESULT_COLUMNS),
        [(doc_id, *brute_force_overlap(text, items, 10)) for doc_id, text in rows],
    )


def test_redacts_matched_spans_and_drops_heavily_contaminated_documents(spark):
    filler = "é " * 20
    rows = [
        (1, f"{filler}({TEN_WORDS.upper()}) stays; {TEN_WORDS}", "kept"),
        (2, f"Only {TEN_WORDS}.", "dropped"),
        (3, TEN_WORDS.removesuffix(" ten"), "one word short"),
        (4, None, None),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, spans string")
    benchmark_df = make_df(spark, [(1, TEN_WORDS)], ITEM_SCHEMA)
    assert_same_rows(
        decontaminate(docs_df, benchmark_df),
        [(1, f"{filler}([removed]) stays; [removed]", "kept"), *rows[2:]],
    )
    assert_same_rows(decontaminate(docs_df, benchmark_df, max_coverage=0), rows[2:])


def test_redaction_does_not_create_new_match_from_surrounding_text(spark):
    nested_text = TEN_WORDS.replace(" six", f" {TEN_WORDS} six")
    benchmark_df = make_df(spark, [(1, TEN_WORDS)], ITEM_SCHEMA)
    cleaned_df = decontaminate(make_df(spark, [(1, nested_text)]), benchmark_df)
    assert_same_rows(
        find_contamination(cleaned_df, benchmark_df).select("n_hit"), [(0,)]
    )


def test_handles_empty_tables_and_column_name_collisions(spark):
    docs_df = make_df(
        spark, [("a b", "old", "mine")], "body string, n_hit string, text string"
    )
    result_df = find_contamination(
        docs_df, make_df(spark, [], ITEM_SCHEMA), text="body"
    )
    assert_same_rows(result_df.select("text", *RESULT_COLUMNS), [("mine", 2, 0, 0, [])])
    assert find_contamination(
        make_df(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()


def test_job_matches_sql_without_shuffle(spark, sample_dir):
    result_df = jobs.benchmark_contamination(spark, sample_dir)
    assert "Exchange" not in get_query_plan(result_df)
    assert_matches_sql(
        result_df, read_equivalent_sql(jobs.benchmark_contamination), sample_dir
    )
    assert not result_df.filter("contaminated").isEmpty()


def test_sharded_benchmark_redacts_same_spans_in_single_scan(spark):
    rng = random.Random(2)
    rows_read = spark.sparkContext.accumulator(0)
    passages = [random_text(rng, 30) for _ in range(3)]
    contaminated_text = (
        f"{random_text(rng, 200)} {passages[0]} {passages[2]} between {passages[1]}"
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, passages[0]]),
        *[(None, contaminated_text)] * 3,
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, body string")
    benchmark_df = make_df(spark, list(enumerate(passages)), ITEM_SCHEMA)
    instrumented_df = docs_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        docs_df.schema,
    )
    cleaned_df = decontaminate(
        instrumented_df, benchmark_df, "body", automaton_text_bytes=250
    )
    actual = rows_of(cleaned_df)
    assert_same_rows(actual, decontaminate(docs_df, benchmark_df, "body"))
    assert (
        sum((body or "").endswith(" [removed] between [removed]") for _, body in actual)
        == 3
    )
    assert rows_read.value == len(rows) and "Exchange" not in get_query_plan(cleaned_df)
