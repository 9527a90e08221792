"""Tests for source mixing against a reference that iteratively redistributes the excess from capped sources."""

import random
import re
from collections import Counter

import pytest

from tablewright.jobs import read_equivalent_sql
from tablewright.llm import jobs
from tablewright.llm.mixing import (
    mix_sources,
    plan_mix,
    compute_source_sizes,
    with_copy_counts,
    with_named_weights,
    with_round_robin_weights,
    word_count,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    rows_of,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_allocation(sizes, weights, budget_ratio, max_repeats):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        tokens_per_weight = (
            budget_ratio * sum(sizes.values()) - sum(capped.values())
        ) / sum(weights[source] for source in uncapped)
        newly_capped = {
            source: float(max_repeats * sizes[source])
            for source in uncapped
            if tokens_per_weight * weights[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: tokens_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("share", [0.01, 1.5, 2.5])
def test_targets_match_iterative_reference_for_thousands_of_sources(spark, share):
    rng = random.Random(1)
    names = [*sorted(["", "Z", "a", "～", "😀", *map(str, range(3000))]), None]
    sizes = {name: int(rng.paretovariate(0.7)) - 1 for name in names}
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    sources_df = compute_source_sizes(
        make_df(spark, list(sizes.items()), "source string, tokens bigint"), "tokens"
    )
    plan_df = plan_mix(
        with_round_robin_weights(sources_df, (3, 1, 2)), share, max_repeats=2
    )
    assert_same_rows(
        plan_df.select("source", "target"),
        reference_allocation(sizes, weights, share, 2).items(),
    )


def test_mix_approximates_targets_regardless_of_join_strategy(spark, configure):
    docs_df = make_df(
        spark,
        list(enumerate(["hot", "hot", "hot", "b", "c", None] * 5000)),
        "doc_id bigint, source string",
    )
    weighted_df = with_named_weights(
        compute_source_sizes(docs_df, docs_df["doc_id"] % 5),
        {"hot": 2, "b": 3, "c": 0},
        otherwise=1,
    )
    plan_df = plan_mix(weighted_df, share=0.9)
    mixed_rows = rows_of(mix_sources(docs_df, plan_df))
    tokens_by_source = Counter()
    for doc_id, source, _ in mixed_rows:
        tokens_by_source[source] += doc_id % 5
    assert tokens_by_source == pytest.approx(
        {"hot": 18_000, "b": 27_000, None: 9_000}, rel=0.03
    )
    assert set(
        Counter(doc_id for doc_id, source, _ in mixed_rows if source == "b").values()
    ) == {2, 3}
    assert set(mixed_rows) < set(
        rows_of(mix_sources(docs_df, plan_mix(weighted_df, share=1.1)))
    )
    assert set(mixed_rows) != set(rows_of(mix_sources(docs_df, plan_df, seed=1)))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(mix_sources(docs_df.repartition(5), plan_df), mixed_rows)


def test_edge_case_rows_and_colliding_columns_pass_through(spark):
    rows = [
        (doc_id, text, None, "mine", "old")
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (4, "x")]
    ]
    docs_df = make_df(
        spark,
        rows,
        "rate bigint, row string, target string, source string, copy string",
    )
    plan_df = plan_mix(
        with_round_robin_weights(
            compute_source_sizes(docs_df, word_count("row"), "target"), [1]
        ),
        share=2,
    )
    expected = [(*row[:4], copy_index) for row in rows for copy_index in (0, 1)]
    assert_same_rows(mix_sources(docs_df, plan_df, "target", ["rate"]), expected)
    assert_same_rows(
        with_copy_counts(docs_df, plan_df, "source", ["rate"]).select(
            "target", "copies"
        ),
        [(None, 0)] * len(rows),
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], [*EDGE_CASE_TEXTS * 3, random_text(random.Random(2), 200_000)]],
)
def test_job_matches_sql_on_edge_case_tables(spark, tmp_path, texts):
    rows = [
        (doc_id or None, text, [None, "", "é", "B", "a"][doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    make_df(spark, rows + rows[:3], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_matches_sql(
        jobs.source_mix(spark, str(tmp_path)),
        read_equivalent_sql(jobs.source_mix),
        str(tmp_path),
    )


def test_job_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = jobs.source_mix(spark, sample_dir)
    assert (
        assert_matches_sql(result_df, read_equivalent_sql(jobs.source_mix), sample_dir)
        > 0
    )
    assert not re.search("Python|Arrow|Pandas|UDF|RDD", get_query_plan(result_df))


@pytest.mark.parametrize(
    ("weights", "copies"), [(None, [2, 2, 2]), ({"news": 2, "spam": 0}, [4, 0, 2])]
)
def test_mixed_corpus_repeats_documents_by_source_weight(
    spark, tmp_path, weights, copies
):
    rows = [(1, "a b", "news"), (2, "c d", "spam"), (3, "e f", None)]
    make_df(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (*row, copy_index)
        for row, count in zip(rows, copies)
        for copy_index in range(count)
    ]
    assert_same_rows(
        jobs.mixed_corpus(spark, str(tmp_path), weights, share=2.0), expected
    )
