"""Test the five pipeline stages on a corpus with injected cases. All insults and credentials are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm.core.tables import SCHEMAS
from tablewright.llm.secrets import SecretModel
from tablewright.llm.tokens import tokenizer_file
from tablewright.sources.scratch import stage
from tablewright.sources.store import TableStore
from tests.llm.support import make_df, random_text
from tests.support.compare import assert_same_rows


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(16)
    benchmark_text, texts = random_text(rng, 30), {
        doc_id: random_text(rng, 120) for doc_id in range(20)
    }
    texts |= {
        20: None,
        21: "",
        22: random_text(rng, 3000),
        23: f"{texts[0]} You pathetic fool.",
        24: texts[1],
        25: f"{texts[2]} And more.",
        26: f"Question: {benchmark_text}",
        27: f"{random_text(rng, 90)} {benchmark_text}!",
        28: f"{random_text(rng, 50)} password=3fa94c01be77d2a6c5 end",
    }
    expected_changes = [
        ({23}, {}),
        ({24, 25}, {}),
        ({26}, {27: texts[27].replace(benchmark_text, "[removed]")}),
        (set(), {28: texts[28].replace("3fa94c01be77d2a6c5", "[secret]")}),
    ]

    def build_rows():
        return [
            (
                doc_id,
                text,
                "en",
                "web" if doc_id % 2 else None,
                len(text) if text else None,
            )
            for doc_id, text in texts.items()
        ]

    data_dir = write_corpus(
        spark,
        tmp_path,
        labels=[(0, 1, 0), (23, 1, None)],
        benchmark=[(1, benchmark_text)],
    )
    docs = make_df(spark, build_rows(), SCHEMAS["documents"])
    expected_dtypes = docs.dtypes
    for (_, stage_fn), (dropped_ids, edited_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        texts = {
            doc_id: text
            for doc_id, text in (texts | edited_texts).items()
            if doc_id not in dropped_ids
        }
        docs = stage(stage_fn(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        assert_same_rows(docs, build_rows())

    token_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("start").collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    } == {doc_id: text or "" for doc_id, text in texts.items()}


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_stage_handles_nulls_long_texts_duplicates_and_column_collisions(
    spark, tmp_path, name, function
):
    rng = random.Random(17)
    colliding_columns = [
        "score",
        "digest",
        "key",
        "first",
        "spans",
        "n_hit",
        "secrets",
        "features",
        "ids",
        "partition",
    ]
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"{column} string" for column in colliding_columns)]
    )
    duplicate_row = (1, random_text(rng, 40), "en", "web", 7)
    edge_cases = [
        (None,) * 5,
        (2, "", None, None, 0),
        (None, random_text(rng, 40), None, None, None),
    ]
    rows = [
        (*row, *colliding_columns)
        for row in [
            duplicate_row,
            duplicate_row,
            *edge_cases,
            (3, random_text(rng, 60_000), "en", None, None),
        ]
    ]
    data_dir = write_corpus(
        spark, tmp_path, labels=[(None, None, None)], benchmark=[(None, None), (1, "")]
    )
    result = function(spark, make_df(spark, rows, schema), data_dir)
    if name == "packing":
        assert_same_rows(
            result.filter("piece = 0").select("doc_id"), [row[:1] for row in rows]
        )
    else:
        assert_same_rows(result, rows[1:] if name == "near_duplicates" else rows)


@pytest.mark.parametrize(
    "texts, packed", [([], []), (["One text.", "one  TEXT.", "You idiot!"], [(0,)])]
)
def test_pipeline_end_to_end(spark, tmp_path, texts, packed):
    data_dir = write_corpus(spark, tmp_path, documents=list(enumerate(texts)))
    assert_same_rows(corpus_pipeline.run(spark, data_dir).select("doc_id"), packed)


def test_mask_secrets_uses_model_saved_in_data_dir(spark, tmp_path):
    SecretModel(trees=[1]).save(spark, f"{tmp_path}/secret_model.json")
    docs = make_df(spark, [(1, "x=1")], SCHEMAS["documents"])
    assert_same_rows(
        corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).select("text"),
        [("x=[secret]",)],
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, output_dir, monkeypatch
):
    data_dir = write_corpus(
        spark, tmp_path, documents=[(0, "One text."), (1, "You idiot!")]
    )
    calls = []

    def toxicity_spy(spark, docs, sf_dir):
        calls.append("toxicity")
        return corpus_pipeline.remove_toxic_documents(spark, docs, sf_dir)

    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 0, 'stopped') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("toxicity", toxicity_spy), ("packing", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    corpus_pipeline.STAGES[1] = "packing", corpus_pipeline.pack_sequences
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id"), [(0,)]
    )
    assert_same_rows(
        TableStore(spark, output_dir).read("toxicity").select("text"), [("One text.",)]
    )
    assert calls == ["toxicity"]
