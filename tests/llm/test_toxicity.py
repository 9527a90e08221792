"""Test the grammar on example sentences and the learned lexicon on held-out labels. All abusive text is synthetic."""

import math
import random
import re
import zlib

import pytest

from tablewright.llm import jobs
from tablewright.llm.core.tables import read_corpus_table
from tablewright.llm.toxicity import (
    ENGLISH,
    THRESHOLD,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tablewright.llm.toxicity.grammar import Role, grammar, build_transducers
from tablewright.llm.toxicity.lexicon import TOKEN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_sample_rows,
    words,
)
from tests.support.compare import assert_same_rows, rows_of

LABEL_SCHEMA = "doc_id bigint, toxic int"
TRANSDUCERS = build_transducers()
TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE SO STUPID",
    "I will hurt you.",
    "Go kill yourself",
    "What a pathetic loser.",
    "She said nothing, but you are a fool.",
    "That is not true, you moron!",
    "I told you, you are an idiot.",
    "I will kill\nyou",
    "I will\r\nkill you",
    "We will hurt your family.",
    "I am going to strangle her.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "The witness said you are an idiot.",
    'The sign read "you are a fool" in red.',
    "Take out the trash.",
    "Take your trash out.",
    "Would you take your trash out?",
    "You should hang your coat here.",
    "She will hang her coat here.",
    "I heard he said you are an idiot.",
    "This will kill the process.",
    "Thank you. Clowns perform at noon.",
]


def test_composed_grammar_matches_sequential_transducers():
    rng = random.Random(7)
    for _ in range(300):
        roles = symbols = rng.choices(list(Role), k=30)
        weights = [1.0] * len(roles)
        for transducer in TRANSDUCERS:
            arcs = list(transducer.run(symbols))
            symbols, weights = [arc.output for arc in arcs], [
                weight * arc.weight for weight, arc in zip(weights, arcs)
            ]
        assert [(arc.output, arc.weight) for arc in grammar().run(roles)] == list(
            zip(symbols, weights)
        )


def test_drop_toxic_classifies_clauses_not_individual_words(spark):
    docs = make_df(
        spark, list(enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS + EDGE_CASE_TEXTS))
    )
    assert_same_rows(
        drop_toxic(docs).select("text"),
        [(text,) for text in NON_TOXIC_TEXTS + EDGE_CASE_TEXTS],
    )


def plain_score(text):
    """Compute a reference score by running the five transducers in order on every sentence, with no trigger filter."""
    evidence = 0.0
    for sentence in re.split("[.!?]", (text or "").lower().replace("’", "'")):
        symbols, weights = ENGLISH.read(TOKEN.findall(sentence))
        for transducer in TRANSDUCERS:
            arcs = list(transducer.run(symbols))
            symbols, weights = [arc.output for arc in arcs], [
                weight * arc.weight for weight, arc in zip(weights, arcs)
            ]
        evidence += sum(
            weight for symbol, weight in zip(symbols, weights) if symbol == Role.ATTACK
        )
    return 1 - math.exp(-evidence)


def test_document_scores_match_per_sentence_reference(spark):
    rng = random.Random(18)
    insults = [term.replace("*", "ic") for term in ENGLISH.insults]
    vocabulary = [*ENGLISH.cues, *insults, *".!?\n" * 4, *words(rng, 60)]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(40))).capitalize()
        for _ in range(500)
    ]
    texts += TOXIC_TEXTS + NON_TOXIC_TEXTS + EDGE_CASE_TEXTS
    scored = score_toxicity(make_df(spark, list(enumerate(texts))))
    assert_same_rows(
        scored.select("doc_id", "score"), enumerate(map(plain_score, texts))
    )


def test_scoring_handles_edge_cases_long_texts_and_column_collisions(spark):
    long_text = f"Trash; {random_text(random.Random(8), 200_000)}. So, you utter fool"
    rows = [
        (None, "old"),
        ("", None),
        (long_text, "old"),
        ("fool; jerk", "old"),
        ("fool; jerk", "old"),
    ]
    scored = score_toxicity(
        make_df(spark, rows, "body string, score string"), text="body"
    )
    expected = (
        [(0.0, 0, None)] * 2
        + [(0.95, 2, "so , you utter fool")]
        + [(0.73, 2, "fool")] * 2
    )
    assert_same_rows(
        scored.selectExpr("round(score, 2)", "n_clauses", "worst_clause"), expected
    )


def test_empty_input_yields_default_lexicon_and_no_scores(spark):
    assert (
        learn_lexicon(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA)) == ENGLISH
    )
    assert score_toxicity(make_df(spark, [])).isEmpty()


def test_learns_unknown_language_insults_from_bounded_sample(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(600):
        tokens = words(rng, 80)
        for _ in range(rng.randint(2, 4) * (doc_id % 5 == 0)):
            tokens.insert(
                rng.randrange(80), rng.choice(["Grxa", "plöf"]) + words(rng, 1)[0]
            )
        rows.append((doc_id, " ".join(tokens)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (None, 1),
        (500, None),
        (9999, 1),
    ]
    docs = make_df(spark, [*rows, (1, None), *[rows[5]] * 30])
    lexicon = learn_lexicon(
        docs, make_df(spark, labels, LABEL_SCHEMA), max_examples=300
    )
    assert set(lexicon.insults) - set(ENGLISH.insults) == {"grxa*", "plöf*"}
    assert_same_rows(
        drop_toxic(make_df(spark, rows[400:]), lexicon),
        [row for row in rows[400:] if row[0] % 5],
    )


def test_lexicon_save_load_round_trip(spark, tmp_path):
    lexicon = ENGLISH.with_insults({"plöf*": 4 / 3})
    path = f"{tmp_path}/lexicon.json"
    lexicon.save(spark, path)
    loaded = Lexicon.load(spark, path)
    assert loaded == lexicon
    assert_same_rows(
        drop_toxic(make_df(spark, [(1, "Plöfka!"), (2, "not a plöfka")]), loaded),
        [(2, "not a plöfka")],
    )


def test_toxicity_scores_job_predicts_held_out_labels(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    correct_by_label = {0: [], 1: []}
    for doc_id, held_out, score, predicted, _ in rows_of(
        jobs.toxicity_scores(spark, sample_dir)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= THRESHOLD)
        if held_out and doc_id in labels:
            correct_by_label[labels[doc_id]].append(predicted == labels[doc_id])
    assert sum(correct_by_label[0]) / len(correct_by_label[0]) == pytest.approx(
        1, abs=0.03
    )
    assert sum(correct_by_label[1]) / len(correct_by_label[1]) > 0.7


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", labels["toxic"].bitwiseXOR(jobs.is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    lexicon = jobs.learn_corpus_lexicon(spark, docs, sample_dir)
    assert ENGLISH != lexicon == jobs.learn_corpus_lexicon(spark, docs, str(tmp_path))
