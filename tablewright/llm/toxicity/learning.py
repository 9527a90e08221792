"""Learn an insult lexicon from a corpus in any language, using document-level labels."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.core.sampling import bounded_sample
from tablewright.llm.toxicity.lexicon import (
    ENGLISH,
    DEFAULT_WEIGHT,
    STEM_LENGTHS,
    STEM_WILDCARD,
    Lexicon,
)
from tablewright.llm.toxicity.operator import THRESHOLD
from tablewright.sources.scratch import release_staged, stage, stage_and_measure

MAX_EXAMPLES = 10_000
# The word pattern of the grammar's tokenizer, in Java regex syntax.
WORD_PATTERN = r"[\p{L}\p{N}]++(?:'[\p{L}\p{N}]++)*+"
# Pseudocount of non-toxic hits: a term's precision is toxic hits / (total hits + PRECISION_SMOOTHING).
PRECISION_SMOOTHING = 3
MIN_PRECISION = 0.3
# Minimum log-likelihood ratio of a term's hits against the base rate. Few of many thousands of benign terms reach it.
MIN_SIGNIFICANCE_SCORE = 9.0
# Precision-weighted hits needed to cover a toxic example. Also caps the support one example contributes to a word.
HITS_TO_EXPLAIN = 3
# Logistic regression settings: sigmoid steepness at the threshold, L2 regularization strength and iteration count.
SHARPNESS, STIFFNESS, STEPS = 5.0, 0.5, 300


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    base: Lexicon = ENGLISH,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend ``base`` with the words and stems that distinguish documents labelled 1 from those labelled 0.

    Training uses the full text of at most ``max_examples`` labelled documents, sampled by a hash of their id. Every
    word and stem is tested for statistical significance. Significant terms are selected greedily by precision, and only
    if they cover toxic examples that earlier terms do not, which excludes rare benign words found in those examples.
    The weights of the selected terms are then fitted jointly.

    Null labels and labels with no id or text are ignored. If an id has multiple labels or texts, the maximum is used,
    and identical texts are deduplicated. ``base`` is returned unchanged unless both classes are present.
    """
    valid_labels = labels.select(
        *alias_columns(id=doc_id, toxic=F.col(label).cast("int") > 0)
    ).dropna()
    sampled_labels = bounded_sample(
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic")),
        max_examples,
        "id",
    )
    texts = (
        docs.select(*alias_columns(id=doc_id, text=text))
        .filter("text != ''")
        .join(F.broadcast(sampled_labels), "id")
    )
    texts = texts.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    examples = texts.groupBy(F.xxhash64("text").alias("example")).agg(
        *alias_columns(toxic=F.max("toxic"), text=F.max("text"))
    )
    normalized_text = F.replace(
        F.lower(F.make_valid_utf8("text")), F.lit("’"), F.lit("'")
    )
    words = examples.withColumn(
        "word", F.explode(F.regexp_extract_all(normalized_text, F.lit(WORD_PATTERN), 0))
    )
    by_example = words.groupBy("example", "toxic", "word").count()
    word_counts, metrics = stage_and_measure(
        by_example, toxic_share=F.avg(F.col("toxic").cast("int"))
    )
    if metrics["toxic_share"] in (None, 0, 1):
        release_staged(word_counts)
        return base
    vocabulary = stage(
        _match_significant_terms(word_counts, metrics["toxic_share"], base)
    )
    hits = word_counts.join(vocabulary, "word", "left_semi").toArrow()
    hits = hits.sort_by([("word", "ascending"), ("example", "ascending")])
    insults = _fit_term_weights(
        hits, _select_terms(hits, vocabulary.toArrow(), metrics["toxic_share"]), base
    )
    release_staged(word_counts, vocabulary)
    return base.with_insults(insults)


def _explode_terms(word_col: str) -> Column:
    stems = [
        F.when(
            F.length(word_col) >= n,
            F.concat(F.substring(word_col, 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in STEM_LENGTHS
    ]
    return F.explode(F.array(word_col, *stems))


def _match_significant_terms(
    word_counts: DataFrame, toxic_share: float, base: Lexicon
) -> DataFrame:
    """Return matching (term, word) pairs for the insults in ``base`` and all terms that satisfy ``_is_significant``."""
    is_toxic = F.col("toxic")
    capped_count = F.least("count", F.lit(HITS_TO_EXPLAIN))
    by_word = word_counts.groupBy("word").agg(
        *alias_columns(
            support=F.sum(capped_count * is_toxic.cast("int")), hits=F.sum(capped_count)
        )
    )
    matches = (
        by_word.filter(~F.col("word").isin(list(base.cues)))
        .withColumn("term", _explode_terms("word"))
        .dropna()
    )
    support, hits = F.sum("support"), F.sum("hits")
    outcomes = (support, toxic_share), (hits - support, 1 - toxic_share)
    llr = sum(
        F.zeroifnull(observed * F.log(observed / hits / base_rate))
        for observed, base_rate in outcomes
    )
    precision = support / (hits + PRECISION_SMOOTHING)
    is_significant = (
        (precision >= MIN_PRECISION)
        & (support >= toxic_share * hits)
        & (llr >= MIN_SIGNIFICANCE_SCORE)
    )
    term_aggs = alias_columns(
        precision=precision,
        is_given=F.col("term").isin(list(base.insults)),
        is_telling=is_significant,
    )
    return matches.join(
        matches.groupBy("term").agg(*term_aggs).filter("is_given OR is_telling"), "term"
    )


def _select_terms(
    hits: pa.Table, vocabulary: pa.Table, toxic_share: float
) -> dict[str, np.ndarray]:
    """Greedily select terms, mapping each to the row indices in ``hits`` that it is the first to match."""
    example_idx = pc.dictionary_encode(
        hits["example"].combine_chunks()
    ).indices.to_numpy()
    is_toxic = hits["toxic"].to_numpy()
    counts = np.minimum(hits["count"].to_numpy(), HITS_TO_EXPLAIN)
    unmatched_rows = defaultdict(list)
    for row, word in enumerate(hits["word"].to_pylist()):
        unmatched_rows[word].append(row)
    candidates = (
        vocabulary.group_by(["term", "precision", "is_given"])
        .aggregate([("word", "list")])
        .to_pylist()
    )
    coverage, rows_by_term = np.zeros(len(hits)), {}
    for candidate in sorted(candidates, key=_term_sort_key):
        rows = np.array(
            sorted(
                row for word in candidate["word_list"] for row in unmatched_rows[word]
            ),
            np.int64,
        )
        uncovered_rows = rows[
            is_toxic[rows] & (coverage[example_idx[rows]] < HITS_TO_EXPLAIN)
        ]
        is_significant = _is_significant(
            counts[rows[is_toxic[rows]]].sum(), counts[rows].sum(), toxic_share
        )
        if candidate["is_given"] or (
            is_significant and len(set(example_idx[uncovered_rows])) > 1
        ):
            rows_by_term[candidate["term"]] = rows
            np.add.at(
                coverage, example_idx[rows], candidate["precision"] * counts[rows]
            )
            unmatched_rows.update(dict.fromkeys(candidate["word_list"], ()))
    return rows_by_term


def _is_significant(support: int, hits: int, toxic_share: float) -> bool:
    """Check whether ``support`` toxic hits out of ``hits`` meet the precision and significance thresholds."""
    if support < max(MIN_PRECISION * (hits + PRECISION_SMOOTHING), toxic_share * hits):
        return False
    outcomes = (support, toxic_share), (hits - support, 1 - toxic_share)
    return (
        sum(
            observed * math.log(observed / hits / base_rate)
            for observed, base_rate in outcomes
            if observed
        )
        >= MIN_SIGNIFICANCE_SCORE
    )


def _term_sort_key(candidate: dict) -> tuple:
    """Sort base terms first, then by descending precision. Break ties by specificity: words, then longer stems."""
    term = candidate["term"]
    return (
        not candidate["is_given"],
        -candidate["precision"],
        term.endswith(STEM_WILDCARD),
        -len(term),
        term,
    )


def _fit_term_weights(
    hits: pa.Table, rows_by_term: dict[str, np.ndarray], base: Lexicon
) -> dict[str, float]:
    """Fit term weights by logistic regression, regularized toward their priors, with ``THRESHOLD`` as the boundary."""
    rows = np.concatenate([np.zeros(0, np.int64), *rows_by_term.values()])
    term_idx = np.repeat(
        np.arange(len(rows_by_term)),
        [len(term_rows) for term_rows in rows_by_term.values()],
    )
    _, first_idx, example_idx = np.unique(
        hits["example"].to_numpy()[rows], return_index=True, return_inverse=True
    )
    is_toxic = hits["toxic"].to_numpy()[rows][first_idx]
    counts = hits["count"].to_numpy()[rows]
    weights = prior = np.array(
        [base.insults.get(term, DEFAULT_WEIGHT) for term in rows_by_term]
    )
    hits_per_example = np.bincount(example_idx, counts)
    for _ in range(STEPS):
        margin = np.bincount(example_idx, weights[term_idx] * counts) + np.log1p(
            -THRESHOLD
        )
        probability = 0.5 + 0.5 * np.tanh(SHARPNESS * margin / 2)
        gradient = SHARPNESS * np.bincount(
            term_idx, (probability - is_toxic)[example_idx] * counts, len(rows_by_term)
        )
        weighted_variance = probability * (1 - probability) * hits_per_example
        curvature = SHARPNESS**2 * np.bincount(
            term_idx, weighted_variance[example_idx] * counts, len(rows_by_term)
        )
        step = (gradient + STIFFNESS * (weights - prior)) / (curvature + STIFFNESS)
        weights = np.maximum(weights - np.clip(step, -0.1, 0.1), 0.0)
    return dict(zip(rows_by_term, weights.tolist()))
