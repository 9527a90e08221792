"""Grammar-based toxicity scoring of documents in a single scan with no shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.core.words import WordSpans, build_byte_mask
from tablewright.llm.core.workers import (
    temp_column_name,
    to_struct_array,
    text_udf,
    with_struct_fields,
)
from tablewright.llm.toxicity.grammar import Role, grammar
from tablewright.llm.toxicity.lexicon import ENGLISH, TOKEN, Lexicon

THRESHOLD = 0.7
WITHIN_SENTENCE = build_byte_mask(rb"[^.!?]")
TOXICITY_TYPE = pa.struct(
    [("score", pa.float64()), ("n_clauses", pa.int64()), ("worst_clause", pa.string())]
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_clauses`` (number of clauses with an attack) and the tokenised ``worst_clause``.

    Each clause contributes an independent probability of toxicity, regardless of its position. The score depends only
    on the text. Null or empty text scores 0, and ``worst_clause`` is null whenever there is no attack. Ties go to the
    first clause, and duplicate rows are scored independently. Line breaks count as whitespace, long texts are not
    truncated, and empty input returns an empty DataFrame. Existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, _toxicity_column(docs.sparkSession, lexicon, text))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with their columns unchanged."""
    score_col = temp_column_name()
    scored = docs.withColumn(
        score_col, _toxicity_column(docs.sparkSession, lexicon, text)["score"]
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def score_clauses(sentence: str, lexicon: Lexicon) -> Iterator[tuple[float, str]]:
    """Yield the weight and space-joined tokens of each clause containing an attack. ``sentence`` must be lowercase."""
    tokens = TOKEN.findall(sentence.replace("’", "'"))
    roles, weights = lexicon.read(tokens)
    clause_weight, start = 0.0, 0
    for position, arc in enumerate(grammar().run(roles)):
        if arc.output == Role.ATTACK:
            clause_weight += weights[position] * arc.weight
        elif arc.output == Role.BOUNDARY:
            if clause_weight:
                yield clause_weight, " ".join(tokens[start:position])
            clause_weight, start = 0.0, position + 1


def _toxicity_column(spark: SparkSession, lexicon: Lexicon, text: str) -> Column:
    trigger_pattern = "|".join(map(re.escape, sorted(lexicon.triggers())))

    def score_batch(texts: pa.Array) -> pa.Array:
        spans = WordSpans.split(pc.utf8_lower(texts), WITHIN_SENTENCE)
        sentences = spans.to_arrow().view(pa.string())
        candidate_indices = np.flatnonzero(
            pc.match_substring_regex(sentences, trigger_pattern)
        )
        doc_indices = np.searchsorted(spans.first, candidate_indices, "right") - 1
        weights = np.zeros(len(texts))
        counts = np.zeros(len(texts), np.int64)
        worst = [(0.0, None)] * len(texts)
        for doc_index, sentence in zip(
            doc_indices.tolist(), sentences.take(candidate_indices).to_pylist()
        ):
            for weight, clause in score_clauses(sentence, lexicon):
                weights[doc_index] += weight
                counts[doc_index] += 1
                if weight > worst[doc_index][0]:
                    worst[doc_index] = weight, clause
        return to_struct_array(
            TOXICITY_TYPE, 1 - np.exp(-weights), counts, [clause for _, clause in worst]
        )

    return text_udf(spark, score_batch, TOXICITY_TYPE)(F.make_valid_utf8(text))
