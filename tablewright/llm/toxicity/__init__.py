"""Clause-level toxicity scoring with a weighted finite-state grammar."""

from tablewright.llm.toxicity.learning import learn_lexicon
from tablewright.llm.toxicity.lexicon import ENGLISH, Lexicon
from tablewright.llm.toxicity.operator import THRESHOLD, drop_toxic, score_toxicity

__all__ = [
    "ENGLISH",
    "THRESHOLD",
    "Lexicon",
    "drop_toxic",
    "learn_lexicon",
    "score_toxicity",
]
