"""Lexicon of grammar roles for cue words and weights for insults."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from tablewright.llm.toxicity.grammar import Role
from tablewright.sources import files

WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)*")
TOKEN = re.compile(rf'{WORD.pattern}|[,;"“”„«»]')
STEM_WILDCARD = "*"
STEM_LENGTHS = range(4, 9)
# A total weight w scores 1 - exp(-w). One match at the default weight scores below 0.5, and two exceed 0.7.
DEFAULT_WEIGHT = 0.65


def expand_to_terms(word: str) -> list[str]:
    """Return the lexicon terms that could match a word: the word itself and its prefixes as wildcard stems."""
    return [
        word,
        *(
            word[:length] + STEM_WILDCARD
            for length in STEM_LENGTHS
            if length <= len(word)
        ),
    ]


@dataclass(frozen=True)
class Lexicon:
    """Weights for lowercase ``insults`` (whole words or stems like ``idiot*``) and grammar roles for cue words."""

    insults: Mapping[str, float]
    cues: Mapping[str, Role]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lexicon:
        """Load a lexicon from a JSON file written by ``save``."""
        payload = json.loads(files.read_text(spark, path))
        return cls(
            payload["insults"],
            {word: Role[role] for word, role in payload["cues"].items()},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lexicon to a new JSON file, with one word per line for easy manual editing."""
        payload = {
            "insults": dict(self.insults),
            "cues": {word: role.name for word, role in self.cues.items()},
        }
        files.create_text(
            spark,
            path,
            json.dumps(payload, ensure_ascii=False, indent=1, sort_keys=True),
        )

    def look_up(self, token: str) -> tuple[Role, float]:
        """Return a token's role and the weight it contributes if the grammar classifies it as an attack."""
        if token in self.cues:
            return self.cues[token], DEFAULT_WEIGHT
        weight = max(self.insults.get(term, 0.0) for term in expand_to_terms(token))
        return Role.INSULT if weight else Role.OTHER, weight

    def read(self, tokens: Sequence[str]) -> tuple[list[Role], Sequence[float]]:
        """Return the roles and weights of a sentence's tokens, with a trailing boundary appended.

        A possessive phrase is a target only if it names a relative or body part: "your family" is, "your coat" is not.
        """
        base_roles, weights = zip(*map(self.look_up, tokens), (Role.BOUNDARY, 0.0))
        roles = list(base_roles)
        for index, next_role in enumerate(base_roles[1:]):
            if roles[index] == Role.TARGET_OR_POSSESSIVE:
                roles[index] = (
                    Role.POSSESSIVE
                    if next_role in (Role.OTHER, Role.INSULT, Role.KIN)
                    else Role.TARGET
                )
            if (roles[index], next_role) == (Role.POSSESSIVE, Role.KIN):
                roles[index : index + 2] = Role.OTHER, Role.TARGET
        return roles, weights

    def triggers(self) -> list[str]:
        """Return the prefilter substrings. A sentence containing none of them cannot contain an attack."""
        harm_words = [word for word, role in self.cues.items() if role == Role.HARM]
        return [
            *(term.removesuffix(STEM_WILDCARD) for term in self.insults),
            *harm_words,
        ]

    def with_insults(self, insults: Mapping[str, float]) -> Lexicon:
        """Return a copy with the given insults added or their weights updated."""
        return replace(self, insults={**self.insults, **insults})


# Common English insults and the English cue words for each grammar role.
_INSULTS = """asshole assholes bastard bastards bitch bitches clown clowns coward cowards cretin* disgusting dumb
    dumbass fool fools idiot* imbecil* jerk jerks loser losers moron* pathetic scum scumbag* stupid* trash ugly
    useless vermin worthless"""
_CUES = {
    Role.INTENSIFIER: "absolute bloody complete completely damn fucking really so total totally utter utterly",
    Role.INTENT: "will shall gonna going i'll we'll should must go wanna want",
    Role.HARM: "beat choke destroy hang hurt kill murder punch shoot stab strangle torture",
    Role.TARGET: "you you're yourself yourselves he he's him she she's they they're them",
    Role.POSSESSIVE: "your his their",
    Role.TARGET_OR_POSSESSIVE: "her",
    Role.KIN: "family mother father parents wife husband child children kids son daughter brother sister face throat",
    Role.SPEAKER: "i i've i'm we we've",
    Role.NEGATION: "not never nobody neither nor isn't aren't wasn't weren't don't doesn't didn't won't wouldn't",
    Role.REPORT: "said says wrote writes claimed claims reported alleged quoted shouted yelled called calling told",
    Role.QUOTE: '" “ ” „ « »',
    Role.PAUSE: ",",
    Role.BOUNDARY: "; but however although yet because",
}
ENGLISH = Lexicon(
    insults=dict.fromkeys(_INSULTS.split(), DEFAULT_WEIGHT),
    cues={word: role for role, words in _CUES.items() for word in words.split()},
)
