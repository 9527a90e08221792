"""The toxicity grammar, composed from five small finite-state transducers over token roles.

The first two tag insults and threats as attacks. The other three adjust an attack's weight based on its clause: higher
if it is targeted, lower if it is negated or in reported speech. Most states track a cue's ``reach``, the number of
words remaining in its scope.
"""

from __future__ import annotations

from enum import IntEnum, auto
from functools import cache, reduce

from tablewright.llm.toxicity.transducers import Arc, Transducer


class Role(IntEnum):
    """The role of a word or punctuation mark. ``ATTACK`` is only emitted by the grammar."""

    OTHER = auto()
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    HARM = auto()
    TARGET = auto()
    POSSESSIVE = auto()
    TARGET_OR_POSSESSIVE = auto()
    KIN = auto()
    SPEAKER = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    BOUNDARY = auto()
    ATTACK = auto()


INTENSIFIED = 1.5
INTENDED = 4.0
TARGETED = 2.5
NEGATED = 0.1
REPORTED = 0.2
INTENT_REACH = 4
HARM_REACH = 3
TARGET_REACH = 4
NEGATION_REACH = 3
SPEAKER_REACH = 2


def _insult_transition(intensified: bool, role: Role) -> Arc:
    """Tag an insult as an attack, with a higher weight after an intensifier: "utter fool"."""
    if role == Role.INSULT:
        return Arc(False, Role.ATTACK, INTENSIFIED if intensified else 1.0)
    return Arc(role == Role.INTENSIFIER, role)


def _threat_transition(state: tuple[Role, bool, int], role: Role) -> Arc:
    """Tag a harm word followed by a target as an attack, with a higher weight after an intent cue: "will hurt you"."""
    last_cue, has_intent, reach = state
    if role == Role.TARGET and last_cue == Role.HARM:
        return Arc((Role.OTHER, False, 0), Role.ATTACK, INTENDED if has_intent else 1.0)
    if role == Role.INTENT:
        return Arc((role, True, INTENT_REACH), role)
    if role == Role.HARM:
        return Arc((role, has_intent, HARM_REACH), role)
    scope_ends = reach <= 1 or role in (Role.POSSESSIVE, Role.PAUSE, Role.BOUNDARY)
    return Arc(
        (Role.OTHER, False, 0) if scope_ends else (last_cue, has_intent, reach - 1),
        role,
    )


def _target(reach: int, role: Role) -> Arc:
    """Upweight attacks that closely follow a target: "you are a fool"."""
    if role == Role.ATTACK:
        return Arc(reach, role, TARGETED if reach else 1.0)
    if role in (Role.POSSESSIVE, Role.PAUSE, Role.BOUNDARY):
        return Arc(0, role)
    return Arc(TARGET_REACH if role == Role.TARGET else max(reach - 1, 0), role)


def _negation_transition(reach: int, role: Role) -> Arc:
    """Heavily downweight attacks that closely follow a negation: "not a fool", "would never hurt you"."""
    if role == Role.ATTACK:
        return Arc(reach, role, NEGATED if reach else 1.0)
    if role in (Role.PAUSE, Role.BOUNDARY):
        return Arc(0, role)
    return Arc(
        (
            NEGATION_REACH
            if role == Role.NEGATION
            else max(reach - (role == Role.OTHER), 0)
        ),
        role,
    )


def _reported_speech_transition(state: tuple[bool, bool, int], role: Role) -> Arc:
    """Downweight attacks in quotes or after a reporting verb in the same clause (except first person: "I said")."""
    is_quoted, is_reported, speaker_reach = state
    weight = REPORTED if role == Role.ATTACK and (is_quoted or is_reported) else 1.0
    is_reported = (role == Role.REPORT and not speaker_reach) or (
        is_reported and role != Role.BOUNDARY
    )
    speaker_reach = {Role.SPEAKER: SPEAKER_REACH, Role.TARGET: 0}.get(
        role, max(speaker_reach - 1, 0)
    )
    return Arc(
        (is_quoted != (role == Role.QUOTE), is_reported, speaker_reach), role, weight
    )


def build_transducers() -> list[Transducer]:
    """Return the five transducers in composition order."""
    return [
        Transducer.of_rule(Role, False, _insult_transition),
        Transducer.of_rule(Role, (Role.OTHER, False, 0), _threat_transition),
        Transducer.of_rule(Role, 0, _target),
        Transducer.of_rule(Role, 0, _negation_transition),
        Transducer.of_rule(Role, (False, False, 0), _reported_speech_transition),
    ]


@cache
def grammar() -> Transducer:
    """Return the composed transducer, which takes the roles of one sentence as input."""
    return reduce(Transducer.then, build_transducers())
