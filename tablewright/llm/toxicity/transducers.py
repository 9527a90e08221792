"""Composable deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and a weight multiplier."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed as ``arcs[state][symbol]``. States are numbered from 0, the start state."""

    arcs: Sequence[dict[Hashable, Arc]]

    @classmethod
    def of_rule(
        cls,
        alphabet: Iterable[Hashable],
        start: Hashable,
        transition: Callable[..., Arc],
    ) -> Transducer:
        """Build a transducer by evaluating ``transition(state, symbol)`` for every state reachable from ``start``."""
        alphabet = list(alphabet)
        states = [start]
        state_ids = {start: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                arc = transition(state, symbol)
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
                arcs[-1][symbol] = arc._replace(state=state_ids[arc.state])
        return cls(arcs)

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which consumes this transducer's output. Arc weights are multiplied."""

        def compose_arcs(states: tuple[int, int], symbol: Hashable) -> Arc:
            first_arc = self.arcs[states[0]][symbol]
            second_arc = other.arcs[states[1]][first_arc.output]
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weight * second_arc.weight,
            )

        return Transducer.of_rule(self.arcs[0], (0, 0), compose_arcs)

    def run(self, symbols: Iterable[Hashable]) -> Iterator[Arc]:
        """Yield the arc taken for each symbol."""
        state = 0
        for symbol in symbols:
            yield (arc := self.arcs[state][symbol])
            state = arc.state
