"""Deterministic weighted finite-state transducers and their composition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

ANY = "*"


class Rule(NamedTuple):
    """A transition from ``state`` to ``then`` on ``symbol``, emitting ``output`` with ``weight``.

    ``state`` and ``symbol`` may be the wildcard ``ANY``. If ``output`` is not set, the input symbol
    is passed through unchanged.
    """

    state: str
    symbol: str
    then: str
    output: str | None = None
    weight: str | None = None


class Arc(NamedTuple):
    """A compiled transition: the next state, the output symbol and the names of its weights."""

    then: int
    output: str
    weights: tuple[str, ...]


@dataclass(frozen=True)
class Transducer:
    """A transition table holding each state's arcs by input symbol. State 0 is the start state.

    Arcs refer to weights by name, and the weight of a path is the sum of their values. This allows
    the values to be fitted after the transducers have been composed.
    """

    arcs: Sequence[dict[str, Arc]]

    @classmethod
    def from_rules(
        cls, alphabet: Sequence[str], start: str, rules: Sequence[Rule]
    ) -> Transducer:
        """Build a transducer in which the first matching rule applies.

        If no rule matches, the symbol is passed through and the state is unchanged.
        """
        states = list(dict.fromkeys([start, *(rule.then for rule in rules)]))

        def build_arc(state: str, symbol: str) -> Arc:
            matching = (
                r
                for r in rules
                if r.state in (state, ANY) and r.symbol in (symbol, ANY)
            )
            rule = next(matching, Rule(state, symbol, state))
            weights = (rule.weight,) if rule.weight else ()
            return Arc(states.index(rule.then), rule.output or symbol, weights)

        return cls(
            [
                {symbol: build_arc(state, symbol) for symbol in alphabet}
                for state in states
            ]
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer equivalent to applying ``other`` to the output of this one."""
        state_pairs, composed = [(0, 0)], []
        while len(composed) < len(state_pairs):
            state, other_state = state_pairs[len(composed)]
            arcs = {}
            for symbol, first_arc in self.arcs[state].items():
                second_arc = other.arcs[other_state][first_arc.output]
                if (next_pair := (first_arc.then, second_arc.then)) not in state_pairs:
                    state_pairs.append(next_pair)
                weights = first_arc.weights + second_arc.weights
                arcs[symbol] = Arc(
                    state_pairs.index(next_pair), second_arc.output, weights
                )
            composed.append(arcs)
        return Transducer(composed)

    def weigh(self, symbols: Iterable[str]) -> Counter[str]:
        """Run the transducer on ``symbols`` and count each weight name along the path."""
        arcs = self.arcs
        state = 0
        weight_counts = Counter()
        for symbol in symbols:
            arc = arcs[state][symbol]
            state = arc.then
            if arc.weights:
                weight_counts.update(arc.weights)
        return weight_counts
