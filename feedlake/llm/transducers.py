"""Weighted finite-state transducers that rewrite one symbol at a time.

An arc stores the names of the factors that make up its weight. Their values are supplied later,
so the same grammar can be used for training and scoring. The weight of a path is the product of
its factors, and the weight of an input is the sum over its accepting paths.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its output symbol, target state and weight factors."""

    output: str
    target: Hashable
    factors: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed by state and input symbol. State 0 is the start state."""

    arcs: list[dict[str, list[Arc]]]
    accepting: frozenset[int]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transitions: Callable[[Hashable, str], Iterable[Arc]],
        is_accepting: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` via ``transitions``."""
        state_ids, states, arcs = {start: 0}, [start], []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol, outgoing_arcs in arcs[-1].items():
                for arc in transitions(state, symbol):
                    if arc.target not in state_ids:
                        state_ids[arc.target] = len(states)
                        states.append(arc.target)
                    outgoing_arcs.append(arc._replace(target=state_ids[arc.target]))
        return cls(
            arcs, frozenset(state_ids[state] for state in states if is_accepting(state))
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Feed this transducer's output into ``other``, multiplying their weights."""

        def transitions(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for inner in self.arcs[state[0]][symbol]:
                for outer in other.arcs[state[1]][inner.output]:
                    target = (inner.target, outer.target)
                    yield Arc(outer.output, target, inner.factors + outer.factors)

        def is_accepting(state: tuple[int, int]) -> bool:
            return state[0] in self.accepting and state[1] in other.accepting

        return self.explore(self.arcs[0], (0, 0), transitions, is_accepting)
