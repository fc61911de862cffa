"""A grammar for abusive clauses, composed from five weighted finite-state transducers.

A clause is represented as a sequence of word classes. Each transducer rewrites some classes for the
next one and adds to the clause's weight, which is its log abuse score. A clause that doesn't match
the grammar has a weight of negative infinity.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from math import inf, log


class Symbol(IntEnum):
    """Word classes, plus ``ABUSE`` and ``EXCUSED``, which only the transducers emit."""

    OTHER = 0
    INSULT = 1
    RUDE = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    NEGATOR = 6
    REPORT = 7
    QUOTE = 8
    ABUSE = 9
    EXCUSED = 10


# A clause must contain at least one of these symbols to match.
TRIGGERS = frozenset({Symbol.INSULT, Symbol.RUDE, Symbol.VIOLENCE})
# Number of following words in the scope of an intent marker or negation.
_SCOPE_WORDS = 3

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer with start state 0.

    ``arcs[state][symbol]`` holds the next state, output symbol and weight.
    """

    arcs: list[list[Arc]]
    finals: list[float]

    @classmethod
    def build(
        cls,
        start: Hashable,
        transition: Callable[[Hashable, Symbol], Arc],
        final_weight: Callable[[Hashable], float] = lambda state: 0.0,
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append([])
            for symbol in Symbol:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            next_state, intermediate, weight = self.arcs[states[0]][symbol]
            other_next_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (next_state, other_next_state), output, weight + other_weight

        return self.build(
            (0, 0),
            transition,
            lambda states: self.finals[states[0]] + other.finals[states[1]],
        )

    def weigh(self, symbols: Iterable[int]) -> float:
        state, total = 0, 0.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            total += weight
        return total + self.finals[state]


def build_transducers() -> list[Transducer]:
    """Build the insult, threat, negation, reported-speech and target transducers, in that order."""
    return [
        Transducer.build(False, _insult_transition),
        Transducer.build("opening", _threat_transition),
        Transducer.build(0, _negation_transition),
        Transducer.build((False, False), _reported_speech_transition),
        Transducer.build((Symbol.OTHER, False), _target_transition, _final_weight),
    ]


def build_clause_grammar() -> Transducer:
    return reduce(Transducer.compose, build_transducers())


def _insult_transition(after_insult: bool, symbol: Symbol) -> Arc:
    """Mark insults and rude words as abuse, with extra weight for consecutive ones."""
    if symbol not in (Symbol.INSULT, Symbol.RUDE):
        return False, symbol, 0.0
    return (
        True,
        Symbol.ABUSE,
        log(2 if symbol == Symbol.INSULT else 1.2) + after_insult * log(1.5),
    )


def _threat_transition(state: str | int, symbol: Symbol) -> Arc:
    """Mark violence as abuse in the scope of an intent marker, or in a command with a target."""
    remaining_scope = state if isinstance(state, int) else 0
    if symbol == Symbol.INTENT:
        return _SCOPE_WORDS, symbol, 0.0
    if symbol == Symbol.VIOLENCE and remaining_scope:
        return "threatened", Symbol.ABUSE, log(0.4)
    if symbol == Symbol.VIOLENCE and state == "opening":
        return "commanded", symbol, 0.0
    if symbol == Symbol.TARGET and state == "threatened":
        return 0, symbol, log(10)
    if symbol == Symbol.TARGET and state == "commanded":
        return 0, Symbol.ABUSE, log(8)
    return max(remaining_scope - 1, 0), symbol, 0.0


def _negation_transition(remaining_scope: int, symbol: Symbol) -> Arc:
    """Rewrite ``ABUSE`` as ``EXCUSED`` within the scope of a negation."""
    if symbol == Symbol.NEGATOR:
        return _SCOPE_WORDS, symbol, 0.0
    if symbol == Symbol.ABUSE and remaining_scope:
        return remaining_scope, Symbol.EXCUSED, log(0.5)
    return max(remaining_scope - 1, 0), symbol, 0.0


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Rewrite ``ABUSE`` as ``EXCUSED`` inside quotation marks or after a reporting verb."""
    in_quote, in_report = state
    if symbol == Symbol.ABUSE and (in_quote or in_report):
        return state, Symbol.EXCUSED, log(0.6)
    return (
        (in_quote != (symbol == Symbol.QUOTE), in_report or symbol == Symbol.REPORT),
        symbol,
        0.0,
    )


def _target_transition(state: tuple[Symbol, bool], symbol: Symbol) -> Arc:
    """Track the most severe symbol seen and whether the clause has a target."""
    most_severe, has_target = state
    if (
        symbol == Symbol.ABUSE
        or symbol == Symbol.EXCUSED
        and most_severe == Symbol.OTHER
    ):
        most_severe = symbol
    return (most_severe, has_target or symbol == Symbol.TARGET), symbol, 0.0


def _final_weight(state: tuple[Symbol, bool]) -> float:
    most_severe, has_target = state
    if most_severe == Symbol.ABUSE:
        return log(2) if has_target else 0.0
    return log(0.2) if most_severe == Symbol.EXCUSED else -inf
