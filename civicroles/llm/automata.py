"""Probabilistic automata inferred from example strings (ALERGIA; Carrasco and Oncina, ICGI 1994).

The examples form a prefix tree with a count on each edge. States are visited in descending order of
frequency. If a Hoeffding test cannot distinguish a state's suffix distribution from that of an accepted
state, the two are merged; otherwise the state is accepted. Fixed prefixes therefore remain chains, while
random segments become loops over their alphabet.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from civicroles.llm.ragged import Ragged

SIGNIFICANCE = 0.05
# Additive smoothing: the pseudocount added to each symbol, and the assumed alphabet size.
PSEUDO_COUNT, ALPHABET_SIZE = 0.05, 70

_END = ""


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    successors: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions (log probability and next state by symbol) and log probabilities for unseen symbols."""

    moves: list[dict[str, tuple[float, int]]]
    unseen: list[float]

    @classmethod
    def infer(
        cls, examples: Iterable[str], significance: float = SIGNIFICANCE
    ) -> "Automaton":
        """Infer an automaton from examples. The result is independent of their order."""
        accepted = {_build_prefix_tree(sorted(examples)): 0}
        while frontier := [
            (parent, symbol, state)
            for parent in accepted
            for symbol, state in parent.successors.items()
            if state not in accepted
        ]:
            parent, symbol, state = max(
                frontier, key=lambda edge: edge[0].counts[edge[1]]
            )
            # A rare state is compatible with nearly anything, so try its parent first: a self-loop is the safest guess.
            merge_target = next(
                (
                    other
                    for other in [parent, *accepted]
                    if _compatible(other, state, significance)
                ),
                None,
            )
            if merge_target is None:
                accepted[state] = len(accepted)
            else:
                parent.successors[symbol] = merge_target
                _merge_subtree(state, merge_target)

        def smoothed_log_prob(state: _State, count: int) -> float:
            return math.log(
                (count + PSEUDO_COUNT)
                / (state.counts.total() + PSEUDO_COUNT * ALPHABET_SIZE)
            )

        def build_transition(state: _State, symbol: str) -> tuple[float, int]:
            return (
                smoothed_log_prob(state, state.counts[symbol]),
                accepted[state.successors.get(symbol, state)],
            )

        transitions = [
            {symbol: build_transition(state, symbol) for symbol in state.counts}
            for state in accepted
        ]
        return cls(transitions, [smoothed_log_prob(state, 0) for state in accepted])

    def log_likelihoods(self, texts: Ragged) -> np.ndarray:
        """Return the log likelihood of each complete row of code points. Unseen symbols leave the state unchanged.

        Transitions are vectorised across rows, so each character costs only a few table lookups.
        """
        columns, log_probabilities, successors = self._tables
        symbols = columns.take(texts.values, mode="clip")
        lengths = texts.lengths
        totals = np.zeros(len(texts))
        states = np.zeros(len(texts), int)
        rows = np.arange(len(texts))
        for position in range(lengths.max(initial=0)):
            rows = rows[lengths[rows] > position]
            transition_idx = states[rows], symbols[texts.offsets[rows] + position]
            totals[rows] += log_probabilities[transition_idx]
            states[rows] = successors[transition_idx]
        return totals + log_probabilities[states, 0]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The code-point-to-column lookup and transition tables. The end symbol is first, unseen symbols last."""
        symbols = sorted({_END}.union(*self.moves))
        code_points = [*map(ord, symbols[1:])]
        columns = np.full(max(code_points, default=0) + 2, len(symbols))
        columns[code_points] = np.arange(1, len(symbols))
        transition_table = np.array(
            [
                [
                    transitions.get(symbol) or (self.unseen[state], state)
                    for symbol in (*symbols, None)
                ]
                for state, transitions in enumerate(self.moves)
            ]
        )
        return columns, transition_table[..., 0], transition_table[..., 1].astype(int)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.successors.setdefault(symbol, _State())
        state.counts[_END] += 1
    return root


def _compatible(accepted: _State, subtree: _State, significance: float) -> bool:
    stack = [(accepted, subtree)]
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        max_diff = max(
            abs(left.counts[symbol] / n - right.counts[symbol] / m)
            for symbol in {*left.counts, *right.counts}
        )
        if max_diff > bound_factor * (n**-0.5 + m**-0.5):
            return False
        # For counts below bound_factor**2, no difference in relative frequency can be significant.
        stack += [
            (left.successors[symbol], state)
            for symbol, state in right.successors.items()
            if symbol in left.successors and right.counts[symbol] > bound_factor**2
        ]
    return True


def _merge_subtree(subtree: _State, merge_target: _State) -> None:
    stack = [(subtree, merge_target)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        for symbol, state in source.successors.items():
            if target.successors.setdefault(symbol, state) is not state:
                stack.append((state, target.successors[symbol]))
