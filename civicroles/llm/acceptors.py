"""Minimal finite-state acceptors for word lists, and their composition with a single-edit transducer.

An acceptor has one initial state per word list; all other states are shared between the lists.
It is built as a trie and minimised in order of state height (Revuz, 1992). The arc counts along a path
sum to the word's index, so words remain identifiable after states are merged. Every step is vectorised
over a whole level of states.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

from civicroles.llm.ragged import Ragged, expand_ranges

# A symbol is a code point plus one. Symbol 0 terminates a word and leads to the only final state.
_END, _SYMBOL_BITS = 0, 21


@dataclass(frozen=True)
class Acceptor:
    """Acyclic acceptor. The arcs of state ``s`` span ``first_arc[s]:first_arc[s + 1]``, sorted by symbol."""

    initial: np.ndarray
    first_word: np.ndarray
    """Index of the first word of each initial state."""
    first_arc: np.ndarray
    symbol: np.ndarray
    target: np.ndarray
    skipped: np.ndarray
    """For each arc, the number of words its source state accepts through preceding arcs."""

    @classmethod
    def minimal(cls, words: Ragged, is_list_start: np.ndarray) -> "Acceptor":
        """Build from lists of distinct words sorted by code point; ``is_list_start`` marks each list's first word."""
        source, symbol, first_word, height = _build_trie(words, is_list_start)
        num_roots = np.count_nonzero(is_list_start)
        order = np.argsort(source, kind="stable")
        source = source[order]
        symbol = symbol[order]
        target = order + num_roots
        arcs = Ragged.of_lengths(
            np.arange(len(source)), np.bincount(source, minlength=len(height))
        )

        merged_ids = np.empty(len(height), np.int64)
        representatives = []
        num_states = 0
        by_height = Ragged.of_lengths(
            np.argsort(height, kind="stable"), np.bincount(height)
        )
        for level in map(by_height.__getitem__, range(len(by_height))):
            out_arcs = arcs.take(level)
            signatures = out_arcs.with_values(
                merged_ids[target[out_arcs.values]] << _SYMBOL_BITS
                | symbol[out_arcs.values]
            )
            classes = signatures.to_binary().dictionary_encode().indices.to_numpy()
            merged_ids[level] = num_states + classes
            representatives.append(level[np.unique(classes, return_index=True)[1]])
            num_states += len(representatives[-1])
        retained_arcs = arcs.take(np.concatenate(representatives))
        source = source[retained_arcs.values]
        symbol = symbol[retained_arcs.values]
        target = target[retained_arcs.values]
        skipped = first_word[target] - first_word[source]
        return cls(
            merged_ids[:num_roots],
            first_word[:num_roots],
            retained_arcs.offsets,
            symbol,
            merged_ids[target],
            skipped,
        )

    def near_pairs(self, prefix_limit: np.ndarray) -> np.ndarray:
        """Return the pairs of words in the same list that are one edit apart, as two rows of word indices.

        The pairs are the paths of the acceptor composed with the edit transducer and with itself, with
        states expanded lazily. The transducer copies a prefix, substitutes a greater symbol or deletes
        the last symbol of a run, and copies the suffix, so each pair has exactly one path.
        An edit is allowed only if the copied prefix is shorter than the list's ``prefix_limit``.
        """
        pairs = [np.empty((2, 0), np.int64)]
        edited = np.empty((4, 0), np.int64)
        state, word_idx = self.initial, self.first_word
        while len(state) or edited.size:
            path, arc = self._arcs_of(state)
            state = state[path]
            word_idx = word_idx[path]
            prefix_limit = prefix_limit[path]
            edited = np.hstack([self._copy(edited), *self._edits(state, word_idx, arc)])
            is_final = self.first_arc[edited[0]] == self.first_arc[edited[0] + 1]
            pairs.append(edited[2:, is_final])
            edited = edited[:, ~is_final]
            active = prefix_limit > 1
            state = self.target[arc[active]]
            word_idx = (word_idx + self.skipped[arc])[active]
            prefix_limit = prefix_limit[active] - 1
        return np.hstack(pairs)

    def _edits(
        self, state: np.ndarray, word_idx: np.ndarray, arc: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the paths that edit each ``arc``'s symbol, as the states and partial word indices of both tapes."""
        is_letter = self.symbol[arc] != _END
        state = state[is_letter]
        word_idx = word_idx[is_letter]
        arc = arc[is_letter]
        path, sibling_arc = expand_ranges(arc + 1, self.first_arc[state + 1])
        arc_pairs = np.array([arc[path], sibling_arc])
        yield np.vstack(
            [self.target[arc_pairs], word_idx[path] + self.skipped[arc_pairs]]
        )
        yield self._copy(
            np.array([self.target[arc], state, word_idx + self.skipped[arc], word_idx]),
            self.symbol[arc],
        )

    def _copy(
        self, paths: np.ndarray, excluded_symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Extend each path by every symbol that both tapes can read, except its entry in ``excluded_symbols``."""
        path, arc = self._arcs_of(paths[0])
        lookup_keys = paths[1, path] << _SYMBOL_BITS | self.symbol[arc]
        candidate_arc = np.searchsorted(self._arc_keys, lookup_keys)
        is_match = self._arc_keys.take(candidate_arc, mode="clip") == lookup_keys
        if excluded_symbols is not None:
            is_match &= self.symbol[arc] != excluded_symbols[path]
        arc_pairs = np.array([arc[is_match], candidate_arc[is_match]])
        return np.vstack(
            [
                self.target[arc_pairs],
                paths[2:, path[is_match]] + self.skipped[arc_pairs],
            ]
        )

    def _arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return expand_ranges(self.first_arc[states], self.first_arc[states + 1])

    @cached_property
    def _arc_keys(self) -> np.ndarray:
        return (
            np.repeat(np.arange(len(self.first_arc) - 1), np.diff(self.first_arc))
            << _SYMBOL_BITS
            | self.symbol
        )


def _build_trie(words: Ragged, is_list_start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the source and symbol of the arc into each non-root state, and every state's first word and height."""
    lengths = words.lengths
    word_idx = np.arange(len(words))
    is_new_state = is_list_start
    letters = np.append(words.values.astype(np.int64) + 1, _END)
    sources = []
    symbols = []
    first_words = []
    heights = []
    num_states = 0
    for depth in count():
        first_words.append(word_idx[is_new_state])
        heights.append(
            np.maximum.reduceat(
                lengths[word_idx] + 1 - depth, np.flatnonzero(is_new_state)
            )
        )
        state = num_states + np.cumsum(is_new_state) - 1
        num_states += len(first_words[-1])
        active = lengths[word_idx] >= depth
        if not active.any():
            return tuple(map(np.concatenate, (sources, symbols, first_words, heights)))
        word_idx, state = word_idx[active], state[active]
        symbol = np.where(
            lengths[word_idx] > depth, letters[words.offsets[word_idx] + depth], _END
        )
        is_new_state = np.diff(state << _SYMBOL_BITS | symbol, prepend=-1) != 0
        sources.append(state[is_new_state])
        symbols.append(symbol[is_new_state])
