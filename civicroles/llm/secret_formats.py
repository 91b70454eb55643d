"""Credential formats, each learned from several similar labelled examples.

Examples of one kind are grouped by punctuation and approximate length. Each group with enough examples
yields a format: an automaton, plus structural constraints that select the substrings to score. The constraints
only use features seen in at least two examples, so a single outlier cannot change how other text is treated.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from civicroles.llm.automata import Automaton

MIN_LABELS = 5
# Lengths within a group differ by less than this factor.
LENGTH_STEP = 1.5

CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
# Symbols used by common encodings. Any other symbol is treated as a delimiter within a credential.
INNER_PUNCTUATION = "+/_-"

_PART_PATTERN = re.compile(f"[A-Za-z0-9{re.escape(INNER_PUNCTUATION)}]+")


@dataclass(frozen=True)
class Format:
    """An automaton and its candidate constraints: maximal runs of the alphabet with exactly this punctuation."""

    automaton: Automaton
    alphabet: str
    punctuation: Sequence[str]
    """The delimiters before, between and after the parts."""
    shortest: int
    longest: int
    required: Sequence[str]
    """Character sets that must each contribute at least one character to a candidate."""

    @classmethod
    def of(cls, examples: Sequence[str]) -> "Format":
        """Infer a format from a group of examples, widening the length range by its own spread on each side."""

        def count_containing(charset: str) -> int:
            return sum(not set(charset).isdisjoint(example) for example in examples)

        _, low, *_, high, _ = sorted(map(len, examples))
        alphabet = "".join(
            [
                *CHARACTER_CLASSES,
                *(char for char in INNER_PUNCTUATION if count_containing(char) > 1),
            ]
        )
        required = [
            string.ascii_letters,
            *(
                charset
                for charset in CHARACTER_CLASSES
                if count_containing(charset) >= len(examples) - 1
            ),
        ]
        return cls(
            Automaton.infer(examples),
            alphabet,
            _PART_PATTERN.split(examples[0]),
            2 * low - high,
            2 * high - low,
            required,
        )

    def candidates(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all spans that satisfy the format's constraints."""
        starts, ends = find_runs(is_in_charset(code_points, self.alphabet))
        prefix, *separators, suffix = self.punctuation
        first_runs = np.arange(len(starts) - len(separators))
        lengths = (
            ends[first_runs + len(separators)]
            - starts[first_runs]
            + len(prefix + suffix)
        )
        first_runs = first_runs[(self.shortest <= lengths) & (lengths <= self.longest)]
        for i, sep in enumerate(separators):
            gap_starts = ends[first_runs + i]
            first_runs = first_runs[
                (starts[first_runs + i + 1] - gap_starts == len(sep))
                & _matches_at(code_points, gap_starts, sep)
            ]
        starts = starts[first_runs] - len(prefix)
        ends = ends[first_runs + len(separators)]
        is_match = _matches_at(code_points, starts, prefix) & _matches_at(
            code_points, ends, suffix
        )
        starts = starts[is_match]
        ends = ends[is_match] + len(suffix)
        for charset in self.required if len(starts) else ():
            cumulative_counts = np.append(
                0, np.cumsum(is_in_charset(code_points, charset))
            )
            starts, ends = np.array([starts, ends])[
                :, cumulative_counts[ends] > cumulative_counts[starts]
            ]
        return starts, ends


def learn_formats(examples: Iterable[str]) -> Iterator[Format]:
    """Learn the formats of one kind of credential. The result does not depend on input order.

    Dummy values are skipped: examples with no letters, or in which one character makes up at least half.
    Trailing full stops are treated as sentence punctuation and stripped.
    """
    groups = defaultdict(list)
    for example in sorted({example.rstrip(".") for example in examples}):
        if any(map(str.isalpha, example)) and 2 * max(Counter(example).values()) < len(
            example
        ):
            groups[
                tuple(_PART_PATTERN.split(example)),
                int(math.log(len(example), LENGTH_STEP)),
            ].append(example)
    return (Format.of(group) for group in groups.values() if len(group) >= MIN_LABELS)


def is_in_charset(code_points: np.ndarray, charset: str) -> np.ndarray:
    """Return a boolean mask of the code points that are in ``charset``."""
    charset_codes = np.array([*map(ord, charset)])
    return (np.bincount(charset_codes, minlength=charset_codes.max() + 2) > 0).take(
        code_points, mode="clip"
    )


def find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _matches_at(
    code_points: np.ndarray, positions: np.ndarray, text: str
) -> np.ndarray:
    is_match = (positions >= 0) & (positions + len(text) <= len(code_points))
    for offset, char in enumerate(text):
        is_match &= code_points.take(positions + offset, mode="clip") == ord(char)
    return is_match
