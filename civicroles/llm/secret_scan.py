"""Credential detection using fixed patterns and formats inferred from labelled credentials.

Probabilistic automata are learned from labelled credentials; see ``secret_formats``. Every substring that
satisfies a format's constraints is a candidate, and is reported if it is far more likely under the automaton
than under a character model of the whole corpus. This catches keys that appear without a ``password=`` prefix.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline, length

from civicroles.llm.corpus import (
    Columns,
    bounded_sample,
    aggregate_counts,
    map_texts,
    map_texts_with_rows,
)
from civicroles.llm.ragged import Ragged, expand_ranges
from civicroles.llm.secret_formats import (
    MIN_LABELS,
    Format,
    is_in_charset,
    learn_formats,
    find_runs,
)
from civicroles.session import checkpoint

INFERRED_KIND = "format"
PLACEHOLDER = "[REDACTED]"
MIN_LOG_ODDS = 15.0
EXAMPLES_PER_KIND = 1_000
CHARACTERS_PER_KIND = 250_000
# Log-probability penalty per normalised character (upper case to lower case, or symbol to space).
RESPELLING_COST = 1.5


class Rule(NamedTuple):
    """A detection pattern whose ``secret`` group must have at least ``min_length`` characters."""

    pattern: re.Pattern
    min_length: int


_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<secret>[A-Za-z0-9+/_.=-]+)"""

# Fixed rules by kind. Their order breaks ties between spans.
RULES = {
    "assign": Rule(re.compile(_ASSIGNMENT_PATTERN), 6),
    "access": Rule(re.compile("(?P<secret>AKIA[A-Z0-9]+)"), 20),
    "hex": Rule(re.compile("(?P<secret>[0-9a-f]{24,})"), 24),
}

_PREFILTER_PATTERN = "(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}"
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z0-9]", b" ", bytes(range(256)).lower()), np.uint8
)


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using fixed rules, learned formats and the corpus's byte-bigram log probabilities."""

    formats: Sequence[Format]
    background: np.ndarray
    min_log_odds: float = MIN_LOG_ODDS

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        credentials: DataFrame | None = None,
        examples_per_kind: int = EXAMPLES_PER_KIND,
        characters_per_kind: int = CHARACTERS_PER_KIND,
    ) -> "SecretScanner":
        """Fit the background model on all texts and learn formats from ``credentials`` (``kind``, ``secret``).

        ``credentials`` should have few kinds and defaults to the fixed-rule matches in ``docs``. Each kind is sampled
        by hash, up to ``examples_per_kind`` distinct secrets and ``characters_per_kind`` characters in total.
        """
        labelled = (
            extract_credentials(docs)
            if credentials is None
            else credentials.select("kind", "secret").dropna()
        )
        eligible = checkpoint(
            labelled.filter(
                MIN_LABELS * length("secret") <= characters_per_kind
            ).distinct()
        )
        formats = []
        for kind in sorted(eligible.agg(collect_set("kind")).first()[0]):
            sample = bounded_sample(
                eligible.filter(col("kind") == kind), "secret", examples_per_kind
            ).collect()
            cumulative_sizes = accumulate(len(row.secret) for row in sample)
            formats += learn_formats(
                row.secret
                for row, size in zip(sample, cumulative_sizes)
                if size <= characters_per_kind
            )
        bigram_counts = (
            aggregate_counts(docs, _count_byte_pairs, 2**16).reshape(256, 256) + 0.5
        )
        return cls(
            formats, np.log(bigram_counts / bigram_counts.sum(axis=1, keepdims=True))
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and its ``spans`` (``kind``, ``start``, ``end``), sorted by start, then ``RULES`` order.

        Each fixed rule reports its leftmost non-overlapping matches, with the span covering the whole
        match. Inferred spans never overlap another span. Null and empty texts have no spans, and long texts are
        scanned in full. Every input row, including duplicates, yields a row regardless of its id and other columns.
        """
        schema = "spans array<struct<kind: string, start: long, end: long>>"
        return map_texts(docs, lambda texts: {"spans": self.find(texts)}, schema)

    def redact(self, docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Return each input ``row`` and its redacted ``text``. Overlapping or adjacent spans share one placeholder."""

        def redact_batch(texts: pa.Array) -> Columns:
            return {
                "text": [
                    placeholder.join(_text_outside_spans(*pair))
                    for pair in zip(texts.to_pylist(), self.find(texts))
                ]
            }

        return map_texts_with_rows(docs, redact_batch, "text string")

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the detected spans for each text in a batch."""
        spans = [[] for _ in range(len(texts))]
        for row, kind, match in _find_rule_matches(texts):
            spans[row].append(Span(kind, *match.span()))
        for row, inferred in self._inferred(texts).items():
            spans[row] += list(_drop_overlapping_spans(inferred, spans[row]))
        return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]

    def _inferred(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return the candidates that meet the log-odds threshold, grouped by row, highest score first."""
        if not self.formats:
            return {}
        rows, positions, code_points = self._long_runs(texts)
        matches = []
        for fmt in self.formats:
            starts, ends = fmt.candidates(code_points)
            tokens = Ragged.of_lengths(
                code_points[expand_ranges(starts, ends)[1]], ends - starts
            )
            log_odds = fmt.automaton.log_likelihoods(tokens) - self._as_text(tokens)
            scored = (
                rows[starts],
                -log_odds,
                positions[starts],
                positions[starts] + tokens.lengths,
            )
            matches += zip(
                *(column[log_odds >= self.min_log_odds].tolist() for column in scored)
            )
        spans_by_row = defaultdict(list)
        for row, _, start, end in sorted(matches):
            spans_by_row[row].append(Span(INFERRED_KIND, start, end))
        return spans_by_row

    def _long_runs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return rows, positions and code points for each run that could contain a candidate, plus its next character."""
        alphabet = "".join(
            sorted(
                {
                    char
                    for fmt in self.formats
                    for char in fmt.alphabet.join(fmt.punctuation)
                }
            )
        )
        min_length = min(fmt.shortest for fmt in self.formats)
        rows = pc.indices_nonzero(
            pc.match_substring_regex(
                texts, f"[{re.escape(alphabet)}]{{{min(min_length, 64)}}}"
            )
        )
        code_points = Ragged.of_code_points(
            pc.binary_join_element_wise(texts.take(rows).cast(pa.string()), "\0", "")
        )
        starts, ends = find_runs(is_in_charset(code_points.values, alphabet))
        is_long = ends - starts >= min_length
        run_ids, char_indices = expand_ranges(starts[is_long], ends[is_long] + 1)
        text_indices = (
            np.searchsorted(code_points.offsets, starts[is_long], "right") - 1
        )[run_ids]
        return (
            rows.to_numpy()[text_indices],
            char_indices - code_points.offsets[text_indices],
            code_points.values.take(char_indices, mode="clip"),
        )

    def _as_text(self, tokens: Ragged) -> np.ndarray:
        """Return each token's best background log probability: verbatim, or as words (for paths and identifiers)."""
        codes = np.minimum(tokens.values, 255)
        substitution_counts = tokens.with_values(
            _BYTE_NORMALIZATION_TABLE[codes] != codes
        ).sums()
        normalized_scores = (
            self._between_spaces(tokens.with_values(_BYTE_NORMALIZATION_TABLE[codes]))
            - RESPELLING_COST * substitution_counts
        )
        return np.maximum(
            self._between_spaces(tokens.with_values(codes)), normalized_scores
        )

    def _between_spaces(self, tokens: Ragged) -> np.ndarray:
        previous = np.roll(tokens.values, 1)
        previous[tokens.offsets[:-1]] = ord(" ")
        log_probs = tokens.with_values(self.background[previous, tokens.values]).sums()
        return (
            log_probs + self.background[tokens.values[tokens.offsets[1:] - 1], ord(" ")]
        )


def extract_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``secret`` of every fixed-rule match."""

    def extract_batch(texts: pa.Array) -> Columns:
        credentials = [[] for _ in range(len(texts))]
        for row, kind, match in _find_rule_matches(texts):
            credentials[row].append((kind, match["secret"]))
        return {"found": credentials}

    return map_texts(
        docs, extract_batch, "found array<struct<kind: string, secret: string>>"
    ).select(inline("found"))


def _find_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for row, text in _filter_texts(texts, _PREFILTER_PATTERN):
        for kind, rule in RULES.items():
            for match in rule.pattern.finditer(text):
                if len(match["secret"]) >= rule.min_length:
                    yield row, kind, match


def _filter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (row index, text) pairs for the texts that match ``pattern``."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _drop_overlapping_spans(
    spans: list[Span], existing_spans: list[Span]
) -> Iterator[Span]:
    """Yield each span that overlaps neither an existing span nor a previously yielded one."""
    covered = np.zeros(max(span.end for span in spans), bool)
    for span in existing_spans:
        covered[span.start : span.end] = True
    for span in spans:
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            yield span


def _count_byte_pairs(texts: pa.Array) -> np.ndarray:
    """Count byte bigrams, treating each text as if preceded by a space."""
    text_bytes = Ragged.of_bytes(texts)
    previous = np.roll(text_bytes.values, 1).astype(np.uint16)
    previous[text_bytes.offsets[:-1][text_bytes.lengths > 0]] = ord(" ")
    return np.bincount(previous << 8 | text_bytes.values, minlength=2**16)


def _text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the substrings before, between and after the spans, which must be sorted but may overlap."""
    max_end = None
    for span in spans:
        if max_end is None or span.start > max_end:
            yield text[max_end : span.start]
        max_end = max(max_end or 0, span.end)
    yield text[max_end:]
