"""Noisy-channel restoration of words obfuscated by leetspeak, spacing or repetition.

Each character of an ambiguous word has several candidates, each with a channel cost: keep it, replace
it with a letter, or delete it. Viterbi search finds the path through that lattice with the lowest
sum of channel cost and cost under a character language model trained on the whole corpus. All costs are
negative natural logarithms of probabilities.
"""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicroles.llm.corpus import (
    BoundedCache,
    aggregate_counts,
    split_distinct_chunks,
    is_white_space,
    map_texts,
)
from civicroles.llm.ragged import Ragged

# The letters that each digit or special character may represent.
SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SUBSTITUTION_COST = 3.0
SEPARATOR_COST = 1.5
FIRST_REPEAT_COST = 7.0
ADDITIONAL_REPEAT_COST = 0.5
# Cost of treating a digit or special character inside a word as a literal.
DEFAULT_LITERAL_COST = 5.0
LITERAL_COSTS = {" ": 0.0, "!": 1.5, "-": 1.5}

NGRAM_ORDER = 4
# Symbol 0 is a word boundary, 1 to 26 are a to z, and all other letters share the last five.
NUM_SYMBOLS = 32

_NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)
_CACHE_SIZE = 100_000
_GLYPH_PATTERN = r"(?:[^\W_]|[@$!|+])"
_SEPARATOR_CHARS = "._*\xad\u200b\u200c\u200d-"
_SPACED_WORD_PATTERN = rf"(?<!{_GLYPH_PATTERN}){_GLYPH_PATTERN}(?:[ {_SEPARATOR_CHARS}]{{1,3}}{_GLYPH_PATTERN}(?![^\W_])){{2,}}"
_WORD_PATTERN = re.compile(
    rf"{_SPACED_WORD_PATTERN}|{_GLYPH_PATTERN}++(?:[{_SEPARATOR_CHARS}]{_GLYPH_PATTERN}++)*+"
)
_SUBSTITUTION_OR_SEPARATOR_PATTERN = rf"[0-9@$!|+]|[ {_SEPARATOR_CHARS}]\pL"


def learn_letter_costs(docs: DataFrame) -> np.ndarray:
    """Learn the cost of each symbol given each three-symbol context, from all words in the corpus.

    Witten-Bell interpolation smooths rare contexts with lower-order estimates, so no cost is infinite.
    """
    counts = aggregate_counts(docs, _count_letter_ngrams, NUM_SYMBOLS**NGRAM_ORDER)
    probabilities = np.full((1, NUM_SYMBOLS), 1 / NUM_SYMBOLS)
    for context_length in range(NGRAM_ORDER):
        ngram_counts = counts.reshape(
            -1, NUM_SYMBOLS**context_length, NUM_SYMBOLS
        ).sum(axis=0)
        lower_order = np.tile(
            probabilities, (len(ngram_counts) // len(probabilities), 1)
        )
        num_types = np.maximum(np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1)
        probabilities = (ngram_counts + num_types * lower_order) / (
            ngram_counts.sum(axis=1, keepdims=True) + num_types
        )
    costs = -np.log(probabilities).astype(np.float32).ravel()
    costs[0] = 0
    return costs


def restore(docs: DataFrame, letter_costs: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and the most likely deobfuscated form of each ``text``, in lower case.

    Spaces are removed only within a run of at least three single characters. Null texts become empty,
    long texts are not truncated, and ties keep the original characters. Every input row produces one
    output row, including duplicates, regardless of its id and other columns.
    """
    deobfuscator = Deobfuscator(letter_costs)
    return map_texts(
        docs, lambda texts: {"text": deobfuscator.restore(texts)}, "text string"
    )


class Deobfuscator:
    """Deobfuscates batches of texts, decoding each distinct word once."""

    def __init__(self, letter_costs: np.ndarray):
        self._letter_costs = letter_costs

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the deobfuscated texts in lower case."""
        chunks, chunk_indices = split_distinct_chunks(
            pc.utf8_lower(texts), _find_chunk_starts
        )
        ambiguous = _is_ambiguous(chunks)
        restored = pa.array(
            [
                *map(
                    self._known_chunks.__getitem__, chunks.filter(ambiguous).to_pylist()
                )
            ],
            chunks.type,
        )
        return chunk_indices.expand(
            Ragged.of_bytes(pc.replace_with_mask(chunks, ambiguous, restored))
        ).to_strings()

    def decode(self, word: str) -> str:
        """Decode a word by Viterbi search for the lowest-cost path through its lattice."""
        costs = memoryview(self._letter_costs)
        best_paths = {0: (0.0, None)}
        for candidates in [
            *map(self._readings.__getitem__, build_lattice_columns(word)),
            [("", 0, 0.0)],
        ]:
            next_paths = {}
            for context, (cost, path) in best_paths.items():
                for output, symbol, total in candidates:
                    if symbol is None:
                        state, total = context, total + cost
                    else:
                        ngram_id = context * NUM_SYMBOLS + symbol
                        state = symbol and ngram_id % _NUM_CONTEXTS
                        total = total + cost + costs[ngram_id]
                    if state not in next_paths or total < next_paths[state][0]:
                        next_paths[state] = total, (output, path)
            best_paths = next_paths
        letters, path = [], best_paths[0][1]
        while path:
            output, path = path
            letters.append(output)
        return "".join(reversed(letters))

    @cached_property
    def _readings(self) -> BoundedCache:
        return BoundedCache(lambda column: get_character_candidates(*column))

    @cached_property
    def _known_chunks(self) -> BoundedCache:
        word_cache = BoundedCache(
            lambda word: self.decode(word) if any(map(str.isalpha, word)) else word,
            _CACHE_SIZE,
        )
        return BoundedCache(
            lambda chunk: _WORD_PATTERN.sub(lambda match: word_cache[match[0]], chunk),
            _CACHE_SIZE,
        )


def build_lattice_columns(word: str) -> list[tuple[str, int]]:
    """Pair each character with its position in a run of repeats: first (0), second (1) or later (2)."""
    columns, previous, repeats = [], None, 0
    for character in word:
        repeats = (2 if repeats else 1) if character == previous else 0
        columns.append((previous := character, repeats))
    return columns


def get_character_candidates(
    character: str, repeats: int
) -> list[tuple[str, int | None, float]]:
    """Return a character's candidates as (output text, symbol id or None if deleted, channel cost)."""
    if character.isalpha():
        candidates = [(character, _to_symbol_id(character), 0.0)]
    else:
        cost = (
            ADDITIONAL_REPEAT_COST
            if repeats
            else LITERAL_COSTS.get(character, DEFAULT_LITERAL_COST)
        )
        candidates = [(character, 0, cost)]
    candidates += [
        (letter, _to_symbol_id(letter), SUBSTITUTION_COST)
        for letter in SUBSTITUTIONS.get(character, "")
    ]
    if character in f" {_SEPARATOR_CHARS}":
        candidates.append(("", None, SEPARATOR_COST))
    elif repeats:
        candidates.append(
            ("", None, FIRST_REPEAT_COST if repeats == 1 else ADDITIONAL_REPEAT_COST)
        )
    return candidates


def _to_symbol_id(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % 5 if character.isalpha() else 0


def _is_ambiguous(chunks: pa.Array) -> pa.Array:
    """Return a mask of the chunks whose lattice has more than one path."""
    letters = Ragged.of_code_points(chunks)
    has_repeat = (
        letters.with_values(letters.values == np.roll(letters.values, 1)).sums() > 0
    )
    return pc.or_(
        has_repeat, pc.match_substring_regex(chunks, _SUBSTITUTION_OR_SEPARATOR_PATTERN)
    )


def _find_chunk_starts(texts: Ragged) -> np.ndarray:
    """Mark the first byte after each whitespace character adjacent to two consecutive alphanumerics.

    A spaced-out word never spans such a boundary, regardless of any attached punctuation.
    """
    characters = Ragged.of_code_points(texts.to_strings())
    alphabet = pa.array(characters.values).dictionary_encode()
    is_alnum = np.array(
        [chr(code).isalnum() for code in alphabet.dictionary.to_pylist()], bool
    )[alphabet.indices]
    is_pair_start = is_alnum & np.roll(is_alnum, -1)
    is_pair_start[characters.offsets[1:][characters.lengths > 0] - 1] = False
    is_boundary = np.roll(is_white_space(characters.values), 1) & (
        is_pair_start | np.roll(is_pair_start, 3)
    )
    starts = np.zeros(len(texts.values), bool)
    is_lead_byte = texts.values & 0xC0 != 0x80
    starts[is_lead_byte] = is_boundary
    return starts


def _count_letter_ngrams(texts: pa.Array) -> np.ndarray:
    chunks, chunk_indices = split_distinct_chunks(
        pc.utf8_lower(texts), lambda text: is_white_space(text.values)
    )
    letters = Ragged.of_code_points(
        pc.binary_join_element_wise(chunks.cast(pa.string()), "", " ")
    )
    alphabet = pa.array(letters.values).dictionary_encode()
    symbols = np.array(
        [_to_symbol_id(chr(code)) for code in alphabet.dictionary.to_pylist()], np.int32
    )[alphabet.indices]
    ngram_ids = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, NGRAM_ORDER):
        lagged_symbols = np.roll(symbols, lag)
        in_word &= lagged_symbols != 0
        ngram_ids += lagged_symbols * in_word * NUM_SYMBOLS**lag
    counts = np.bincount(
        ngram_ids,
        letters.per_value(np.bincount(chunk_indices.values)),
        NUM_SYMBOLS**NGRAM_ORDER,
    )
    counts[0] = 0
    return counts
