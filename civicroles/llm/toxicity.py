"""Toxicity scoring for deobfuscated text.

Features are hashes of words, all word prefixes (regardless of length or script), word bigrams and character
n-grams. A few features can make a text of any length toxic, so the scorer is a noisy-OR model: each feature
present has an independent probability of making the text toxic. These probabilities are fitted jointly by
expectation maximisation (EM), with a sparsity prior that prunes features explaining very few examples.
Words that are toxic only in combination are scored by ``word_pool``; the final score is the higher of the two.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, octet_length

from civicroles.llm.corpus import Columns, aggregate_counts, map_batches, map_texts
from civicroles.llm.deobfuscation import Deobfuscator, learn_letter_costs, restore
from civicroles.llm.labelled import MAX_TRAINING_ROWS, sample_training_data
from civicroles.llm.ragged import Ragged, expand_ranges
from civicroles.llm.word_pool import (
    POOLED_WORDS,
    WordCounts,
    fit_logistic_regression,
    predict_probabilities,
)
from civicroles.session import checkpoint

THRESHOLD = 0.5
# The default n-gram size, the size for scripts written without spaces, and their first code point (Thai).
NGRAM, DENSE_NGRAM, FIRST_DENSE = 5, 2, 0x0E00
# Feature selection thresholds: minimum number of toxic examples and minimum lift over clean examples.
MIN_EXAMPLES, MIN_LIFT = 3, 3
# Sparsity prior, subtracted from each feature's expected count.
SPARSITY = 0.5
# False negatives cost more than false positives, so clean examples are down-weighted.
CLEAN_WEIGHT = 0.4
STEPS = 300
ROWS_PER_TASK = 2_500

# Fibonacci hashing: multiplying by an odd number near 2^64 / golden ratio mixes all bits into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPARE_BITS = 5
# The low bits of a hash encode the feature type, which sets its initial probability. This favours whole
# words over their substrings, and prefixes over the n-grams that overlap them.
_KIND, _PART, _BEGINNING, _WHOLE_WORD = np.uint64([3, 0, 1, 2])
_INITIAL_PROBABILITIES = np.array([0.0001, 0.01, 0.02])
_NON_LETTER_TO_SPACE = np.frombuffer(
    re.sub(rb"[^A-Za-z\x80-\xff]", b" ", bytes(range(256))), np.uint8
)

HashedFeatures = tuple[tuple[Ragged, ...], Ragged, Ragged]


@dataclass(frozen=True)
class ToxicityModel:
    """A character language model and a noisy-OR model: sorted feature hashes, their probabilities and a leak term."""

    letter_costs: np.ndarray
    features: np.ndarray
    chances: np.ndarray
    leak: float
    words: np.ndarray
    """Sorted hashes of the vocabulary for the pooled-word model (``word_counts`` and ``word_weights``)."""
    word_counts: WordCounts
    word_weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "toxic",
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "ToxicityModel":
        """Fit the language model on all texts and the classifiers on a labelled sample of at most ``max_rows``.

        Examples are deduplicated. If there are no toxic examples, every score is 0.
        """
        letter_costs = learn_letter_costs(docs)
        sample = sample_training_data(docs, labels, column, max_rows)
        deduplicated = sample.groupBy("text", "label").agg(
            F.min("doc_id").alias("doc_id")
        )
        examples = deduplicated.repartition(
            sample.count() // ROWS_PER_TASK + 1, "doc_id"
        )
        toxic, clean = (
            checkpoint(restore(examples.filter(col("label") == label), letter_costs))
            for label in (1, 0)
        )
        n_toxic, n_clean = toxic.count(), clean.count()

        frequent, toxic_counts = _select_frequent_features(toxic)
        n_features = len(frequent.hashes)
        clean_counts = aggregate_counts(
            clean,
            lambda texts: np.bincount(
                frequent.found_in(texts).values, minlength=n_features
            ),
            n_features,
        )
        is_candidate = toxic_counts * n_clean >= MIN_LIFT * clean_counts * n_toxic
        candidates = FeatureSet(frequent.hashes[is_candidate])
        matches = map_texts(
            toxic,
            lambda texts: {"found": candidates.found_in(texts).to_lists()},
            "found array<int>",
        )
        weighted_counts = (toxic_counts + CLEAN_WEIGHT * clean_counts)[is_candidate]
        probs, leak = fit_noisy_or(
            candidates.hashes,
            *_collect_list_columns(matches),
            weighted_counts,
            n_toxic + CLEAN_WEIGHT * n_clean,
        )
        features, probs = FeatureSet(candidates.hashes[probs > 0]), probs[probs > 0]

        is_word = is_candidate & (frequent.hashes & _KIND == _WHOLE_WORD)
        words = FeatureSet(frequent.hashes[is_word])
        min_ratio = MIN_LIFT * max(n_toxic, 1) / max(n_clean, 1)
        mean_length = toxic.union(clean).agg(avg(octet_length("text"))).first()[0] or 1
        counts = WordCounts(
            toxic_counts[is_word],
            clean_counts[is_word],
            MIN_EXAMPLES,
            min_ratio,
            mean_length,
        )
        class_features = _extract_example_features(
            toxic, 1, features, words, counts
        ), _extract_example_features(clean, 0, features, words, counts)
        weights = fit_logistic_regression(
            *(strengths for _, strengths in class_features)
        )

        # Cap each feature's probability at its smoothed precision on examples the pooled-word model does not flag.
        unflagged_toxic_counts, unflagged_clean_counts = (
            np.bincount(
                feature_ids.values,
                feature_ids.per_value(
                    predict_probabilities(strengths, weights) < THRESHOLD
                ),
                len(probs),
            )
            for feature_ids, strengths in class_features
        )
        probs = np.minimum(
            probs,
            (unflagged_toxic_counts + probs)
            / (unflagged_toxic_counts + unflagged_clean_counts + 1),
        )
        return cls(
            letter_costs, features.hashes, probs, leak, words.hashes, counts, weights
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 based only on the deobfuscated text.

        Null and empty texts score ``leak``, long texts are not truncated, and identical texts get identical
        scores. Every input row is scored, including duplicates, regardless of its id or other columns.
        """
        deobfuscator = Deobfuscator(self.letter_costs)
        features = FeatureSet(self.features)
        words = FeatureSet(self.words)

        def score_batch(texts: pa.Array) -> Columns:
            deobfuscated = deobfuscator.restore(texts)
            hashed = extract_hashed_features(deobfuscated)
            noisy_or_scores = _noisy_or(features.among(hashed), self.chances, self.leak)
            strengths = self.word_counts.strongest(
                words.among_words(hashed), pc.binary_length(deobfuscated).to_numpy()
            )
            return {
                "score": np.maximum(
                    noisy_or_scores, predict_probabilities(strengths, self.word_weights)
                )
            }

        return map_texts(docs, score_batch, "score double")


@dataclass(frozen=True)
class FeatureSet:
    """A feature vocabulary in which each feature's id is its index in the sorted ``hashes``."""

    hashes: np.ndarray

    def found_in(self, texts: pa.Array) -> Ragged:
        """Return the sorted ids of the features present in each text."""
        return self.among(extract_hashed_features(texts))

    def among(self, hashed: HashedFeatures) -> Ragged:
        """Like ``found_in``, but takes the precomputed output of ``extract_hashed_features``."""
        word_features, word_ids, bigrams = hashed
        return _feature_ids_per_text(
            [*map(self._numbered, word_features)], word_ids, self._numbered(bigrams)
        )

    def among_words(self, hashed: HashedFeatures) -> Ragged:
        """A faster version of ``among`` for feature sets that contain only whole words."""
        (whole_words, *_), word_ids, _ = hashed
        return _feature_ids_per_text([self._numbered(whole_words)], word_ids)

    def _numbered(self, hashes: Ragged) -> Ragged:
        positions = np.flatnonzero(self._top_bits[self._tops(hashes.values)])
        feature_ids = (
            pc.index_in(hashes.values[positions], pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        return Ragged(
            feature_ids[feature_ids >= 0],
            np.searchsorted(positions[feature_ids >= 0], hashes.offsets),
        )

    @cached_property
    def _top_bits(self) -> np.ndarray:
        """A prefilter on the high bits that rejects most non-matching hashes in one lookup."""
        is_used = np.zeros(2 ** (len(self.hashes).bit_length() + _SPARE_BITS), bool)
        is_used[self._tops(self.hashes)] = True
        return is_used

    def _tops(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - len(self.hashes).bit_length() - _SPARE_BITS).view(
            np.int64
        )


def extract_hashed_features(texts: pa.Array) -> HashedFeatures:
    """Return each distinct word's feature hashes by type, plus each text's word ids and bigram hashes."""
    vocabulary, word_ids = _tokenize_words(texts)
    code_points = Ragged.of_code_points(
        pc.binary_join_element_wise("<", vocabulary, ">", "")
    )
    word_starts = code_points.offsets[:-1]
    word_ends = code_points.offsets[1:]
    # A substring's polynomial hash is the difference of two prefix sums, divided by the power at its start.
    powers, inverses = _hash_multiplier_powers(len(code_points.values))
    prefix_sums = np.zeros(len(code_points.values) + NGRAM, np.uint64)
    np.cumsum(code_points.values * powers, out=prefix_sums[1 : len(powers) + 1])

    def hash_substrings(
        starts: np.ndarray, stops: np.ndarray, feature_type: np.uint64
    ) -> np.ndarray:
        return (prefix_sums[stops] - prefix_sums[starts]) * inverses[
            starts
        ] & ~_KIND | feature_type

    # Use proper prefixes only: a stem may be harmless on its own but toxic in compounds.
    prefix_word_ids, stops = expand_ranges(word_starts + 2, word_ends - 1)
    prefixes = Ragged.of_lengths(
        hash_substrings(word_starts[prefix_word_ids], stops, _BEGINNING),
        code_points.lengths - 3,
    )
    stops = np.arange(len(powers)) + np.where(
        code_points.values >= FIRST_DENSE, DENSE_NGRAM, NGRAM
    )
    starts = np.flatnonzero(stops <= code_points.per_value(word_ends))
    ngrams = Ragged(
        hash_substrings(starts, stops[starts], _PART),
        np.searchsorted(starts, code_points.offsets),
    )
    word_hashes = hash_substrings(word_starts, word_ends, _WHOLE_WORD)

    current = word_hashes[word_ids.values]
    previous = np.roll(current ^ current >> 32, 1)
    previous[word_ids.offsets[:-1][word_ids.lengths > 0]] = 0
    word_features = (
        Ragged(word_hashes, np.arange(len(word_hashes) + 1)),
        prefixes,
        ngrams,
    )
    return (
        word_features,
        word_ids,
        word_ids.with_values(
            (previous * _HASH_MULTIPLIER + current) * _HASH_MULTIPLIER & ~_KIND | _PART
        ),
    )


def fit_noisy_or(
    hashes: np.ndarray,
    toxic_features: Ragged,
    weighted_counts: np.ndarray,
    total_weight: float,
) -> tuple[np.ndarray, float]:
    """Fit feature probabilities and the leak from the toxic examples' features and their counts over all examples.

    Each EM step estimates how many toxic examples each feature explains. The sparsity prior is ramped up
    gradually so that one of a group of redundant features is retained instead of all being pruned.
    """
    probs = _INITIAL_PROBABILITIES[hashes & _KIND]
    leak = len(toxic_features) / (total_weight + 1)
    for discount in SPARSITY * np.minimum(np.linspace(0, 1.25, STEPS), 1) ** 4:
        inverse_likelihoods = 1 / _noisy_or(toxic_features, probs, leak)
        expected_counts = probs * np.bincount(
            toxic_features.values,
            toxic_features.per_value(inverse_likelihoods),
            len(probs),
        )
        probs = np.maximum(expected_counts - discount, 0) / (weighted_counts + 1)
        leak = (leak * inverse_likelihoods.sum() + bool(len(toxic_features)) / 2) / (
            total_weight + 1
        )
        is_retained = probs[toxic_features.values] > 0
        toxic_features = Ragged.of_lengths(
            toxic_features.values[is_retained],
            toxic_features.with_values(is_retained).sums(),
        )
    return probs, float(leak)


def _select_frequent_features(toxic: DataFrame) -> tuple[FeatureSet, np.ndarray]:
    """Return the features present in at least ``MIN_EXAMPLES`` texts, with their document frequencies."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            word_features, word_ids, bigrams = extract_hashed_features(batch["text"])
            feature_groups = *word_features, bigrams
            encoded = pa.array(
                np.concatenate([group.values for group in feature_groups]).view(
                    np.int64
                )
            ).dictionary_encode()
            feature_ids = np.split(
                encoded.indices.to_numpy(),
                np.cumsum([len(group.values) for group in word_features]),
            )
            *word_features, bigrams = map(
                Ragged.with_values, feature_groups, feature_ids
            )
            yield {
                "hash": encoded.dictionary,
                "n": np.bincount(
                    _feature_ids_per_text(word_features, word_ids, bigrams).values
                ),
            }

    counts = (
        map_batches(toxic, count_features, "hash long, n long")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
    )
    frequent = counts.filter(col("n") >= MIN_EXAMPLES).toArrow()
    hashes = frequent["hash"].to_numpy().view(np.uint64)
    return FeatureSet(np.sort(hashes)), frequent["n"].to_numpy()[np.argsort(hashes)]


def _extract_example_features(
    examples: DataFrame,
    label: int,
    features: FeatureSet,
    words: FeatureSet,
    counts: WordCounts,
) -> tuple[Ragged, np.ndarray]:
    """Return the matching feature ids and top word strengths per example. All examples must have ``label``."""

    def featurize_batch(texts: pa.Array) -> Columns:
        hashed = extract_hashed_features(texts)
        strengths = counts.strongest(
            words.among_words(hashed), pc.binary_length(texts).to_numpy(), label
        )
        return {
            "found": features.among(hashed).to_lists(),
            "strengths": strengths.tolist(),
        }

    feature_ids, strengths = _collect_list_columns(
        map_texts(
            examples, featurize_batch, "found array<int>, strengths array<double>"
        )
    )
    return feature_ids, strengths.values.reshape(-1, POOLED_WORDS)


def _collect_list_columns(examples: DataFrame) -> list[Ragged]:
    """Collect the list columns to the driver as ragged arrays, ordered by ``doc_id``."""
    columns = examples.toArrow().sort_by("doc_id").drop_columns("doc_id").columns
    return [
        Ragged.of_lengths(
            pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()
        )
        for column in columns
    ]


def _feature_ids_per_text(
    word_features: list[Ragged], word_ids: Ragged, *bigrams: Ragged
) -> Ragged:
    """Return the distinct feature ids of each text's words and bigrams. Most words match no feature."""
    positions = np.flatnonzero(
        (sum(group.lengths for group in word_features) > 0)[word_ids.values]
    )
    word_ids = _union_per_row(
        Ragged(word_ids.values[positions], np.searchsorted(positions, word_ids.offsets))
    )
    return _union_per_row(*map(word_ids.expand, word_features), *bigrams)


def _union_per_row(*arrays: Ragged) -> Ragged:
    """Return the row-wise union of the arrays, sorted and deduplicated."""
    packed = np.concatenate(
        [
            array.per_value(np.arange(len(array)) << 32) | array.values
            for array in arrays
        ]
    )
    packed.sort()
    packed = packed[np.append(True, packed[1:] != packed[:-1])[: len(packed)]]
    return Ragged(
        packed.astype(np.int32),
        np.searchsorted(packed, np.arange(len(arrays[0]) + 1) << 32),
    )


def _noisy_or(feature_ids: Ragged, probs: np.ndarray, leak: float) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(
        feature_ids.with_values(np.log1p(-probs)[feature_ids.values]).sums()
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct words (runs of letters) and each text's word ids. A lookup table speeds up ASCII handling."""
    text_bytes = Ragged.of_bytes(texts)
    normalized = (
        text_bytes.with_values(_NON_LETTER_TO_SPACE.take(text_bytes.values))
        .to_strings()
        .cast(pa.string())
    )
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(normalized, r"[^\pL\pM ]+", " ")
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    lengths = Ragged.of_lengths(is_word, pc.list_value_length(tokens).to_numpy()).sums()
    return encoded.dictionary, Ragged.of_lengths(encoded.indices.to_numpy(), lengths)


def _hash_multiplier_powers(count: int) -> Iterator[np.ndarray]:
    """Yield powers 1 to ``count`` of the hash multiplier, then powers 0 to ``count - 1`` of its modular inverse."""
    yield np.cumprod(np.broadcast_to(_HASH_MULTIPLIER, count))
    yield np.cumprod(
        np.broadcast_to(np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64)), count)
    ) * _HASH_MULTIPLIER
