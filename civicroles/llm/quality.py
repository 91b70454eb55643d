"""A fastText-style quality classifier using subword embeddings (Joulin, Grave, Bojanowski and Mikolov, EACL 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. Each document is
represented by the mean of its embeddings, which a softmax layer maps to two class probabilities.
Each task trains a model by stochastic gradient descent on one shard of the labelled sample, and the
models' logits are averaged. Scoring reads each text once and requires no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from civicroles.llm.corpus import (
    WHITE_SPACE,
    split_batches_by_size,
    split_distinct_chunks,
    is_white_space,
    map_texts,
    map_texts_with_rows,
)
from civicroles.llm.labelled import MAX_TRAINING_ROWS, sample_training_data
from civicroles.llm.ragged import Ragged

THRESHOLD = 0.3
BUCKET_BITS = 18
EMBEDDING_DIM = 8
NGRAM_SIZES = (3, 4, 5)
# A word contributes about a dozen character n-grams but only one bigram, so bigrams are upweighted.
BIGRAM_WEIGHT = 4
ROWS_PER_SHARD = 2_500
STEPS = 10_000
LEARNING_RATE = 1.0
# The bias has full weight in every document and would oscillate at the regular learning rate.
BIAS_LEARNING_RATE = 0.01

# Fibonacci hashing: multiplying by an odd number near 2^64 / golden ratio mixes all bits into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """A classifier with its linear output layer folded into the embeddings, giving one row of ``logits`` per class."""

    logits: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityModel":
        """Train on up to ``max_rows`` documents from ``sample_training_data``. With no data, every score is 0.5."""
        sample = sample_training_data(docs, labels, column, max_rows)
        num_shards = math.ceil(sample.count() / ROWS_PER_SHARD)
        if not num_shards:
            return cls(
                np.zeros((2, 2**BUCKET_BITS), np.float32), np.zeros(2, np.float32)
            )
        sharded = sample.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
        # Repartition explicitly so that Spark does not coalesce these small groups into one task.
        shard_weights = (
            sharded.repartition(4 * num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(_train_shard, "weights binary")
        )
        weights = np.mean(
            [
                np.frombuffer(row.weights, np.float32)
                for row in sorted(shard_weights.collect())
            ],
            axis=0,
        )
        return cls(weights[2:].reshape(2, -1), weights[:2])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 given only the text.

        Null and empty texts are scored by the bias alone, long texts are not truncated, and identical
        texts get identical scores. Every row is scored, including duplicates, regardless of its id or
        other columns.
        """
        return map_texts(
            docs, lambda texts: {"score": self.probabilities(texts)}, "score double"
        )

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``, preserving all columns."""
        return (
            map_texts_with_rows(
                docs, lambda texts: {"score": self.probabilities(texts)}, "score double"
            )
            .filter(col("score") >= threshold)
            .select("row.*")
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a batch."""
        subwords, words, bigrams = _extract_features(texts)
        feature_counts = np.maximum(
            words.with_values(subwords.lengths[words.values] + BIGRAM_WEIGHT).sums(), 1
        )

        def average_logits(logits: np.ndarray) -> np.ndarray:
            word_logits = subwords.with_values(logits[subwords.values]).sums()
            return (
                words.with_values(
                    word_logits[words.values] + BIGRAM_WEIGHT * logits[bigrams.values]
                ).sums()
                / feature_counts
            )

        return _softmax(
            np.array([*map(average_logits, self.logits)]) + self.bias[:, None]
        )[1]


def _extract_features(texts: pa.Array) -> tuple[Ragged, Ragged, Ragged]:
    """Return subword buckets per distinct word, word indices per text, and bigram buckets per text."""
    chunks, words = split_distinct_chunks(texts, _find_word_starts)
    trimmed_words = pc.ascii_trim(chunks.cast(pa.string()), WHITE_SPACE)
    chars = Ragged.of_code_points(
        pc.binary_join_element_wise("<", trimmed_words, ">", "")
    )
    code_points = chars.values.astype(np.uint64)
    remaining_chars = chars.per_value(chars.offsets[1:]) - np.arange(len(code_points))
    powers = np.cumprod(np.full(remaining_chars.max(initial=0), _HASH_MULTIPLIER))
    word_hashes = np.add.reduceat(
        code_points * powers[remaining_chars - 1], chars.offsets[:-1]
    )

    ngrams = []
    rolling_hash = np.zeros_like(code_points)
    for size in range(1, max(NGRAM_SIZES) + 1):
        rolling_hash = (
            rolling_hash + np.roll(code_points, 1 - size)
        ) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            ngrams.append(_hash_to_bucket(rolling_hash))
    ngrams = np.column_stack(ngrams)
    in_word = remaining_chars[:, None] >= NGRAM_SIZES
    # No n-gram starts at a word's last character, so reuse that slot for the whole-word feature.
    ngrams[chars.offsets[1:] - 1, 0], in_word[chars.offsets[1:] - 1, 0] = (
        _hash_to_bucket(word_hashes),
        True,
    )
    subwords = Ragged.of_lengths(
        ngrams[in_word], chars.with_values(in_word.sum(axis=1)).sums()
    )

    current_hashes = word_hashes[words.values]
    previous_hashes = np.roll(current_hashes, 1)
    previous_hashes[words.offsets[:-1][words.lengths > 0]] = 0
    # The hash difference distinguishes bigrams but maps all immediately repeated words to one bucket,
    # so repetition is learned as a single feature.
    return (
        subwords,
        words,
        words.with_values(_hash_to_bucket(current_hashes - previous_hashes)),
    )


def _find_word_starts(texts: Ragged) -> np.ndarray:
    is_space = is_white_space(texts.values)
    return ~is_space & np.roll(is_space, 1)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 64 - BUCKET_BITS).astype(
        np.int32
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _build_feature_bags(shard: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each document's distinct feature buckets and their normalised weights."""
    bags = []
    for batch in split_batches_by_size(shard.to_batches()):
        subwords, words, bigrams = _extract_features(batch["text"])
        for row in range(len(words)):
            features = np.append(
                subwords.take(words[row]).values, bigrams[row].repeat(BIGRAM_WEIGHT)
            )
            buckets, counts = np.unique(features, return_counts=True)
            bags.append((buckets, (counts / max(counts.sum(), 1)).astype(np.float32)))
    return bags


def _train_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("doc_id")
    bags = _build_feature_bags(shard)
    targets = np.eye(2, dtype=np.float32)[shard["label"].to_numpy()]
    rng = np.random.default_rng(0)
    # Zero-initialise the embeddings so that features unseen in training contribute nothing.
    embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output_weights = rng.standard_normal((2, EMBEDDING_DIM), np.float32)
    bias = np.zeros(2, np.float32)
    shuffled_rows = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(math.ceil(STEPS / len(bags)))]
    )
    for learning_rate, row in zip(
        np.linspace(LEARNING_RATE, 0, len(shuffled_rows), dtype=np.float32),
        shuffled_rows,
    ):
        buckets, feature_weights = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        hidden = feature_weights @ vectors
        scaled_error = learning_rate * (
            targets[row] - _softmax(output_weights @ hidden + bias)
        )
        embeddings[buckets] = (
            vectors
            + feature_weights[:, None] @ (scaled_error @ output_weights)[None, :]
        )
        output_weights += np.outer(scaled_error, hidden)
        bias += scaled_error * BIAS_LEARNING_RATE
    return pa.table(
        {"weights": [np.append(bias, output_weights @ embeddings.T).tobytes()]}
    )
