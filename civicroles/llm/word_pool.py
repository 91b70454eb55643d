"""Estimate the probability that several individually mild words make a text toxic in combination.

A word's strength is the log of its toxic-to-clean count ratio relative to a minimum ratio. A logistic
regression combines the top-k word strengths of each text. Training uses leave-one-out word counts
to avoid target leakage, so that the weights generalise to unseen texts.
"""

from dataclasses import dataclass

import numpy as np

from civicroles.llm.ragged import Ragged

POOLED_WORDS = 3
# Additive smoothing for each word's count in clean examples.
CLEAN_PSEUDOCOUNT = 2
L2_PENALTY = 0.1
NEWTON_STEPS = 30


@dataclass(frozen=True)
class WordCounts:
    """Document frequencies in toxic and clean examples, indexed by word id."""

    in_toxic: np.ndarray
    in_clean: np.ndarray
    min_toxic: int
    min_ratio: float
    """Strength is 0 if a word's toxic count is below ``min_toxic`` or its toxic-to-clean ratio is at most this."""
    usual_length: float

    def strongest(
        self, word_ids: Ragged, lengths: np.ndarray, training_label: int | None = None
    ) -> np.ndarray:
        """Return the top ``POOLED_WORDS`` word strengths for each text, padded with zeros.

        Longer texts are proportionally more likely to contain any word, so above-average lengths are penalised.
        For texts included in the counts, pass their label as ``training_label`` to use leave-one-out counts.
        """
        toxic_counts = self.in_toxic[word_ids.values] - (training_label == 1)
        clean_counts = self.in_clean[word_ids.values] - (training_label == 0)
        length_penalty = word_ids.per_value(np.maximum(lengths / self.usual_length, 1))
        count_thresholds = (
            (clean_counts + CLEAN_PSEUDOCOUNT) * self.min_ratio * length_penalty
        )
        strengths = np.log(np.maximum(toxic_counts / count_thresholds, 1)) * (
            toxic_counts >= self.min_toxic
        )

        row_indices = word_ids.per_value(np.arange(len(word_ids)))
        sorted_strengths = strengths[np.lexsort((-strengths, row_indices))]
        ranks = np.arange(len(row_indices)) - word_ids.offsets[row_indices]
        top_strengths = np.zeros((len(word_ids), POOLED_WORDS))
        is_top_k = ranks < POOLED_WORDS
        top_strengths[row_indices[is_top_k], ranks[is_top_k]] = sorted_strengths[
            is_top_k
        ]
        return top_strengths


def fit_logistic_regression(
    toxic_strengths: np.ndarray, clean_strengths: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method; return the bias followed by the weights."""
    design_matrix = np.insert(
        np.vstack([toxic_strengths, clean_strengths]), 0, 1, axis=1
    )
    labels = np.arange(len(design_matrix)) < len(toxic_strengths)
    weights = np.zeros(1 + POOLED_WORDS)
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + L2_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - L2_PENALTY * weights
        )
    return weights


def predict_probabilities(strengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the toxicity probability for each row of strengths, or 0 if the row is all zeros."""
    return _sigmoid(weights[0] + (strengths * weights[1:]).sum(axis=1)) * strengths.any(
        axis=1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
