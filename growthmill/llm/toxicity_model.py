"""Sparse logistic regression model of toxicity over hashed unigrams, stems and bigrams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growthmill.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    ValueCounts,
    hash_words,
    read_leading_bytes,
    mix64,
    group_indices,
    split_words,
    sum_by_group,
    count_values,
)

# Approximate a word's stem by its prefix, so the model generalises to word forms not seen in training.
STEM_BYTES = 6
FEATURES_PER_WORD = 3

# A feature's value is the square root of its count per UNIT_WORDS words. Shorter texts are treated as this length.
UNIT_WORDS = 100


class CsrMatrix(NamedTuple):
    """CSR matrix: row ``r`` holds ``values[bounds[r]:bounds[r + 1]]``, indexed by the same slice of ``columns``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return sum_by_group(self.values * weights[self.columns], self.bounds)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by ``row_weights``, giving the weighted sum of the rows."""
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.bounds)),
            n_columns,
        )


class ToxicityModel(NamedTuple):
    """Fitted model: ``features`` as ascending hashes, their ``weights``, and the log-odds intercept ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _logistic(
            self.bias + vectorise(texts, self.features).times(self.weights)
        )


def extract_text_features(texts: pa.Array) -> ValueCounts:
    """Count each text's hashed unigrams, stems and bigrams. The last word is paired with an end-of-text marker."""
    words = split_words(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
    hashes = hash_words(words)
    stems = mix64(
        read_leading_bytes(
            words.data, words.starts, np.minimum(words.ends - words.starts, STEM_BYTES)
        )
    )
    next_hashes = np.append(hashes, np.uint64(0))
    next_hashes[words.bounds] = 0
    bigrams = mix64(hashes) + next_hashes[1:]
    return count_values(
        np.column_stack([hashes, stems, bigrams]).ravel().view(np.int64),
        FEATURES_PER_WORD * words.bounds,
    )


def vectorise(texts: pa.Array, features: np.ndarray) -> CsrMatrix:
    """Build a sparse matrix with one row per text and one column per feature."""
    bags = extract_text_features(texts)
    columns = np.searchsorted(features, bags.values)
    matched = np.flatnonzero(
        (np.append(features, 0)[columns] == bags.values) & (columns < len(features))
    )
    bounds = np.searchsorted(matched, bags.bounds)
    length_norms = np.maximum(
        sum_by_group(bags.counts, bags.bounds) / FEATURES_PER_WORD / UNIT_WORDS, 1
    )
    return CsrMatrix(
        columns[matched],
        np.sqrt(bags.counts[matched] / length_norms[group_indices(bounds)]),
        bounds,
    )


def fit_weights(
    vectors: CsrMatrix,
    labels: np.ndarray,
    swap_deltas: CsrMatrix,
    prior_std: np.ndarray,
    fairness: float,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by minimising log loss with a Gaussian prior and a counterfactual penalty.

    Each row of ``swap_deltas`` is the change in a sentence's features when its identity terms are swapped. The penalty
    is the mean squared change in log-odds, weighted by ``fairness`` relative to the mean loss (Garg et al.,
    "Counterfactual Fairness in Text Classification through Robustness", 2019). The solver is accelerated gradient
    descent, with a safe step size for each weight derived from a diagonal bound on the Hessian.
    """
    n_features = len(prior_std)
    n_pairs = len(swap_deltas.bounds) - 1
    penalty_scale = 2 * fairness * len(labels) / max(n_pairs, 1)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        errors = _logistic(bias + vectors.times(weights)) - labels
        weight_grad = (
            vectors.transposed_times(errors, n_features) + weights / prior_std**2
        )
        weight_grad += penalty_scale * swap_deltas.transposed_times(
            swap_deltas.times(weights), n_features
        )
        # A pseudo-observation with label 0.1 keeps the bias finite when labels are missing or all the same.
        return np.append(weight_grad, errors.sum() + _logistic(bias) - 0.1)

    def bound_hessian(matrix: CsrMatrix, intercept: int) -> tuple[np.ndarray, float]:
        abs_matrix = matrix._replace(values=np.abs(matrix.values))
        row_sums = abs_matrix.times(np.ones(n_features)) + intercept
        return abs_matrix.transposed_times(row_sums, n_features), row_sums.sum()

    loss_bound, bias_bound = bound_hessian(vectors, 1)
    bound = np.append(
        loss_bound / 4
        + penalty_scale * bound_hessian(swap_deltas, 0)[0]
        + prior_std**-2,
        (bias_bound + 1) / 4,
    )
    params = lookahead = np.zeros(n_features + 1)
    for step in range(steps):
        updated = lookahead - compute_gradient(lookahead) / bound
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:-1], float(params[-1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
