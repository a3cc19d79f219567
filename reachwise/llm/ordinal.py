"""Cumulative-link regression: ``P(grade >= g) = sigmoid(score - thresholds[g - 1])``."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_L1_PENALTY = 0.3
_L2_PENALTY = 0.1
_ENTRIES_PER_BATCH = 2**18

# A feature is selected only if its correlation with the grade exceeds this many standard errors,
# either across all examples or across the examples of two adjacent grades.
_MIN_SIGNIFICANCE = 3.5
_MIN_ADJACENT_SIGNIFICANCE = 4.8


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows, in coordinate (COO) format and sorted by row."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row."""
        return np.bincount(self.row, weights[self.column] * self.value, self.count)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the weighted sum of each column, batching to avoid large temporary arrays."""
        sums = np.zeros(num_columns)
        for start in range(0, len(self.row), _ENTRIES_PER_BATCH):
            row, column, value = (
                array[start : start + _ENTRIES_PER_BATCH] for array in self[1:]
            )
            sums += np.bincount(column, row_weights[row] * value, num_columns)
        return sums


def fit(
    features: SparseRows, grades: np.ndarray, num_features: int, max_grade: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximise the penalised likelihood.

    Thresholds are parameterised as the first threshold and log gaps, which keeps them ordered. Adam
    optimises all parameters jointly, so weights of rare words converge as fast as frequent ones.
    """
    selected = _select_significant_features(features, grades, num_features)
    mask = selected[features.column]
    num_selected = int(selected.sum())
    columns = (np.cumsum(selected) - 1)[features.column[mask]]
    features = SparseRows(
        features.count, features.row[mask], columns, features.value[mask]
    )

    parameters, moment1, moment2 = np.zeros((3, num_selected + max_grade))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient(parameters, features, grades, max_grade)
        grad[:num_selected] += _L1_PENALTY * np.sign(parameters[:num_selected])
        grad[:num_selected] += _L2_PENALTY * parameters[:num_selected]
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-6)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    weights = np.zeros(num_features, np.float32)
    weights[selected] = parameters[:num_selected]
    return weights, decode_thresholds(parameters[num_selected:])


def decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Return ascending thresholds from the first threshold and the logarithms of the gaps."""
    return np.cumsum(np.append(raw_thresholds[0], np.exp(raw_thresholds[1:])))


def gradient(
    parameters: np.ndarray, features: SparseRows, grades: np.ndarray, max_grade: int
) -> np.ndarray:
    """Return the negative log-likelihood gradient: weights, then unconstrained thresholds."""
    weights = parameters[:-max_grade]
    raw_thresholds = parameters[-max_grade:]
    bounds = np.concatenate([[-np.inf], decode_thresholds(raw_thresholds), [np.inf]])
    scores = features.times(weights)
    lower = bounds[grades]
    upper = bounds[grades + 1]
    # P(grade) = sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper))
    p_below = _sigmoid(lower - scores)
    p_above = _sigmoid(scores - upper)
    gap_term = 1 / np.expm1(np.clip(upper - lower, 1e-9, 50))
    grad_bounds = np.bincount(grades, p_below + gap_term, max_grade + 2)
    grad_bounds -= np.bincount(grades + 1, p_above + gap_term, max_grade + 2)
    grad_raw = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
        1, np.exp(raw_thresholds[1:])
    )
    return np.append(
        features.transposed_times(p_above - p_below, len(weights)), grad_raw
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _select_significant_features(
    features: SparseRows, grades: np.ndarray, num_features: int
) -> np.ndarray:
    squares = features._replace(value=features.value**2)

    def is_significant(mask: np.ndarray, min_z_score: float) -> np.ndarray:
        sums = features.transposed_times(mask, num_features)
        sum_sq_deviations = (
            squares.transposed_times(mask, num_features) - sums**2 / mask.sum()
        )
        covariance = features.transposed_times(
            mask * (grades - grades[mask].mean()), num_features
        )
        return (
            covariance**2
            > min_z_score**2 * sum_sq_deviations * grades[mask].var() + 1e-9
        )

    selected = is_significant(np.ones(len(grades), bool), _MIN_SIGNIFICANCE)
    for adjacent_grades in pairwise(np.unique(grades)):
        selected |= is_significant(
            np.isin(grades, adjacent_grades), _MIN_ADJACENT_SIGNIFICANCE
        )
    return selected
