"""Shared training utilities for the text classifiers: bounded, balanced sampling and an optimizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1000
MAX_EXAMPLE_BYTES = 32_768

Weights = dict[str, np.ndarray]


def balanced_sample(
    df: DataFrame, label_col: str, key_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, balanced across labels as far as class sizes allow.

    Rows are sampled by a hash of ``key_col``, so the result doesn't depend on partitioning.
    Rows with a null label are excluded.
    """
    labeled_df = df.filter(F.col(label_col).isNotNull())
    counts_df = labeled_df.groupBy(label_col).count()
    class_counts = (
        counts_df.orderBy("count", label_col).limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"The column {label_col} has more than {MAX_CLASSES} values")
    if not class_counts:
        return labeled_df
    fractions, remaining = [], max_rows
    for i, (label, count) in enumerate(class_counts):
        quota = min(count, remaining / (len(class_counts) - i))
        fractions += [F.lit(label), F.lit(quota / count)]
        remaining -= quota
    scaled_hash = (
        F.pmod(F.xxhash64(key_col), F.lit(1 << 52))
        / (1 << 52)
        / F.create_map(*fractions)[F.col(label_col)]
    )
    return (
        labeled_df.filter(scaled_hash < 1)
        .distinct()
        .orderBy(scaled_hash, *df.columns)
        .limit(max_rows)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates weights in place."""

    def __init__(
        self, weights: Weights, decay: float = 0.0, epsilon: float = 1e-8
    ) -> None:
        self._weights = weights
        self._decay = decay
        self._epsilon = epsilon
        self._steps = 0
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step using the given gradients."""
        self._steps += 1
        for name, gradient in gradients.items():
            param = self._weights[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**self._steps)) + self._epsilon
            param -= learning_rate * (
                first_moment / (1 - 0.9**self._steps) / denom + self._decay * param
            )
