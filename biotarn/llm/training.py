"""Shared classifier training utilities: deterministic, size-limited sampling and a minimal Adam optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.llm.corpus import text_or_empty
from biotarn.operators.joins import size_aware_lookup_join
from biotarn.runtime.scratch import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_texts(
    documents: DataFrame,
    candidates: DataFrame,
    max_rows: int,
    metadata: Sequence[str] = (),
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``candidates`` by hash and join each to a single ``text`` on ``doc_id``.

    The document's ``metadata`` columns are included as ``metadata_0``, ``metadata_1`` and so on.
    """
    eligible = candidates.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    # Prefilter by hash; otherwise every partition would send its top rows to the single task that applies the limit.
    prefiltered = eligible.filter(
        F.xxhash64("doc_id") / 2.0**64 + 0.5
        <= (2 * max_rows + 100) / max(eligible.count(), 1)
    )
    sample = materialize(
        prefiltered.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    metadata_cols = [
        F.col(name).alias(f"metadata_{index}") for index, name in enumerate(metadata)
    ]
    contents = documents.select(
        "doc_id",
        F.struct(text_or_empty().alias("text"), *metadata_cols).alias("content"),
    )
    joined = size_aware_lookup_join(contents, sample, "doc_id", "inner")
    return (
        joined.groupBy(*sample.columns)
        .agg(F.max("content").alias("content"))
        .select(*sample.columns, "content.*")
    )


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, ignoring values other than 0 and 1."""
    label = F.col(label_col).try_cast("int")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def sigmoid(margin):
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


class Adam:
    """Gradient descent with per-parameter step sizes (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, *parameters: np.ndarray):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        """Apply one descent step, changing each parameter by at most about ``learning_rate``."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, mean, mean_square, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            param -= step_size * mean / (np.sqrt(mean_square) + 1e-10)
