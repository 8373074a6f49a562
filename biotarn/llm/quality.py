"""Document quality scoring with a factorisation machine (Rendle, 2010).

Features are hashed word counts, structural text statistics and optional metadata. Each pairwise
interaction is the dot product of two low-rank factor vectors, so the model can learn, for example,
that a high symbol ratio is normal in a short text but signals low quality in a long one. The pairwise
term is computed as (square of sums - sum of squares) / 2, which is linear in the number of features.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from biotarn.llm.corpus import text_bytes, iter_word_chunks
from biotarn.llm.training import Adam, get_valid_labels, sample_texts, sigmoid
from biotarn.runtime.tasks import map_rows, rows_of, score_column

WORD_BUCKETS = 1024

_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\n",
        ".",
        ",;:",
        "!?",
    )
] + [
    [byte for byte in string.punctuation.encode() if byte not in b".,;:!?"],
    list(range(128, 256)),
]
# Each statistic is binarised at these quantiles of the training sample, so its scale does not matter.
_QUANTILES = (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.975, 0.99)
_BATCH_SIZE = 128


def extract_features(data: bytes, *metadata) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised hashed word vector and the statistics of a full text.

    Numeric metadata is appended to the statistics, with null as -inf. String metadata is hashed like words.
    """
    hashed_features = np.zeros(WORD_BUCKETS)
    n_distinct = n_adjacent_repeats = n_short = 0
    for words in iter_word_chunks(data.lower()):
        word_counts = Counter(words)
        frequencies = np.fromiter(word_counts.values(), np.int64)
        buckets = (
            np.fromiter(map(xxh3_64_intdigest, word_counts), np.uint64) % WORD_BUCKETS
        )
        hashed_features += np.bincount(
            buckets.view(np.int64), frequencies, WORD_BUCKETS
        )
        n_distinct += len(word_counts)
        n_adjacent_repeats += sum(map(eq, words, words[1:]))
        n_short += frequencies[np.fromiter(map(len, word_counts), np.int64) <= 3].sum()
    n_words = max(hashed_features.sum(), 1)
    n_bytes = max(len(data), 1)
    lines = data.splitlines() or [b""]
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    statistics = [
        n_words,
        n_words / len(lines),
        len(set(lines)) / len(lines),
        *(
            count / n_words
            for count in (
                n_bytes,
                n_distinct,
                n_adjacent_repeats,
                n_short,
                hashed_features.max(),
            )
        ),
        *(byte_counts[byte_class].sum() / n_bytes for byte_class in _BYTE_CLASSES),
    ]
    hashed_features = np.sqrt(hashed_features / n_words)
    for index, value in enumerate(metadata):
        if isinstance(value, str):
            hashed_features[
                xxh3_64_intdigest(value.encode(), index + 1) % WORD_BUCKETS
            ] += 1
        statistics.append(
            -math.inf if value is None or isinstance(value, str) else float(value)
        )
    return hashed_features.astype(np.float32), np.array(statistics, np.float32)


def _build_feature_vector(
    hashed_features: np.ndarray, statistics: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Append one indicator per threshold to the hashed features: ``<`` for quantiles below 0.5, otherwise ``>``."""
    values = statistics[..., np.newaxis]
    indicators = np.where(
        np.array(_QUANTILES) < 0.5, values < thresholds, values > thresholds
    )
    return np.concatenate(
        [hashed_features, indicators.reshape(*hashed_features.shape[:-1], -1)], axis=-1
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """Model log odds as ``bias + weights . x + sum over i < j of (factors[i] . factors[j]) x[i] x[j]``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(
        self, values: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the log odds for each row of ``values``. For sparse input, pass the feature ``indices``."""
        factors = self.factors[indices]
        interactions = ((values @ factors) ** 2 - values**2 @ factors**2).sum(
            axis=-1
        ) / 2
        return self.bias + values @ self.weights[indices] + interactions

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, rank: int, steps: int = 2000
    ) -> FactorisationMachine:
        """Minimise the logistic loss, with L2 regularisation inversely proportional to the number of examples."""
        rng = np.random.default_rng(0)
        n_examples, n_features = features.shape
        factors = rng.normal(0, 0.02, (n_features, rank)).astype(np.float32)
        model = cls(np.zeros((), np.float32), np.zeros(n_features, np.float32), factors)
        optimizer = Adam(model.bias, model.weights, factors)
        l2_penalty = 1 / n_examples
        for step in range(steps):
            batch_indices = rng.integers(n_examples, size=_BATCH_SIZE)
            batch = features[batch_indices]
            errors = (
                sigmoid(model.margins(batch)) - labels[batch_indices]
            ) / _BATCH_SIZE
            factor_grad = (
                batch.T @ (errors[:, None] * (batch @ factors))
                - (errors @ batch**2)[:, None] * factors
            )
            weight_grad = errors @ batch + l2_penalty * model.weights
            optimizer.step(
                0.02 * (1 - step / steps),
                errors.sum(),
                weight_grad,
                factor_grad + 8 * l2_penalty * factors,
            )
        return model


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its ``metadata`` column names and quantile thresholds (``cuts``)."""

    metadata: tuple[str, ...]
    cuts: np.ndarray
    machine: FactorisationMachine

    def score_text(self, data: bytes, *metadata) -> float:
        """Return the probability that a UTF-8 encoded text is high quality."""
        features = _build_feature_vector(*extract_features(data, *metadata), self.cuts)
        indices = np.flatnonzero(features)
        return float(
            sigmoid(self.machine.margins(features[indices].astype(np.float64), indices))
        )

    def score(self) -> Column:
        """Apply :meth:`score_text` to each row, using only its full ``text`` (null as empty) and metadata."""
        return score_column(self.score_text, text_bytes(), *map(F.col, self.metadata))


def _build_example(label: int, data: bytes, *metadata) -> Iterator[tuple]:
    yield label, *extract_features(data, *metadata)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = 10_000,
) -> QualityModel:
    """Train on the ``quality`` column of ``labels``, using a hash-based sample of up to ``max_examples`` documents.

    ``metadata`` lists numeric or string columns of ``documents`` to use as extra features; they may
    contain nulls. Null labels, null ids and labels with no matching document are ignored, and duplicate
    rows count once. With no training examples, every text scores 0.5.
    """
    sample = sample_texts(
        documents, get_valid_labels(labels, "quality"), max_examples, metadata
    )
    inputs = sample.select(
        "label", text_bytes(), *[f"metadata_{index}" for index in range(len(metadata))]
    )
    examples = map_rows(
        inputs,
        _build_example,
        "label int, hashed array<float>, statistics array<float>",
    )
    rows = sorted(
        rows_of(examples.toArrow()),
        key=lambda row: (row[2].tobytes(), row[1].tobytes(), row[0]),
    )
    if not rows:
        hashed_features, statistics = extract_features(b"", *[None] * len(metadata))
        thresholds = np.zeros((len(statistics), len(_QUANTILES)))
        zeros = np.zeros((len(hashed_features) + thresholds.size, rank))
        return QualityModel(
            tuple(metadata),
            thresholds,
            FactorisationMachine(np.zeros(()), zeros[:, 0], zeros),
        )
    targets, hashed_features, statistics = (
        np.array(column, np.float32) for column in zip(*rows)
    )
    thresholds = np.quantile(
        np.nan_to_num(statistics), _QUANTILES, axis=0, method="nearest"
    ).T
    model = FactorisationMachine.fit(
        _build_feature_vector(hashed_features, statistics, thresholds), targets, rank
    )
    return QualityModel(tuple(metadata), thresholds, model)
