"""Toxicity scoring with a positive-unlabelled (PU) classifier.

Reports confirm some documents as toxic, but the rest are unreviewed. The unlabelled data contains a
known fraction of toxic documents, the class *prior*. The risk on the negative (non-toxic) class can
therefore be estimated as the risk on unlabelled text minus the prior times the risk on confirmed
positives. Overfitting drives this estimate below zero; non-negative PU learning (Kiryo et al., 2017)
corrects it with a gradient ascent step whenever that happens.

The model is linear in binary word and stem features (``cues``). Spark counts the features in the
sample and selects those associated with toxicity, NumPy fits the weights, and Spark scores each text.
Weights are non-negative, so padding a toxic text with harmless content cannot lower its score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.llm.corpus import text_bytes, text_or_empty, iter_word_chunks
from biotarn.llm.fingerprints import fingerprint_windows, fingerprint_words
from biotarn.llm.training import Adam, get_valid_labels, sample_texts, sigmoid
from biotarn.runtime.scratch import materialize
from biotarn.runtime.tasks import map_rows, rows_of, score_column

TOXICITY_THRESHOLD = 0.5

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# L1 penalty per unit of weight, as a fraction of the loss from one missed positive. Suppresses redundant features.
_WEIGHT_PENALTY = 0.15
# Stops the bias from saturating the sigmoid, where vanishing gradients would prevent learning.
_BIAS_DECAY = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier. Text with no known features, such as null or empty text, scores ``sigmoid(bias)``."""

    bias: float
    weights: Mapping[str, float]

    def score_text(self, data: bytes) -> float:
        """Score a full UTF-8 encoded text from 0 to 1. Scores at or above ``TOXICITY_THRESHOLD`` are toxic."""
        matched = {
            feature
            for features in _iter_feature_sets(data)
            for feature in self.weights.keys() & features
        }
        return float(
            sigmoid(
                self.bias + sum(self.weights[feature] for feature in sorted(matched))
            )
        )

    def score(self) -> Column:
        """Apply :meth:`score_text` to each row independently, using only its ``text`` (null as empty)."""
        return score_column(self.score_text, text_bytes())


def _iter_feature_sets(data: bytes) -> Iterator[set[str]]:
    for chunk in iter_word_chunks(data):
        words = set(
            _WORD_PATTERN.findall(
                b" ".join(set(chunk)).decode(errors="replace").lower()
            )
        )
        yield words.union(
            *(
                {word[:length] + "-" for word in words if len(word) > length}
                for length in _STEM_LENGTHS
            )
        )


def _extract_features(confirmed: bool, data: bytes) -> Iterator[tuple]:
    yield confirmed, " ".join(set().union(*_iter_feature_sets(data))) or None


def _select_features(
    examples: DataFrame,
    n_confirmed: int,
    n_unlabelled: int,
    prior: float,
    max_features: int,
) -> list[str]:
    """Select the top features by z-score whose texts are toxic far more often than the prior predicts."""
    counts = examples.select(
        "confirmed", F.explode(F.split("cues", " ")).alias("cue")
    ).groupBy("cue")
    counts = counts.agg(F.count_if("confirmed").alias("hits"), F.count("*").alias("n"))
    # Null hypothesis: the expected fraction of confirmed examples for a feature that only triples the odds.
    weight = n_confirmed * 3 / (1 + 2 * prior)
    expected_rate = weight / (weight + n_unlabelled)
    z_score = (F.col("hits") - expected_rate * F.col("n")) / F.sqrt(
        F.col("n") * expected_rate * (1 - expected_rate)
    )
    selected = (
        counts.filter((F.col("hits") > 1) & (z_score > 1))
        .orderBy(z_score.desc(), "cue")
        .limit(max_features)
    )
    return [row.cue for row in selected.collect()]


def _build_mean_score_fn(
    examples: Sequence[np.ndarray],
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Build a function mapping weights to the mean score and its gradient. Examples are arrays of feature indices."""
    feature_ids = np.concatenate(examples)
    row_ids = np.repeat(np.arange(len(examples)), [len(row) for row in examples])

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(
            weights[-1] + np.bincount(row_ids, weights[feature_ids], len(examples))
        )
        grads = scores * (1 - scores) / len(examples)
        return scores.mean(), np.append(
            np.bincount(feature_ids, grads[row_ids], len(weights) - 1), grads.sum()
        )

    return evaluate


def fit_non_negative_risk(
    confirmed: Sequence[np.ndarray],
    unlabelled: Sequence[np.ndarray],
    n_features: int,
    prior: float,
    steps: int = 500,
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss. Return the feature weights followed by the bias."""
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    l1_penalties = np.full(n_features, _WEIGHT_PENALTY * prior / len(confirmed))
    optimizer = Adam(weights)
    score_fns = (_build_mean_score_fn(confirmed), _build_mean_score_fn(unlabelled))
    for step in range(steps):
        (confirmed_mean, confirmed_grad), (unlabelled_mean, unlabelled_grad) = (
            fn(weights) for fn in score_fns
        )
        negative_risk = unlabelled_mean - prior * confirmed_mean
        negative_grad = unlabelled_grad - prior * confirmed_grad
        gradient = (
            negative_grad - prior * confirmed_grad
            if negative_risk >= 0
            else -negative_grad
        )
        optimizer.step(
            0.1 * (1 - step / steps),
            gradient + np.append(l1_penalties, _BIAS_DECAY * weights[-1]),
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def train_toxicity(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 16_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Train on the ``text`` of confirmed toxic documents and unlabelled documents with toxic fraction ``prior``.

    Uses at most ``max_examples`` rows from each input and ``max_features`` features to bound the size of
    the single-process fit. If either input is empty, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")

    def sample_examples(texts: DataFrame, is_confirmed: bool) -> DataFrame:
        texts = texts.select(F.xxhash64(text_or_empty()).alias("doc_id"), "text")
        return sample_texts(texts, texts.select("doc_id"), max_examples).select(
            F.lit(is_confirmed), text_bytes()
        )

    combined = sample_examples(confirmed, True).union(
        sample_examples(unlabelled, False)
    )
    examples = materialize(
        map_rows(combined, _extract_features, "confirmed boolean, cues string")
    )
    n_confirmed, n_unlabelled = examples.agg(
        F.count_if("confirmed"), F.count_if(~F.col("confirmed"))
    ).first()
    if not n_confirmed or not n_unlabelled:
        return ToxicityModel(float(np.log(prior / (1 - prior))), {})
    vocab = {
        feature: i
        for i, feature in enumerate(
            _select_features(examples, n_confirmed, n_unlabelled, prior, max_features)
        )
    }

    def encode_features(is_confirmed: bool, features: str | None) -> Iterator[tuple]:
        yield is_confirmed, sorted(
            vocab[feature] for feature in vocab.keys() & (features or "").split(" ")
        )

    rows = rows_of(
        map_rows(
            examples, encode_features, "confirmed boolean, places array<int>"
        ).toArrow()
    )
    rows = sorted(rows, key=lambda row: (not row[0], row[1].tobytes()))
    encoded = [feature_ids for _, feature_ids in rows]
    *weights, bias = fit_non_negative_risk(
        encoded[:n_confirmed], encoded[n_confirmed:], len(vocab), prior
    ).tolist()
    return ToxicityModel(
        bias, {feature: weight for feature, weight in zip(vocab, weights) if weight > 0}
    )


def _with_minhash(label: int | None, doc_id: int, data: bytes) -> Iterator[tuple]:
    word_hashes = fingerprint_words(data)
    shingles = fingerprint_windows(word_hashes, min(5, len(word_hashes))).view(np.int64)
    yield int(shingles.min(initial=2**63 - 1)), doc_id, label, data


def train_toxicity_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 40_000,
    max_unlabelled: int = 16_000,
) -> ToxicityModel:
    """Train with the documents marked ``toxic`` in ``labels`` as positives and all ``documents`` as unlabelled data.

    Labels of 0 are only used to estimate the prior. Both samples are hash-based and capped in size.
    Near-duplicates are approximately deduplicated by MinHash so one widely copied text cannot dominate the features.
    Null labels, null ids and labels with no matching document are ignored. With no labels, the prior is 1%.
    """
    labelled = sample_texts(documents, get_valid_labels(labels, "toxic"), max_labelled)
    unlabelled = sample_texts(documents, documents.select("doc_id"), max_unlabelled)
    combined = labelled.unionByName(unlabelled, allowMissingColumns=True).select(
        "label", "doc_id", text_bytes()
    )
    minhashed = map_rows(
        combined, _with_minhash, "likeness long, doc_id long, label int, text binary"
    )
    groups = minhashed.groupBy("likeness", F.col("label").isNull())
    sample = materialize(
        groups.agg(F.min(F.struct("doc_id", "label", "text")).alias("row")).select(
            "row.*"
        )
    )
    n_toxic, n_labelled = sample.agg(
        F.count_if(F.col("label") == 1), F.count("label")
    ).first()
    prior = (n_toxic + 0.01) / (n_labelled + 1)
    return train_toxicity(
        sample.filter("label = 1"),
        sample.filter("label IS NULL"),
        prior,
        max_unlabelled,
    )
