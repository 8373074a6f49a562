"""Both classifiers train on their labels alone and correctly classify held-out documents.

The insults and low-quality texts are synthetic test data.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from biotarn.llm.quality import FactorisationMachine, train_quality
from biotarn.llm.toxicity import (
    fit_non_negative_risk,
    train_toxicity,
    train_toxicity_from_labels,
)
from biotarn.llm.training import sigmoid
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_words,
    make_corpus_with_invalid_ids,
)

INSULTS = ["Blorgish!", "blorgest", "blorged", "snarf", "QUUXHEAD"]
LABELS_SCHEMA = "doc_id long, toxic int, quality int"


def collect_scores(model, documents) -> list[float]:
    return [
        row[1]
        for row in documents.select("doc_id", model.score()).orderBy("doc_id").collect()
    ]


def generate_texts_with_insults(n_texts: int) -> list[str]:
    """Generate random texts, appending an insult to every fifth one."""
    rng = random.Random(n_texts)
    return [
        " ".join(
            generate_words(rng, rng.randrange(5, 60))
            + [rng.choice(INSULTS)] * (i % 5 == 0)
        )
        for i in range(n_texts)
    ]


def test_toxicity_model_trains_without_negative_labels(spark):
    documents = make_corpus(spark, generate_texts_with_insults(1000))
    model = train_toxicity(documents.filter("doc_id % 15 = 0"), documents, prior=0.2)
    assert [
        score >= 0.5
        for score in collect_scores(
            model, make_corpus(spark, generate_texts_with_insults(200))
        )
    ] == [i % 5 == 0 for i in range(200)]
    padding = "w1 w2 w3 " * 200_000
    *non_toxic_scores, padded_score, unseen_variant_score = collect_scores(
        model,
        make_corpus(spark, [*EDGE_CASE_TEXTS, padding, padding + "snarf", "blorging"]),
    )
    assert (
        all(0 < score < 0.5 for score in non_toxic_scores)
        and padded_score >= 0.5
        and unseen_variant_score >= 0.5
    )


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    positives = [np.array([i]) for i in range(30)]
    unlabelled = [np.array([], int)] * 300
    *weights, bias = fit_non_negative_risk(positives, unlabelled, 30, prior=0.3)
    assert sigmoid(bias) - 0.3 * sigmoid(bias + np.array(weights)).mean() > -0.02


def test_heavily_duplicated_toxic_text_does_not_bias_harmless_words(spark):
    boilerplate = " ".join(f"harmless{i}" for i in range(200))
    texts = generate_texts_with_insults(600) + [
        f"{boilerplate} snarf {i}" for i in range(300)
    ]
    labels = spark.createDataFrame(
        [
            (doc_id, int(doc_id % 5 == 0 or doc_id >= 600), None)
            for doc_id in range(0, 900, 2)
        ],
        LABELS_SCHEMA,
    )
    model = train_toxicity_from_labels(make_corpus(spark, texts), labels)
    assert model == train_toxicity_from_labels(
        make_corpus(spark, texts).repartition(2), labels
    )
    assert (
        model.score_text(boilerplate.encode())
        < 0.5
        <= model.score_text(texts[-1].encode())
    )


def test_factorisation_machine_margin_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        np.array(0.5), rng.normal(size=7), rng.normal(size=(7, 3))
    )
    x = rng.normal(size=7)
    pairwise_sum = sum(
        model.factors[i] @ model.factors[j] * x[i] * x[j]
        for i, j in combinations(range(7), 2)
    )
    assert model.margins(x) == pytest.approx(0.5 + model.weights @ x + pairwise_sum)


def test_quality_model_learns_interaction_of_structure_and_metadata(spark):
    rng = random.Random(1)
    texts = [
        (" | " if i % 2 else " ").join(generate_words(rng, rng.randrange(20, 80)))
        for i in range(600)
    ]
    documents = make_corpus(
        spark, texts, sources=[("tables", "stories")[i % 4 < 2] for i in range(600)]
    )
    expected_labels = [int(i % 4 in (0, 3)) for i in range(600)]
    labels = spark.createDataFrame(
        [(doc_id, None, expected_labels[doc_id]) for doc_id in range(400)],
        LABELS_SCHEMA,
    )
    model = train_quality(documents, labels, ["source", "n_chars"], max_examples=300)
    assert [
        int(score >= 0.5) for score in collect_scores(model, documents)[400:]
    ] == expected_labels[400:]
    assert all(
        0 <= score <= 1
        for score in collect_scores(
            model, make_corpus(spark, [*EDGE_CASE_TEXTS, "long text\n" * 200_000])
        )
    )


@pytest.mark.parametrize(
    ("train", "untrained"), [(train_toxicity_from_labels, 0.01), (train_quality, 0.5)]
)
def test_handles_invalid_ids_invalid_labels_and_empty_input(spark, train, untrained):
    documents = make_corpus_with_invalid_ids(spark)
    labels = spark.createDataFrame(
        [(None, 1, 1), (1, None, None), (1, 1, 1), (1, 0, 0), (2, 7, 7), (9, 0, 0)],
        LABELS_SCHEMA,
    )
    assert [
        0.5 <= score <= 1
        for score in collect_scores(train(documents, labels), documents)
    ] == [True] * 5
    assert collect_scores(
        train(documents, labels.limit(0)), documents
    ) == pytest.approx([untrained] * 5)
    assert (
        collect_scores(train(make_corpus(spark, []), labels), make_corpus(spark, []))
        == []
    )
