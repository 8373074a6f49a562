"""Estimate waist circumference, which is often missing from the register, from sex, height and weight.

Subjects are assigned to folds, and each fold is predicted by a linear model fitted on the others.
A subject's measured waist never leaks into their estimate, so comparing the two is a fair evaluation.
The normal equations are aggregated in one pass, and only those few sums are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean_columns
from biotarn.functions.draws import random_int
from biotarn.model import register
from biotarn.operators.columns import with_columns_once
from biotarn.runtime.scratch import materialize

NUM_FOLDS = 10
# Fallback estimate in centimetres, used when the other folds have no waist measurements.
TYPICAL_WAIST = 90.0
MEASURES = ("height", "weight", "midja")
# Values are capped at this multiple of the median so that data entry errors cannot distort the model.
MAX_MULTIPLE = 4.0
RIDGE_PENALTY = 1e-9


def _positive_or_null(name: str) -> Column:
    value = register.reading(name)
    return F.when(value > 0, value)


def _median(name: str) -> Column:
    return F.percentile_approx(name, 0.5)


def _build_features(visits: DataFrame) -> list[Column]:
    """Build the feature columns. Height and weight are scaled by their medians, so their units do not matter."""
    medians = visits.agg(
        *[F.coalesce(_median(name), F.lit(1.0)).alias(name) for name in MEASURES[:2]]
    ).first()
    scaled = [
        F.least(F.col(name) / medians[name], F.lit(MAX_MULTIPLE)) - 1
        for name in MEASURES[:2]
    ]
    return [F.lit(1.0), (F.col("sex") == "m").cast("double"), *scaled]


def _fit_out_of_fold_coefficients(
    visits: DataFrame, features: list[Column]
) -> list[list[float]]:
    """Fit each fold's coefficients on the measured visits of all other folds."""
    num_features = len(features)
    measured = visits.filter(F.col("midja").isNotNull())
    # Cap waists using per-fold medians, since a global median would leak a fold's targets into its own model.
    medians = dict(measured.groupBy("fold").agg(_median("midja")).collect())
    cap = F.get(
        F.lit([MAX_MULTIPLE * medians.get(fold, 0.0) for fold in range(NUM_FOLDS)]),
        "fold",
    )
    products = F.array(
        *[
            F.sum(left * right)
            for left in features
            for right in (*features, F.least("midja", cap))
        ]
    )
    fold_sums = np.zeros((NUM_FOLDS, num_features, num_features + 1))
    for fold, flat_sums in measured.groupBy("fold").agg(products).collect():
        fold_sums[fold] = np.reshape(flat_sums, (num_features, num_features + 1))

    penalty = np.diag([0.0] + [RIDGE_PENALTY] * (num_features - 1))
    coefficients = []
    for fold in range(NUM_FOLDS):
        training_sums = np.delete(fold_sums, fold, axis=0).sum(axis=0)
        if training_sums[0, 0] == 0:
            coefficients.append([TYPICAL_WAIST] + [0.0] * (num_features - 1))
        else:
            coefficients.append(
                np.linalg.lstsq(
                    training_sums[:, :num_features] + penalty,
                    training_sums[:, num_features],
                    rcond=None,
                )[0].tolist()
            )
    return coefficients


def estimate_waists(register_rows: DataFrame) -> DataFrame:
    """Return measured ``midja`` (nullable) and ``midja_estimate`` for each visit with valid sex, height and weight."""
    subject_key = F.coalesce("subject_id", F.concat_ws("#", "file_path", "row_no"))
    visits = materialize(
        with_columns_once(
            register_rows, **{name: _positive_or_null(name) for name in MEASURES}
        )
        .select("file_path", "row_no", *clean_columns("subject_id", "sex"), *MEASURES)
        .filter(
            F.col("sex").isin("m", "f")
            & F.col("height").isNotNull()
            & F.col("weight").isNotNull()
        )
        .withColumn("fold", random_int(0, NUM_FOLDS - 1, subject_key))
    )
    features = _build_features(visits)
    coefficients = F.get(F.lit(_fit_out_of_fold_coefficients(visits, features)), "fold")
    estimate = sum(coefficients[i] * feature for i, feature in enumerate(features))
    return visits.select(
        "file_path", "row_no", "midja", estimate.alias("midja_estimate")
    )
