"""Classify samples as cases or controls from their protein readings, across all protein files.

The model is a diagonal discriminant with shrinkage on the effects. Files measure different panels,
so each sample's score sums over only the proteins it has. Training is an aggregation per protein
and needs neither iteration nor a fixed-width feature table.

Subjects are assigned to folds, and each is scored with weights trained on the other folds only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.draws import random_int
from biotarn.model.assays import CASE, get_linked_protein_samples, get_study_readings
from biotarn.operators.joins import lookup_join
from biotarn.runtime.scratch import materialize, materialize_all

FOLDS = 10
# Readings are clipped to this many standard deviations from the mean.
MAX_DEVIATIONS = 4.0
# Effects with a squared t-statistic below this are treated as noise and get no weight.
NOISE_LEVEL = 2.0

SAMPLE_KEY = ["file_path", "data_id"]


def _within(value: Column, bound: float) -> Column:
    return F.greatest(F.least(value, F.lit(bound)), F.lit(-bound))


def standardize_protein_levels(protein_rows: DataFrame) -> DataFrame:
    """Return each study sample's ``level`` of each protein as a clipped z-score within its file.

    Centring within the file removes batch effects between laboratory runs. Labels are not used.
    """
    readings = get_study_readings(protein_rows).dropna(subset=["olink_id", "npx"])
    # Scale by each run's maximum absolute reading so that sums and squares cannot overflow, whatever the unit.
    scales = (
        readings.groupBy("file_path", "olink_id")
        .agg(F.max(F.abs("npx")).alias("unit"))
        .filter("unit > 0")
    )
    levels = materialize(
        lookup_join(readings, scales, ["file_path", "olink_id"], "inner")
        .groupBy("file_path", F.col("sample_id").alias("data_id"), "olink_id")
        .agg(F.avg(F.col("npx") / F.col("unit")).alias("npx"))
    )
    stats = levels.groupBy("file_path", "olink_id").agg(
        F.avg("npx").alias("centre"), F.stddev("npx").alias("spread")
    )
    z_score = _within(
        (F.col("npx") - F.col("centre")) / F.col("spread"), MAX_DEVIATIONS
    )
    non_constant = lookup_join(
        levels, stats.filter(F.col("spread") > 0), ["file_path", "olink_id"], "inner"
    )
    return non_constant.select(*SAMPLE_KEY, "olink_id", z_score.alias("level"))


def compute_out_of_fold_weights(labelled_levels: DataFrame) -> DataFrame:
    """Return the ``weight`` for each protein and ``fold``, trained on all other folds."""
    classes = {"cases": F.col("is_case"), "controls": ~F.col("is_case")}
    fold_sums = labelled_levels.groupBy(
        "olink_id", F.col("fold").alias("taught_by"), "is_case"
    ).agg(F.count("*").alias("n"), F.sum("level").alias("total"))
    training_sums = (
        fold_sums.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))))
        .filter(F.col("fold") != F.col("taught_by"))
        .groupBy("olink_id", "fold")
        .agg(
            *[
                F.sum(F.when(in_class, F.col("n"))).alias(f"n_{name}")
                for name, in_class in classes.items()
            ],
            *[
                F.sum(F.when(in_class, F.col("total"))).alias(f"total_{name}")
                for name, in_class in classes.items()
            ],
        )
    )
    effect = F.col("total_cases") / F.col("n_cases") - F.col("total_controls") / F.col(
        "n_controls"
    )
    t_squared = effect * effect / (1 / F.col("n_cases") + 1 / F.col("n_controls"))
    weight = F.when(t_squared > NOISE_LEVEL, effect * (1 - NOISE_LEVEL / t_squared))
    return training_sums.select("olink_id", "fold", weight.alias("weight")).dropna()


def score_samples(
    manifest: DataFrame, project_members: DataFrame, protein_rows: DataFrame
) -> DataFrame:
    """Return project members' samples with ``is_case`` and a ``score`` from 0 to 1 (0.5 if no weights apply)."""
    subject_key = F.coalesce("subject_id", F.concat_ws("#", *SAMPLE_KEY))
    labelled = get_linked_protein_samples(
        manifest, project_members, protein_rows
    ).select(
        *SAMPLE_KEY,
        "subject_id",
        (F.col("case_control") == CASE).alias("is_case"),
        random_int(0, FOLDS - 1, subject_key).alias("fold"),
    )
    samples, levels = materialize_all(
        labelled, standardize_protein_levels(protein_rows)
    )
    levels = materialize(
        lookup_join(levels, samples.drop("subject_id"), SAMPLE_KEY, "inner")
    )
    log_odds = (
        lookup_join(
            levels, compute_out_of_fold_weights(levels), ["olink_id", "fold"], "inner"
        )
        .groupBy(*SAMPLE_KEY)
        .agg(F.sum(F.col("weight") * F.col("level")).alias("log_odds"))
    )
    score = 1 / (1 + F.exp(-F.coalesce("log_odds", F.lit(0.0))))
    return samples.join(log_odds, SAMPLE_KEY, "left").select(
        *SAMPLE_KEY, "subject_id", "is_case", score.alias("score")
    )
