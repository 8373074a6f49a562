"""Detect manifest errors that a build would otherwise silently ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.model import manifest as plan
from biotarn.model.register import VISIT_AGES
from biotarn.operators.joins import lookup_join, with_membership_flag


def _run_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one row per failed check per input row. Each check is a (failure condition, detail) pair."""
    check_results = [
        F.struct(
            failure_condition.alias("fails"),
            F.lit(problem).alias("problem"),
            detail.cast("string").alias("detail"),
        )
        for problem, (failure_condition, detail) in checks.items()
    ]
    return (
        df.select("project", "dataset", F.inline(F.array(*check_results)))
        .filter("fails")
        .drop("fails")
    )


def check_manifest(
    manifest: DataFrame, project_members: DataFrame, mapping_rules: DataFrame
) -> DataFrame:
    """Return each dataset's distinct validation errors, with the offending value, if any, in ``detail``."""
    no_detail = F.lit(None)
    is_assay = F.col("source").isin(*plan.VENDORS)
    dataset_errors = _run_checks(
        plan.with_sample_counts(plan.datasets(manifest), project_members),
        unknown_data_type=(F.col("source").isNull(), F.col("data_type")),
        no_file_name=(F.col("file_name").isNull(), no_detail),
        no_members=(is_assay & (F.col("n_members") == 0), no_detail),
        no_sample_sets=(
            is_assay & (F.coalesce(F.array_size("sample_sets"), F.lit(0)) == 0),
            no_detail,
        ),
        incomplete_target=(
            F.exists("targets", lambda target: ~plan.is_valid_target(target)),
            no_detail,
        ),
    )
    age = F.col("vip_age")
    sample_set_errors = _run_checks(
        manifest.withColumn("vip_age", F.explode("sample_sets.vip_age")),
        unknown_age=(age.isNull() | ~age.isin(*VISIT_AGES), age),
    )
    template = F.col("mapping_template")
    effective_templates = plan.get_target_indices(manifest).select(
        "index_name", template.alias("in_force")
    )
    known_templates = mapping_rules.select("mapping_template").distinct()
    target_errors = _run_checks(
        with_membership_flag(
            lookup_join(plan.targets(manifest), effective_templates, "index_name"),
            known_templates,
            "mapping_template",
            "has_rules",
        ),
        unknown_template=(template.isNotNull() & ~F.col("has_rules"), template),
        overruled_template=(template != F.col("in_force"), F.col("index_name")),
        repeated_index_file=(F.col("file_no") > 1, F.col("index_file")),
    )
    return dataset_errors.union(sample_set_errors).union(target_errors).distinct()
