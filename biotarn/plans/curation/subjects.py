"""Unpivot the subject table and join its attributes to member lists and register visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean_columns, parse_date
from biotarn.functions.people import body_mass_index
from biotarn.model import register
from biotarn.model.manifest import rank_members
from biotarn.operators.joins import lookup_join
from biotarn.operators.ranking import top_n_per_group


def unpivot_subject_waves(subjects: DataFrame) -> DataFrame:
    """Return one row per subject and visit age, including unattended visits, with the BMI at that age."""
    return subjects.select(
        "subject_id", "sex", "height", F.inline(register.waves())
    ).select(
        "subject_id",
        "wave",
        "sex",
        "visit_date",
        "freezethaw",
        "weight",
        "height",
        body_mass_index("weight", "height").alias("bmi"),
    )


def join_member_attributes(
    project_members: DataFrame, subjects: DataFrame, *attributes: str
) -> DataFrame:
    """Join subject ``attributes`` to each project's ranked members. Unmatched members get null attributes."""
    subject_attributes = subjects.select(
        "subject_id", F.lit(True).alias("is_known"), *attributes
    )
    return (
        lookup_join(rank_members(project_members), subject_attributes, "subject_id")
        .fillna({"is_known": False})
        .select(
            "project", "member_pos", "individual", "subject_id", "is_known", *attributes
        )
    )


def join_visits_to_baseline(register_rows: DataFrame, subjects: DataFrame) -> DataFrame:
    """Enrich each register visit with the subject's height, weight at age 50 and the resulting BMI."""
    baseline = subjects.select(
        "subject_id",
        F.col("height").alias("ref_height"),
        F.col("vip50_weight").alias("ref_weight"),
        body_mass_index("vip50_weight", "height").alias("ref_bmi"),
    )
    visits = register.typed_rows(register_rows, ["subject_id", "pat_code"])
    return lookup_join(visits, baseline, "subject_id").select(
        *visits.columns, "ref_height", "ref_weight", "ref_bmi"
    )


def get_first_visits(register_rows: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows per extract and sub-cohort, in file order."""
    visits = register_rows.select(
        "file_path",
        "row_no",
        *clean_columns("delproj", "subject_id", "pat_code", "pdatum"),
    )
    cohort_visits = visits.filter(F.col("delproj").isin(*register.SUB_COHORTS))
    return top_n_per_group(
        cohort_visits, ["file_path", "delproj"], ["row_no"], n, "cohort_pos"
    ).select(
        "file_path",
        "delproj",
        "cohort_pos",
        "row_no",
        "subject_id",
        "pat_code",
        parse_date("pdatum").alias("pdatum"),
    )
