"""Build sample events that link subjects' stored samples to assay datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.model import manifest as plan
from biotarn.model.assays import CASE, link_samples, get_study_samples
from biotarn.model.indices import SAMPLE
from biotarn.model.register import measure_at_age
from biotarn.operators.joins import lookup_join
from biotarn.plans.curation.publishing import TableProduct, with_provenance_headers

# Biobank-wide values: blood sample type, anticoagulant, setting, fasting status and diagnosis code for cases.
BLOOD_SAMPLE = {"sample_type": "plasma", "sample_anti_coagulant": "EDTA"}
SAMPLE_SETTING = "VIP"
SAMPLE_FASTING = 3
CASE_DIAGNOSIS = "9440"

SAMPLE_EVENTS = TableProduct(
    name="sample_events",
    kind="events",
    silver_path=plan.events_path,
    headers=with_provenance_headers(
        "subject_id",
        "event_type",
        "event_date",
        *BLOOD_SAMPLE,
        "sample_setting",
        "sample_freezethaw",
        "sample_fasting",
        "case_control",
        "icd_o",
        "data_id",
    ),
    order=("set_no", "member_pos"),
)


def get_delivered_assays(
    manifest: DataFrame, protein_rows: DataFrame, sheet_rows: DataFrame
) -> DataFrame:
    """Return the protein and metabolite datasets whose raw file has been delivered."""
    protein_datasets = plan.get_delivered_datasets(manifest, plan.OLINK, protein_rows)
    return protein_datasets.unionByName(
        plan.get_delivered_datasets(manifest, plan.METABOLON, sheet_rows)
    )


def find_unknown_data_types(manifest: DataFrame) -> DataFrame:
    """Return validation findings for datasets whose data type has no known reader."""
    return (
        plan.datasets(manifest)
        .filter(F.col("source").isNull())
        .select(
            F.lit("datasets of unknown data_type").alias("problem"),
            F.concat_ws("/", "project", "dataset").alias("path"),
            F.col("data_type").alias("detail"),
        )
    )


def sample_events(
    datasets: DataFrame,
    project_members: DataFrame,
    subjects: DataFrame,
    protein_rows: DataFrame,
    sheet_rows: DataFrame,
) -> DataFrame:
    """Build one sample event per dataset, sample set and member.

    The subject's visit date and freeze-thaw count are looked up by the sample set's visit age.
    Cycles caused by the assay itself (the set's ``add_freeze_thaw``) are added to that count.
    """
    linked_samples = link_samples(
        datasets, project_members, get_study_samples(protein_rows, sheet_rows)
    )
    return lookup_join(linked_samples, subjects, "subject_id").select(
        F.col("file_path").alias("dataset_filename"),
        "set_no",
        "member_pos",
        "subject_id",
        F.lit(SAMPLE).alias("event_type"),
        measure_at_age("vip_age", "date").alias("event_date"),
        *[F.lit(value).alias(name) for name, value in BLOOD_SAMPLE.items()],
        F.lit(SAMPLE_SETTING).alias("sample_setting"),
        F.try_add(measure_at_age("vip_age", "freezethaw"), "add_freeze_thaw").alias(
            "sample_freezethaw"
        ),
        F.lit(SAMPLE_FASTING).alias("sample_fasting"),
        "case_control",
        F.when(F.col("case_control") == CASE, CASE_DIAGNOSIS).alias("icd_o"),
        "data_id",
        F.col("data_type").alias("dataset_datatype"),
    )
