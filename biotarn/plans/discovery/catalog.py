"""Dataset catalog and coverage statistics by subject term, investigator and analyte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import parse_date
from biotarn.functions.json_text import member
from biotarn.model import descriptors
from biotarn.model.descriptors import (
    get_latest_descriptors,
    field,
    numbered_fields,
    numbered_values,
)
from biotarn.model.indices import (
    ANALYTES,
    DATASET,
    DATATYPE,
    EVENTS,
    get_cohort_members,
    view,
)
from biotarn.operators.joins import lookup_join
from biotarn.operators.sets import find_representatives, count_union_sizes
from biotarn.runtime.scratch import materialize, materialize_all


def describe_datasets(index_docs: DataFrame) -> DataFrame:
    """Return one typed row per dataset, built from its latest descriptor."""
    approval_dates = F.transform(
        numbered_values(descriptors.APPROVAL_KEYS, "date"), parse_date
    )
    first_investigator_name = member(field(descriptors.FIRST_INVESTIGATOR), "name")
    return get_latest_descriptors(index_docs).select(
        "dataset_filename",
        field(DATATYPE).alias("datatype"),
        field(descriptors.PLATFORM).alias("platform"),
        parse_date(field(descriptors.EMBARGO)).alias("embargo"),
        F.coalesce(first_investigator_name, field(descriptors.SOLE_INVESTIGATOR)).alias(
            "lead_name"
        ),
        descriptors.subject_terms().alias("subject_terms"),
        F.size(numbered_fields(descriptors.APPROVAL_KEYS)).alias("n_approvals"),
        F.array_max(approval_dates).alias("last_approval"),
        F.size(numbered_fields(descriptors.PUBLICATION_KEYS)).alias("n_publications"),
    )


def _select_dataset_labels(rows: DataFrame, label: Column) -> DataFrame:
    return rows.select(label.alias("label"), F.col("dataset_filename").alias("set_id"))


def _compute_coverage(labels: DataFrame, members: DataFrame) -> DataFrame:
    return count_union_sizes(labels, members).withColumnsRenamed(
        {"n_sets": "n_datasets", "n_members": "n_subjects"}
    )


def compute_term_coverage(index_docs: DataFrame) -> DataFrame:
    """Count datasets and distinct subjects per subject term (topic)."""
    terms = _select_dataset_labels(
        descriptors.get_dataset_terms(index_docs), F.col("term")
    )
    return _compute_coverage(
        *materialize_all(terms, get_cohort_members(index_docs, EVENTS))
    ).withColumnRenamed("label", "term")


def compute_investigator_coverage(index_docs: DataFrame) -> DataFrame:
    """Count datasets, distinct publications and distinct subjects per principal investigator."""
    investigator_datasets = get_latest_descriptors(index_docs).select(
        "dataset_filename",
        numbered_values(descriptors.PUBLICATION_KEYS, "pmid").alias("pmids"),
        F.explode(descriptors.investigator_names()).alias("label"),
    )
    investigator_datasets, members = materialize_all(
        investigator_datasets, get_cohort_members(index_docs, EVENTS)
    )
    publication_counts = (
        investigator_datasets.select("label", F.explode_outer("pmids").alias("pmid"))
        .groupBy("label")
        .agg(F.count_distinct("pmid").alias("n_publications"))
    )
    return (
        _compute_coverage(
            _select_dataset_labels(investigator_datasets, F.col("label")), members
        )
        .join(publication_counts, "label")
        .select(
            F.col("label").alias("pi_name"),
            "n_datasets",
            "n_publications",
            "n_subjects",
        )
    )


def compute_analyte_coverage(index_docs: DataFrame) -> DataFrame:
    """Count datasets and distinct subjects per measured metabolite and protein.

    The analytes of a panel occur in the same datasets, so subjects are counted once per panel.
    """
    analyte = F.struct(
        F.when(F.col("CHEM_ID").isNotNull(), "metabolite")
        .otherwise("protein")
        .alias("analyte_kind"),
        F.coalesce("CHEM_ID", "OlinkID").alias("analyte_id"),
    )
    analyte_labels = (
        view(index_docs, ANALYTES, DATASET, "CHEM_ID", "OlinkID")
        .filter(
            F.col("dataset_filename").isNotNull() & analyte["analyte_id"].isNotNull()
        )
        .transform(_select_dataset_labels, analyte)
    )
    analyte_labels, members = materialize_all(
        analyte_labels.distinct(), get_cohort_members(index_docs, EVENTS)
    )
    analyte_datasets = analyte_labels.select(
        F.col("label").alias("set_id"), F.col("set_id").alias("member")
    )
    panels = materialize(find_representatives(analyte_datasets)).select(
        F.col("set_id").alias("analyte"), F.col("representative").alias("label")
    )
    panel_coverage = _compute_coverage(
        lookup_join(
            analyte_labels, panels.select("label").distinct(), "label", "left_semi"
        ),
        members,
    )
    return lookup_join(panels, panel_coverage, "label").select(
        "analyte.*", "n_datasets", "n_subjects"
    )
