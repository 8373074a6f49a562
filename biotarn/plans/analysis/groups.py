"""Entity resolution for compounds, variables and cohorts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.model.indices import ANALYTES, VARIABLES, get_cohort_members, view
from biotarn.operators.components import connected_components, with_component_size
from biotarn.operators.joins import lookup_join
from biotarn.operators.sets import find_representatives
from biotarn.operators.similarity import find_similarity_edges
from biotarn.runtime.scratch import materialize

COMPOUND_IDENTIFIERS = ("INCHIKEY", "HMDB", "KEGG", "PUBCHEM")


def group_compounds(index_docs: DataFrame) -> DataFrame:
    """Group metabolite ids that share an external identifier, directly or transitively.

    Ids that share an identifier are each linked to their minimum id rather than pairwise.
    """
    annotated = materialize(
        view(index_docs, ANALYTES, "CHEM_ID", *COMPOUND_IDENTIFIERS)
        .filter(F.col("CHEM_ID").isNotNull())
        .select(F.col("CHEM_ID").alias("node"), *COMPOUND_IDENTIFIERS)
        .distinct()
    )
    external_ids = annotated.unpivot(
        "node", list(COMPOUND_IDENTIFIERS), "registry", "identifier"
    ).dropna()
    anchors = external_ids.groupBy("registry", "identifier").agg(
        F.min("node").alias("b")
    )
    edges = lookup_join(
        external_ids, anchors, ["registry", "identifier"]
    ).withColumnRenamed("node", "a")
    return with_component_size(
        connected_components(annotated.select("node").distinct(), edges)
    ).select(
        F.col("node").alias("chem_id"),
        F.col("component").alias("group_id"),
        F.col("size").alias("group_size"),
    )


def group_variable_names(index_docs: DataFrame) -> DataFrame:
    """Group variable names listed as aliases in any data dictionary, ignoring case and surrounding spaces."""
    a, b = (F.nullif(F.lower(F.trim(name)), F.lit("")) for name in ("id", "aliases"))
    edges = materialize(
        view(index_docs, VARIABLES, "id", "aliases")
        .select(a.alias("a"), b.alias("b"))
        .distinct()
    )
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).dropna().distinct()
    return with_component_size(connected_components(names, edges)).select(
        F.col("node").alias("variable_name"),
        F.col("component").alias("group_name"),
        F.col("size").alias("group_size"),
    )


def group_datasets(
    index_docs: DataFrame, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Group datasets into families, linking those whose subjects' Jaccard similarity is at least ``min_similarity``.

    Datasets with identical subjects, such as a project's assays, are deduplicated before comparison.
    """
    members = materialize(get_cohort_members(index_docs))
    representative_map = materialize(find_representatives(members))
    representative_ids = representative_map.filter(
        F.col("set_id") == F.col("representative")
    ).select("set_id")
    distinct_cohorts = materialize(
        lookup_join(members, representative_ids, "set_id", "left_semi")
    )

    edges = find_similarity_edges(distinct_cohorts, min_similarity)
    families = connected_components(
        representative_map.withColumnRenamed("representative", "node"), edges
    )
    subject_counts = (
        lookup_join(distinct_cohorts, families, "set_id")
        .groupBy("component")
        .agg(F.count_distinct("member").alias("n_subjects"))
    )
    return lookup_join(
        with_component_size(families), subject_counts, "component"
    ).select(
        F.col("set_id").alias("dataset_filename"),
        F.col("component").alias("family_id"),
        F.col("size").alias("n_datasets"),
        "n_subjects",
    )
