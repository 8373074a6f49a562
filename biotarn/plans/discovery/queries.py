"""Discovery queries over a directory of tables. Query parameters are keyword arguments with typical defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from biotarn.model.assays import CASE
from biotarn.model.indices import (
    DATASET,
    DATATYPE,
    EVENTS,
    SAMPLE,
    SAMPLE_EVENTS,
    SUBJECT,
)
from biotarn.model.manifest import VENDORS
from biotarn.operators.search import (
    Search,
    any_word,
    parse_clauses,
    fuzzy,
    filter_matching,
    prefix,
    split_conditions,
    term,
    case_insensitive_term,
    word_prefix,
)
from biotarn.plans.discovery import catalog, cohorts, mapped, samples, search, views
from biotarn.runtime.scratch import new_output_path
from biotarn.sources.store import IndexStore, read_documents
from biotarn.sources.tables import read_table, write_table

SAMPLES_BY_PLATFORM_YEAR_AND_SEX = """
WITH samples AS (
    SELECT dataset_filename, subject_id, year(event_date) AS event_year, count(*) AS n_events
    FROM events
    WHERE event_type = 'sample'
    GROUP BY ALL
)
SELECT d.platform, e.event_year, s.sex,
       sum(e.n_events) AS n_events,
       count(DISTINCT e.subject_id) AS n_subjects,
       count(DISTINCT e.dataset_filename) AS n_datasets
FROM samples e
-- The null-safe form gives both sides a shuffle of their own, so Spark can split a huge dataset.
JOIN descriptors d ON d.dataset_filename <=> e.dataset_filename
LEFT JOIN subjects s ON s.subject_id = e.subject_id
GROUP BY ALL
"""

FACET_FIELDS = (
    "event_type",
    "event_setting",
    "sample_type",
    "sample_freezethaw",
    "icd_o",
    SUBJECT,
    DATASET,
)

COMMON_EVENT_FIELDS = (
    SUBJECT,
    "event_type",
    "event_date",
    "event_setting",
    "sample_setting",
    "pat_code",
    "data_id",
    "sample_type",
    "sample_freezethaw",
    "case_control",
    "icd_o",
    "enk",
    "bmi",
    DATASET,
    DATATYPE,
)


def list_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every dataset in the lake with its document count."""
    return cohorts.count_documents_per_dataset(read_documents(spark, data_dir))


def dataset_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subjects in each dataset."""
    return cohorts.count_documents_per_member(read_documents(spark, data_dir))


def dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects shared by each pair of overlapping datasets."""
    return cohorts.compute_pairwise_overlap(read_documents(spark, data_dir))


def dataset_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects per exact combination of datasets."""
    return cohorts.count_subjects_per_combination(read_documents(spark, data_dir))


def repeat_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects with events on more than one date."""
    return cohorts.find_returning_subjects(read_documents(spark, data_dir))


def select_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    vendors: Sequence[str] = VENDORS,
    never_as: Sequence[str] = (CASE,),
) -> DataFrame:
    """Select subjects measured by all given vendors with no excluded label: by default, controls with both assay types."""
    required = [
        Search(EVENTS, [case_insensitive_term(DATATYPE, vendor)]) for vendor in vendors
    ]
    excluded = [Search(EVENTS, [term("case_control", label)]) for label in never_as]
    return cohorts.subjects_meeting(read_documents(spark, data_dir), required, excluded)


def top_subjects_in_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "/lake/1_bronze/register_a/extract.tsv",
    size: int = 500,
) -> DataFrame:
    """Return a dataset's top subjects by document count."""
    return cohorts.get_top_subjects_by_document_count(
        read_documents(spark, data_dir), dataset, size
    )


def platform_event_tally(
    spark: SparkSession, data_dir: str, *, platform: str = "Metabolon"
) -> DataFrame:
    """Count an analytics platform's sample events per subject, date and setting."""
    return samples.count_platform_events(read_documents(spark, data_dir), platform)


def sample_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blood samples used in more than one dataset."""
    return samples.find_reused_samples(read_documents(spark, data_dir))


def nearest_health_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assayed sample with the BMI and glucose from the health check nearest in time."""
    return samples.join_nearest_covariates(read_documents(spark, data_dir))


def dataset_catalog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the catalog: one typed row per dataset with its lead investigator, terms, approvals and embargo."""
    catalog_rows = catalog.describe_datasets(read_documents(spark, data_dir))
    return write_table(catalog_rows, output or new_output_path(spark, "catalog"))


def subject_term_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datasets and subjects per subject term (topic)."""
    return catalog.compute_term_coverage(read_documents(spark, data_dir))


def investigator_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datasets, publications and subjects per principal investigator."""
    return catalog.compute_investigator_coverage(read_documents(spark, data_dir))


def analyte_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datasets and subjects per measured metabolite and protein."""
    return catalog.compute_analyte_coverage(read_documents(spark, data_dir))


def find(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "*",
    equals: Sequence[str] = (),
    starts_with: Sequence[str] = (),
    has_word: Sequence[str] = (),
    has_word_start: Sequence[str] = (),
    resembles: Sequence[str] = (),
    count_by: Sequence[str] = (),
    size: int = 10,
) -> DataFrame:
    """Return the first page of documents matching all conditions, or their top facet buckets for the given fields.

    Each condition is written as field=text.
    """
    conditions = {
        term: equals,
        prefix: starts_with,
        any_word: has_word,
        word_prefix: has_word_start,
        fuzzy: resembles,
    }
    query = Search(
        view,
        [
            clause
            for clause_factory, items in conditions.items()
            for clause in parse_clauses(clause_factory, items)
        ],
    )
    documents = read_documents(spark, data_dir)
    return (
        views.compute_facets(documents, query, count_by, size)
        if count_by
        else search.get_first_page(documents, query, size)
    )


def term_filter(
    spark: SparkSession, data_dir: str, *, case_control: str = CASE
) -> DataFrame:
    """Filter sample events by exact match on the case/control label."""
    query = Search(
        clauses=[term("event_type", SAMPLE), term("case_control", case_control)]
    )
    hits = filter_matching(
        read_documents(spark, data_dir),
        query,
        fields=[SUBJECT, "icd_o", "data_id", DATASET],
    )
    return hits.select(
        "doc_id", "index_name", SUBJECT, "icd_o", "data_id", "dataset_filename"
    )


def search_hits(
    spark: SparkSession, data_dir: str, *, sample_type: str = "plasma", size: int = 10
) -> DataFrame:
    """Return the first page of samples of the given type, with the exact total hit count."""
    query = Search(SAMPLE_EVENTS, [term("sample_type", sample_type)])
    return search.get_first_page(read_documents(spark, data_dir), query, size)


def path_text_match(
    spark: SparkSession, data_dir: str, *, query: str = "X2/data_1"
) -> DataFrame:
    """Find datasets whose path contains any query token."""
    return search.search_paths(read_documents(spark, data_dir), query)


def abstract_search(
    spark: SparkSession, data_dir: str, *, query: str = "Insulin thawing FÖRSÖK"
) -> DataFrame:
    """Find publications whose abstract contains any query token."""
    return search.search_abstracts(read_documents(spark, data_dir), query)


def variable_search(
    spark: SparkSession, data_dir: str, *, query: str = "fasting Kroppshöjd"
) -> DataFrame:
    """Find variables whose name, label or aliases contain any query token."""
    return search.search_variables(read_documents(spark, data_dir), query)


def fuzzy_investigator_search(
    spark: SparkSession, data_dir: str, *, name: str = "Ilvara Tessmund"
) -> DataFrame:
    """Find datasets by fuzzy match on the first investigator's name."""
    return search.search_first_investigators(read_documents(spark, data_dir), name)


def wildcard_match(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str = "/lake/1_bronze/x2*",
    word: str = "insul*",
) -> DataFrame:
    """Find documents by dataset path prefix or by token prefix in an abstract."""
    documents = read_documents(spark, data_dir)
    return search.search_path_wildcard(documents, path).unionByName(
        search.search_abstract_wildcard(documents, word)
    )


def events_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample, health and questionnaire events as one table."""
    return views.build_event_table(read_documents(spark, data_dir), COMMON_EVENT_FIELDS)


def event_facets(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return the most common values of the event fields used as dashboard filters."""
    return views.compute_facets(
        read_documents(spark, data_dir), Search(EVENTS), FACET_FIELDS, size
    )


def data_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each data view."""
    return views.compute_view_sizes(read_documents(spark, data_dir))


def sql_over_indices(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = SAMPLES_BY_PLATFORM_YEAR_AND_SEX,
) -> DataFrame:
    """Run a SQL query against the events, descriptors, analytes, variables and subjects views."""
    return views.run_sql(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "subjects"),
        question,
    )


def mapped_search(
    spark: SparkSession,
    store: str,
    *,
    conditions: Sequence[str] = (f"case_control={CASE}",),
) -> DataFrame:
    """Count a store's matches per field=text condition and index, by exact value or token according to the mapping."""
    return mapped.search_with_mappings(
        IndexStore(spark, store), split_conditions(conditions)
    )
