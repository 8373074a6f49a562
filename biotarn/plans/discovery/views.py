"""Cross-index views for dashboards and ad hoc SQL queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import quoted_col, parse_as
from biotarn.model import register
from biotarn.model.assays import ANNOTATION_HEADERS, PROTEIN_HEADERS, PROTEIN_IDENTITY
from biotarn.model.indices import (
    ANALYTES,
    DATA_VIEWS,
    DATASET,
    EVENTS,
    SUBJECT,
    VARIABLE_ATTRIBUTES,
    VARIABLES,
    view,
    matching_views,
)
from biotarn.operators.fields import column_name, with_fields
from biotarn.operators.ranking import top_buckets_per_field
from biotarn.operators.search import Search, filter_matching
from biotarn.plans.discovery.catalog import describe_datasets

# Combined schema of sample, health and questionnaire events, as field name to data type.
EVENT_FIELDS = {
    SUBJECT: "string",
    "event_type": "string",
    "event_date": "date",
    "event_setting": "string",
    "event_fasting": "string",
    "sample_setting": "string",
    "sample_type": "string",
    "sample_anti_coagulant": "string",
    "sample_freezethaw": "string",
    "sample_fasting": "string",
    "case_control": "string",
    "icd_o": "string",
    "data_id": "string",
    "pat_code": "string",
    "sex": "string",
    "enk": "string",
    "fasta_enk": "string",
    "sambo": "string",
    **dict.fromkeys(register.MEASURES, "double"),
    DATASET: "string",
    "dataset.datatype": "string",
}


def build_event_table(
    index_docs: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Return all events as one table with typed columns aligned by name. Missing fields are null."""
    typed_cols = [
        parse_as(column_name(name), EVENT_FIELDS[name]).alias(column_name(name))
        for name in fields
    ]
    return view(index_docs, EVENTS, *fields).select("doc_id", "index_name", *typed_cols)


def compute_facets(
    index_docs: DataFrame, search: Search, fields: Sequence[str], size: int
) -> DataFrame:
    """Return the ``size`` most frequent values of each field among the documents matching ``search``."""
    matching_docs = filter_matching(index_docs, search, fields=fields)
    return top_buckets_per_field(
        matching_docs, {name: quoted_col(column_name(name)) for name in fields}, size
    )


def compute_view_sizes(
    index_docs: DataFrame, patterns: tuple[str, ...] = DATA_VIEWS
) -> DataFrame:
    """Count the indices, documents, datasets and subjects in each data view. Empty views get zero counts.

    Values are pre-aggregated to one row per distinct value and combination of views before exploding by view.
    """
    distinct_count_cols = {
        "n_indices": "index_name",
        "n_datasets": "dataset_filename",
        "n_subjects": SUBJECT,
    }
    value_counts = (
        with_fields(index_docs, DATASET, SUBJECT)
        .select(
            F.array_join(matching_views(patterns), "\n").alias("views"),
            *distinct_count_cols.values(),
        )
        .unpivot("views", list(distinct_count_cols.values()), "name", "value")
        .groupBy("views", "name", "value")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("view_pattern", F.explode(F.split("views", "\n")))
        .groupBy("view_pattern", "name", "value")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    sizes = value_counts.groupBy("view_pattern").agg(
        F.sum(F.when(F.col("name") == "index_name", F.col("n_docs"))).alias("n_docs"),
        *[
            F.count(F.when(F.col("name") == name, F.col("value"))).alias(metric)
            for metric, name in distinct_count_cols.items()
        ],
    )
    all_views = index_docs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(patterns))).alias("view_pattern")
    )
    return (
        all_views.join(sizes, "view_pattern", "left")
        .fillna(0)
        .select("view_pattern", "n_indices", "n_docs", "n_datasets", "n_subjects")
    )


def register_sql_views(index_docs: DataFrame, subjects: DataFrame) -> None:
    """Register ``events``, ``descriptors``, ``analytes``, ``variables`` and ``subjects`` as temporary views."""
    protein_fields = [PROTEIN_HEADERS[name] for name in PROTEIN_IDENTITY]
    tables = {
        "events": build_event_table(index_docs),
        "descriptors": describe_datasets(index_docs),
        "analytes": view(
            index_docs, ANALYTES, DATASET, *ANNOTATION_HEADERS, *protein_fields
        ),
        "variables": view(index_docs, VARIABLES, DATASET, *VARIABLE_ATTRIBUTES),
        "subjects": subjects,
    }
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def run_sql(index_docs: DataFrame, subjects: DataFrame, query: str) -> DataFrame:
    """Run a Spark SQL query against the views created by :func:`register_sql_views`."""
    register_sql_views(index_docs, subjects)
    return index_docs.sparkSession.sql(query)
