"""Profile the fields of schemaless documents and map each to a search field type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotarn.functions.json_text import truncate_numbers
from biotarn.model.indices import ANALYTES, EVENTS, VARIABLES, matching_views
from biotarn.operators.fields import (
    CONTAINER_TYPES,
    explode_nested_values,
    explode_top_level_values,
)
from biotarn.operators.joins import lookup_join
from biotarn.runtime.reporting import log_findings

VALUE_TYPES = ("null", "date", "string", "long", "double", "boolean")

# Fallback search field types when no rule matches. Detected types not listed here are used as is.
DEFAULT_FIELD_TYPES = {"string": "text+keyword", "double": "float"}

FIELD_KEY = ["index_name", "field"]
DOCUMENT_KEY = ["index_name", "doc_id"]


def profile(index_docs: DataFrame, nested_values: DataFrame | None = None) -> DataFrame:
    """Return value counts by type and nesting flags for each index and leaf field.

    ``detected_type`` is the type of the first non-null value loaded. ``is_nested`` is true if any
    value is inside an array or nested object, and ``in_list`` if any is inside an array. Pass
    ``nested_values`` to reuse nested values already extracted from the documents.
    """

    def count_by_type(values: DataFrame, *extra_keys: str) -> DataFrame:
        grouped = values.groupBy(*FIELD_KEY, "value_type", *extra_keys)
        return grouped.agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))

    index_docs = (
        index_docs.withColumn("body", truncate_numbers("body"))
        if nested_values is None
        else index_docs
    )
    top_level_counts = count_by_type(
        explode_top_level_values(index_docs, DOCUMENT_KEY).filter(
            ~F.col("value_type").isin(*CONTAINER_TYPES)
        )
    )
    nested_counts = count_by_type(
        (
            explode_nested_values(index_docs, DOCUMENT_KEY)
            if nested_values is None
            else nested_values
        ),
        "list_order",
    )
    value_type = F.col("value_type")
    load_order = F.when(
        value_type != "null", F.struct("doc_id", "list_order", "value_type")
    )
    return (
        top_level_counts.unionByName(nested_counts, allowMissingColumns=True)
        .groupBy(*FIELD_KEY)
        .agg(
            *[
                F.sum(F.when(value_type == name, F.col("n")).otherwise(0)).alias(
                    f"n_{name}"
                )
                for name in VALUE_TYPES
            ],
            F.min(load_order)["value_type"].alias("detected_type"),
            (F.count("list_order") > 0).alias("is_nested"),
            (F.count(F.get("list_order", 0)) > 0).alias("in_list"),
        )
    )


def apply_rules(
    fields: DataFrame, templates: DataFrame, mapping_rules: DataFrame
) -> DataFrame:
    """Add ``mapping_template``, ``rule_no`` and ``field_type`` to the profiled fields, dropping all-null fields.

    Applies the first rule in the index's template that matches both the detected type and the full field name.
    """
    grouped_rules = mapping_rules.groupBy(
        "mapping_template", F.col("match_type").alias("detected_type")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("rule_no", "path_regex", "field_type"))
        ).alias("rules")
    )

    def matches_field(rule: Column) -> Column:
        anchored_regex = F.concat(F.lit(r"\A(?:"), rule["path_regex"], F.lit(r")\z"))
        return rule["path_regex"].isNull() | F.regexp_like("field", anchored_regex)

    default_types = F.create_map(
        *[
            F.lit(type_name)
            for pair in DEFAULT_FIELD_TYPES.items()
            for type_name in pair
        ]
    )
    non_null_fields = fields.filter(F.col("detected_type").isNotNull())
    fields_with_template = lookup_join(
        non_null_fields,
        templates.select("index_name", "mapping_template"),
        "index_name",
    )
    return (
        lookup_join(
            fields_with_template, grouped_rules, ["mapping_template", "detected_type"]
        )
        .withColumn("rule", F.get(F.filter("rules", matches_field), 0))
        .select(
            *fields.columns,
            "mapping_template",
            "rule.rule_no",
            F.coalesce(
                "rule.field_type",
                default_types[F.col("detected_type")],
                "detected_type",
            ).alias("field_type"),
        )
    )


def map_fields(
    index_docs: DataFrame, templates: DataFrame, mapping_rules: DataFrame
) -> DataFrame:
    """Build the mapping table with the detected type and search field type of each field in each index."""
    return apply_rules(
        profile(index_docs).select(*FIELD_KEY, "detected_type"),
        templates,
        mapping_rules,
    )


def warn_about_default_mappings(indices: DataFrame) -> None:
    """Log the number of indices without a ``mapping_template``."""
    indices_without_template = (
        indices.filter(F.col("mapping_template").isNull())
        .select("index_name")
        .distinct()
    )
    log_findings(
        indices_without_template.withColumn(
            "problem", F.lit("indices without a mapping template")
        ),
        "index_name",
    )


def find_type_conflicts(
    index_docs: DataFrame, patterns: tuple[str, ...] = (EVENTS, ANALYTES, VARIABLES)
) -> DataFrame:
    """Find top-level fields with conflicting value types within a data view. These break filters on the view."""
    view_docs = index_docs.filter(F.size(matching_views(patterns)) > 0)
    value_type = F.when(F.col("value_type").isin("long", "double"), "number").otherwise(
        F.col("value_type")
    )
    return (
        explode_top_level_values(view_docs, ["index_name"])
        .groupBy(*FIELD_KEY, "value_type")
        .count()
        .withColumn(
            "view_pattern",
            F.explode(F.when(F.col("value_type") != "null", matching_views(patterns))),
        )
        .groupBy("view_pattern", "field", value_type.alias("value_type"))
        .agg(
            F.count_distinct("index_name").alias("n_indices"),
            F.sum("count").alias("n_docs"),
            F.min("index_name").alias("first_index"),
        )
        .withColumn(
            "n_types", F.count("*").over(Window.partitionBy("view_pattern", "field"))
        )
        .filter(F.col("n_types") > 1)
        .drop("n_types")
    )
