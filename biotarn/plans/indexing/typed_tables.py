"""Store indices as typed Parquet tables so that readers avoid parsing JSON on every query.

Each index has one column per discovered field, typed by its mapping; nested descriptor fields
are flattened into columns too. Most indices are tiny, so indices of the same kind share files,
sorted by index name, and the ``layout`` table records which columns belong to each index.

The conversion is lossless. If a value cannot be parsed as its column's type, such as a malformed
date, the document's full text is preserved in ``unparsed_body``.
"""

from __future__ import annotations

import operator
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotarn.functions.cells import parse_as
from biotarn.model.indices import in_view, index_kind, is_index_kind
from biotarn.operators.columns import common_type, union_by_name, widen
from biotarn.operators.fields import (
    CONTAINER_TYPES,
    may_be_nested,
    explode_nested_values,
    explode_top_level_values,
    with_fields,
)
from biotarn.operators.joins import lookup_join
from biotarn.plans.indexing.mappings import DOCUMENT_KEY, apply_rules, profile
from biotarn.runtime.filesystem import publishing
from biotarn.runtime.scratch import materialize
from biotarn.runtime.session import empty_dataframe, run_concurrently

# Spark column type for each non-text search field type.
COLUMN_TYPES = {
    "long": "bigint",
    "float": "double",
    "double": "double",
    "date": "date",
    "boolean": "boolean",
}

_COMMON = {
    "index_name": "string",
    "doc_id": "bigint",
    "loaded_at": "timestamp_ntz",
    "unparsed_body": "string",
}
_COLUMN_KEY = ["index_kind", "field", "data_type"]


class _FieldColumn(NamedTuple):
    """Column definition for a field. If its type varies within an index kind, each type gets its own ``stored_as`` column."""

    index_kind: str
    field: str
    data_type: str
    name: str
    stored_as: str

    @property
    def item_type(self) -> str:
        """The element type of an array column, or the data type of a scalar column."""
        return self.data_type.removeprefix("array<").removesuffix(">")

    def text(self) -> Column:
        """Return the raw value as a string or array of strings; null for indices without this column."""
        raw_value = F.col("_leaves")[self.field]
        flat_value = F.col(f"_text_{self.name}")
        if self.item_type == self.data_type:
            raw_value = F.coalesce(F.get(raw_value, 0), flat_value)
        else:
            raw_value = F.coalesce(
                raw_value, F.when(flat_value.isNotNull(), F.array(flat_value))
            )
        return (
            raw_value
            if self.stored_as == self.name
            else F.when(F.array_contains("_columns", self.stored_as), raw_value)
        )

    def value(self) -> Column:
        """Return the typed value, with null wherever parsing fails."""
        if self.item_type == self.data_type:
            return parse_as(self.text(), self.data_type)
        return F.transform(self.text(), lambda item: parse_as(item, self.item_type))

    def misfits(self) -> Column:
        """Return whether the value, or any of its array elements, failed to parse."""
        if self.item_type == self.data_type:
            return self.text().isNotNull() & F.col(self.stored_as).isNull()
        return F.exists(self.stored_as, lambda item: item.isNull())


def _column_type() -> Column:
    """Return the Spark data type for a mapped field.

    Mappings are inferred from the first value, so two common errors are corrected here: a decimal
    field whose first value was an integer, and a date field whose first value was malformed.
    """
    mapped_type = F.create_map(
        *[F.lit(type_name) for pair in COLUMN_TYPES.items() for type_name in pair]
    )[F.col("field_type")]
    item_type = (
        F.when((mapped_type == "bigint") & (F.col("n_double") > 0), "double")
        .when(
            (F.col("detected_type") == "string")
            & (F.col("n_date") > F.col("n_string")),
            "date",
        )
        .otherwise(F.coalesce(mapped_type, F.lit("string")))
    )
    return F.when(F.col("in_list"), F.format_string("array<%s>", item_type)).otherwise(
        item_type
    )


def _make_unique_column_names(fields: Iterable[str]) -> dict[str, str]:
    """Map fields to sanitized column names that are unique under Spark's case-insensitive resolution."""
    names, used_names = {}, set(_COMMON)
    for field in sorted(set(fields)):
        base_name = re.sub(r"[^0-9A-Za-z]+", "_", field).strip("_") or "field"
        name, suffix = base_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names[field] = name
    return names


def _build_field_columns(fields: DataFrame) -> list[_FieldColumn]:
    """Collect the column definitions to the driver, since a Spark plan needs explicit table schemas."""
    field_types = sorted(fields.select(*_COLUMN_KEY).distinct().collect())
    names = _make_unique_column_names(row.field for row in field_types)
    n_types = Counter((row.index_kind, row.field) for row in field_types)
    columns = []
    for row in field_types:
        suffix = (
            "__" + re.sub(r"\W", "", row.data_type)
            if n_types[row.index_kind, row.field] > 1
            else ""
        )
        columns.append(_FieldColumn(*row, names[row.field], names[row.field] + suffix))
    return columns


def _extract_leaf_values(documents: DataFrame, nested_values: DataFrame) -> DataFrame:
    """Build a map from each leaf field to its non-null values, for every document that may be nested."""
    top_level_values = explode_top_level_values(
        documents.filter(may_be_nested()), DOCUMENT_KEY
    )
    sorted_values = F.sort_array(
        F.collect_list(
            F.struct("list_order", F.col("value").cast("string").alias("text"))
        )
    )
    return (
        top_level_values.unionByName(nested_values, allowMissingColumns=True)
        .filter(~F.col("value_type").isin("null", *CONTAINER_TYPES))
        .groupBy(*DOCUMENT_KEY, "field")
        .agg(sorted_values["text"].alias("texts"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("field", "texts"))).alias(
                "_leaves"
            )
        )
    )


def _build_typed_rows(documents: DataFrame, columns: list[_FieldColumn]) -> DataFrame:
    """Parse the documents of one index kind into typed columns, with rows clustered by index."""
    rows = documents.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    rows = rows.withColumn(
        "_flat", F.when(F.col("_leaves").isNull(), F.col("body"))
    ).withColumnRenamed("body", "_body")
    text_columns = {column.field: f"_text_{column.name}" for column in columns}
    extracted = with_fields(
        rows, *text_columns, names=list(text_columns.values()), text="_flat"
    )
    typed = extracted.withColumns(
        {column.stored_as: column.value() for column in columns}
    )

    parse_failures = [
        column.misfits() for column in columns if column.item_type != "string"
    ]
    all_null = ~F.array_contains(
        F.array(F.lit(False), *[F.col(c.stored_as).isNotNull() for c in columns]), True
    )
    is_incomplete = F.array_contains(F.array(all_null, *parse_failures), True)
    result = typed.withColumn("unparsed_body", F.when(is_incomplete, F.col("_body")))
    return result.select(*_COMMON, *[column.stored_as for column in columns])


def write_typed_tables(
    index_docs: DataFrame, templates: DataFrame, mapping_rules: DataFrame, path: str
) -> None:
    """Write the indices of each kind to ``<path>/<kind>``, and their column metadata to ``<path>/layout``."""
    spark = index_docs.sparkSession
    nested_values = explode_nested_values(index_docs, DOCUMENT_KEY)
    mappings = apply_rules(profile(index_docs, nested_values), templates, mapping_rules)
    typed_mappings = mappings.withColumns(
        {"index_kind": index_kind(), "data_type": _column_type()}
    )
    fields = materialize(typed_mappings.select("index_name", *_COLUMN_KEY, "is_nested"))
    columns = _build_field_columns(fields)

    schema = ", ".join(f"{name} string" for name in _FieldColumn._fields)
    field_columns = lookup_join(
        fields, spark.createDataFrame(columns, schema), _COLUMN_KEY
    )
    indices = (
        index_docs.select("index_name")
        .distinct()
        .withColumn("index_kind", index_kind())
    )
    layout = materialize(
        indices.join(field_columns, ["index_name", "index_kind"], "left")
    )

    variants_by_index = layout.groupBy("index_name").agg(
        F.collect_list(
            F.when(F.col("stored_as") != F.col("name"), F.col("stored_as"))
        ).alias("_columns")
    )
    documents = lookup_join(
        index_docs.select(*DOCUMENT_KEY, "loaded_at", "body"),
        variants_by_index,
        "index_name",
    )
    flat_docs = documents.withColumn(
        "_leaves", F.lit(None).cast("map<string,array<string>>")
    )
    docs_with_leaves = documents.join(
        _extract_leaf_values(index_docs, nested_values), DOCUMENT_KEY, "left"
    )

    def write_kind(folder: str, kind: str, has_nested: bool) -> None:
        rows = (docs_with_leaves if has_nested else flat_docs).filter(
            is_index_kind(kind)
        )
        _build_typed_rows(
            rows, [column for column in columns if column.index_kind == kind]
        ).write.parquet(f"{folder}/{kind}")

    kinds = layout.groupBy("index_kind").agg(F.bool_or("is_nested")).collect()
    with publishing(spark, path) as staging_path:
        layout.write.parquet(f"{staging_path}/layout")
        run_concurrently(
            spark, [partial(write_kind, staging_path, *kind) for kind in kinds]
        )


def _read_kind(
    spark: SparkSession, folder: str, columns: list[_FieldColumn], index_filter: Column
) -> DataFrame:
    columns_by_name = defaultdict(list)
    for column in sorted(columns):
        columns_by_name[column.name].append(column)
    merged_columns = []
    for name, variants in columns_by_name.items():
        target_type = common_type([variant.data_type for variant in variants])
        merged_columns.append(
            F.coalesce(
                *[widen(F.col(v.stored_as), v.data_type, target_type) for v in variants]
            ).alias(name)
        )
    return (
        spark.read.parquet(folder)
        .filter(index_filter)
        .select(*_COMMON, *merged_columns)
    )


def read_typed_tables(spark: SparkSession, path: str, *patterns: str) -> DataFrame:
    """Read and union the indices matching any pattern, selecting only their columns and widening conflicting types."""
    index_filter = reduce(operator.or_, map(in_view, patterns), F.lit(False))
    layout = spark.read.parquet(f"{path}/layout").filter(index_filter)
    column = F.when(F.col("stored_as").isNotNull(), F.struct(*_FieldColumn._fields))
    # Safe to collect: one row per kind, bounded in total by the number of columns written.
    kinds = sorted(layout.groupBy("index_kind").agg(F.collect_set(column)).collect())
    if not kinds:
        return empty_dataframe(
            spark,
            ", ".join(f"{name} {data_type}" for name, data_type in _COMMON.items()),
        )
    tables = [
        _read_kind(
            spark, f"{path}/{kind}", [_FieldColumn(*row) for row in rows], index_filter
        )
        for kind, rows in kinds
    ]
    return union_by_name(tables)
