"""Extraction of known fields and discovery of unknown fields in JSON documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import quoted_col, parse_date
from biotarn.functions.json_text import parse_keys, parse_object
from biotarn.operators.columns import with_columns_once
from biotarn.runtime.scratch import checkpoint

CONTAINER_TYPES = ("object", "list")

# Optional column that stores the precomputed result of may_be_nested. Null means unknown.
NESTED_FLAG_COLUMN = "may_be_nested"


def column_name(key: str) -> str:
    """The column that holds a field: ``dataset.filename`` becomes ``dataset_filename``."""
    return key.replace(".", "_")


def extracted(key: str) -> str:
    """Return the name of the optional pre-extracted column for a top-level key, which lets readers skip parsing."""
    return "body__" + key.replace(".", "__")


def with_fields(
    documents: DataFrame, *keys: str, names: Sequence[str] = (), text: str = "body"
) -> DataFrame:
    """Extract top-level keys from the JSON column ``text`` as string columns, parsing each document at most once.

    A field is null if it is missing, if it is JSON null, or if the document is not a JSON object.
    """
    names = names or [column_name(key) for key in keys]
    available_cols = set(documents.columns) if text == "body" else set()
    if available_cols.issuperset(map(extracted, keys)):
        return documents.withColumns(
            {name: quoted_col(extracted(key)) for name, key in zip(names, keys)}
        )
    return documents.select(
        "*", F.inline_outer(F.array(parse_keys(text, keys))).alias(*names)
    )


def may_be_nested() -> Column:
    """Check without parsing whether ``body`` may contain a list or nested object. False positives are possible."""
    return F.col("body").contains("[") | F.ltrim("body", F.lit("{")).contains("{")


def filter_possibly_nested(documents: DataFrame) -> DataFrame:
    """Keep documents that satisfy :func:`may_be_nested`, using the flag column for predicate pushdown if present."""
    if NESTED_FLAG_COLUMN in documents.columns:
        documents = documents.filter(
            F.col(NESTED_FLAG_COLUMN) | F.col(NESTED_FLAG_COLUMN).isNull()
        )
    return documents.filter(may_be_nested())


def filter_flat(documents: DataFrame) -> DataFrame:
    """Keep documents with a non-null body that :func:`filter_possibly_nested` excludes, using the same pushdown."""
    if NESTED_FLAG_COLUMN in documents.columns:
        documents = documents.filter(
            ~F.col(NESTED_FLAG_COLUMN) | F.col(NESTED_FLAG_COLUMN).isNull()
        )
    return documents.filter(~may_be_nested())


def _explode_children(parents_df: DataFrame, variant: Column) -> DataFrame:
    """Explode a variant into one row per child, with its ``key`` or ``pos``, ``value`` and ``value_type``."""
    exploded_df = parents_df.sparkSession.tvf.variant_explode(F.col("_parent").outer())
    children_df = (
        parents_df.withColumn("_parent", variant).drop("value").lateralJoin(exploded_df)
    )
    variant_type = F.col("_stored_as")
    is_date = parse_date(F.col("value").cast("string")).isNotNull()
    value_type = (
        F.when(variant_type == "STRING", F.when(is_date, "date").otherwise("string"))
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "list")
        # Integers that overflow 64 bits are stored as decimals with a precision of 19 or more.
        .when(
            (variant_type == "BIGINT")
            | variant_type.isin(
                [f"DECIMAL({precision},0)" for precision in range(19, 39)]
            ),
            "long",
        )
        .otherwise("double")
    )
    return with_columns_once(
        children_df.withColumn("_stored_as", F.schema_of_variant("value")),
        value_type=value_type,
    )


def explode_top_level_values(
    documents: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per top-level key with ``passthrough_cols``, ``field``, the variant ``value`` and ``value_type``.

    ``value_type`` is one of null, date, string, long, double, boolean, object or list.
    """
    return _explode_children(documents, parse_object("body")).select(
        *passthrough_cols, F.col("key").alias("field"), "value", "value_type"
    )


def explode_nested_values(
    documents: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`explode_top_level_values`, but for scalars inside lists and nested objects at any depth.

    ``field`` is the dot-separated key path, ``steps`` lists the keys and 1-based list positions, and
    ``list_order`` is the sort key for a field's values within a document. Each iteration explodes
    one nesting level, and flat documents are not parsed.
    """
    is_container = F.col("value_type").isin(*CONTAINER_TYPES)
    is_list_element = F.col("key").isNull()
    level_df = explode_top_level_values(
        filter_possibly_nested(documents), passthrough_cols
    ).withColumns(
        {"steps": F.array("field"), "list_order": F.array().cast("array<int>")}
    )
    child_path_exprs = {
        "field": F.concat_ws(".", "field", "key"),
        "steps": F.array_append(
            "steps", F.coalesce("key", (F.col("pos") + 1).cast("string"))
        ),
        "list_order": F.when(
            is_list_element, F.array_append("list_order", F.col("pos"))
        ).otherwise(F.col("list_order")),
    }
    level_dfs = []
    while not level_dfs or not level_df.filter(is_container).isEmpty():
        children_df = _explode_children(
            level_df.filter(is_container), F.col("value")
        ).withColumns(child_path_exprs)
        level_df = checkpoint(children_df.select(*level_df.columns))
        level_dfs.append(level_df)
    return reduce(DataFrame.unionByName, level_dfs).filter(~is_container)
