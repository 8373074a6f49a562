"""Convert hand-written descriptors and variable dictionaries to search documents.

These files have no fixed schema, so they are handled as maps of variant values, and every key,
even a misspelled one, is passed through.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.json_text import (
    encode_member,
    encode_value,
    join_members,
    preserve_whole_floats,
    parse_object,
)
from biotarn.model import manifest as plan
from biotarn.model.indices import DATASET, VARIABLE_ATTRIBUTES
from biotarn.operators.columns import with_columns_once
from biotarn.operators.fields import (
    CONTAINER_TYPES,
    explode_nested_values,
    explode_top_level_values,
    with_fields,
)
from biotarn.operators.joins import lookup_join
from biotarn.plans.curation.publishing import Output, Publisher
from biotarn.runtime.scratch import materialize
from biotarn.sources.meta_files import parse_meta_files

VARIABLE_KEY = r"^var[0-9]+\z"

_Encoder = Callable[[Column, Column], Column]
_Transform = Callable[[DataFrame], DataFrame]


class MetaDocuments(NamedTuple):
    """The ``output`` to publish, and its gold ``documents`` with ``gold_path``, ``gold_file`` and ``body`` columns."""

    output: Output
    documents: DataFrame


def _as_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def _parse_body() -> Column:
    return _as_map(parse_object(preserve_whole_floats("body")))


def _as_list(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _is_non_null(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _encode_variant_member(key: Column, value: Column) -> Column:
    return encode_member(key, F.to_json(value))


def _encode_entries(
    entries: Column, encode: _Encoder = _encode_variant_member
) -> Column:
    return F.transform(
        F.map_entries(entries), lambda entry: encode(entry["key"], entry["value"])
    )


def _encode_with_bronze_path(
    content: Column, bronze_path: Column, encode: _Encoder
) -> Column:
    """The file's content as JSON, with the real bronze path in place of whatever ``dataset.filename`` said."""
    dataset_members = _encode_entries(
        F.map_filter(_as_map(content["dataset"]), lambda key, _: key != "filename")
    )
    filename = F.array(encode_member(F.lit("filename"), encode_value(bronze_path)))
    dataset_json = join_members(
        F.concat(filename, F.coalesce(dataset_members, F.array()))
    )
    other_members = _encode_entries(
        F.map_filter(content, lambda key, _: key != "dataset"), encode
    )
    return join_members(
        F.array_append(other_members, encode_member(F.lit("dataset"), dataset_json))
    )


def _encode_non_null_attributes(key: Column, value: Column) -> Column:
    attributes = F.map_filter(
        _as_map(value), lambda _, attribute: _is_non_null(attribute)
    )
    return encode_member(
        key, F.coalesce(join_members(_encode_entries(attributes)), F.to_json(value))
    )


def _encode_flattened(key: Column, value: Column) -> Column:
    """Flatten a map to ``key.child``, and a list to ``key1``, ``key2``, ... (or just ``key`` for a single item)."""
    children, items = _as_map(value), _as_list(value)
    numbered_members = F.transform(
        items,
        lambda item, i: _encode_variant_member(
            F.concat(key, (i + 1).cast("string")), item
        ),
    )
    return (
        F.when(
            children.isNotNull(),
            _encode_entries(
                children,
                lambda child, v: _encode_variant_member(
                    F.concat_ws(".", key, child), v
                ),
            ),
        )
        .when(
            F.array_size(items) == 1,
            F.array(_encode_variant_member(key, F.get(items, 0))),
        )
        .when(items.isNotNull(), numbered_members)
        .otherwise(F.array(_encode_variant_member(key, value)))
    )


def flatten_descriptors(descriptors: DataFrame) -> DataFrame:
    """Flatten each ``body`` one level; anything deeper stays nested."""
    flattened_body = join_members(
        F.flatten(_encode_entries(_parse_body(), _encode_flattened))
    )
    return descriptors.withColumns({"body": flattened_body, "position": F.lit(0)})


def lengthen_dictionaries(dictionaries: DataFrame) -> DataFrame:
    """Explode each silver dictionary into one ``body`` per variable and alias.

    All documents from a dictionary have the same keys: the union of the attributes set on its variables.
    """
    content = F.col("content")
    passthrough_columns = [name for name in dictionaries.columns if name != "body"]

    def get_aliases(variable: Column) -> Column:
        return F.coalesce(_as_list(variable["aliases"]), F.array(variable["aliases"]))

    def get_populated_keys(variable: Column) -> Column:
        return F.filter(
            F.map_keys(variable),
            lambda key: (key != "aliases")
            | F.exists(get_aliases(variable), _is_non_null),
        )

    variables = F.map_values(
        F.map_filter(content, lambda key, _: key.rlike(VARIABLE_KEY))
    )
    parsed = with_columns_once(dictionaries, content=_parse_body()).select(
        *passthrough_columns,
        F.try_variant_get(content["dataset"], "$.filename", "string").alias("filename"),
        F.filter(
            F.transform(variables, _as_map), lambda variable: F.size(variable) > 0
        ).alias("variables"),
    )
    keys = F.sort_array(
        F.array_distinct(F.flatten(F.transform("variables", get_populated_keys)))
    )
    rows = (
        with_columns_once(parsed, keys=keys)
        .select(
            *passthrough_columns,
            "filename",
            "keys",
            F.posexplode("variables").alias("variable_no", "variable"),
        )
        .select(
            "*",
            F.posexplode_outer(get_aliases(F.col("variable"))).alias(
                "alias_no", "alias"
            ),
        )
    )
    attributes = F.transform(
        "keys",
        lambda key: _encode_variant_member(
            key,
            F.when(key == "aliases", F.col("alias")).otherwise(F.col("variable")[key]),
        ),
    )
    body = join_members(
        F.array_append(
            attributes, encode_member(F.lit(DATASET), encode_value("filename"))
        )
    )
    # Combine both indices into one sort key: aliases get ascending values in [variable_no, variable_no + 1).
    position = F.col("variable_no") + 1 - 1 / (F.coalesce("alias_no", F.lit(0)) + 1)
    return rows.select(
        *passthrough_columns, position.alias("position"), body.alias("body")
    )


def _attach_meta_bodies(
    targets: DataFrame, meta_files: DataFrame, encode: _Encoder
) -> DataFrame:
    """Add each target's meta file as ``body``, with the bronze path set, or an ``error`` if the file is unreadable."""
    referenced_files = meta_files.join(
        targets.select(F.col("meta_file").alias("file_path")).distinct(),
        "file_path",
        "left_semi",
    )
    parsed = parse_meta_files(referenced_files).withColumnRenamed(
        "file_path", "meta_file"
    )
    joined = with_columns_once(
        lookup_join(targets, parsed, "meta_file"), content=_parse_body()
    )
    body = _encode_with_bronze_path(F.col("content"), F.col("file_path"), encode).alias(
        "body"
    )
    return materialize(
        joined.select(
            "gold_path",
            "gold_file",
            "index_name",
            "silver_path",
            "meta_file",
            "error",
            body,
        )
    )


def _select_targets(datasets: DataFrame, kind: str, silver_path: Column) -> DataFrame:
    targets = plan.targets(datasets).filter(F.col("kind") == kind)
    return targets.withColumn(
        "silver_path", plan.suffix_duplicate_path(silver_path, F.col("kind_no"))
    )


def _find_invalid_meta_files(enriched_targets: DataFrame) -> DataFrame:
    return enriched_targets.filter(F.col("body").isNull()).select(
        F.when(F.col("error").isNull(), "missing meta files")
        .otherwise("unreadable meta files")
        .alias("problem"),
        F.coalesce("meta_file", "gold_path").alias("path"),
        F.col("error").alias("detail"),
    )


def _find_key_collisions(documents: DataFrame) -> DataFrame:
    """Return findings for keys that collide after flattening, e.g. ``terms: [a, b]`` and ``terms1: c``."""
    keys = documents.select(
        "gold_file", F.explode(F.json_object_keys("body")).alias("detail")
    )
    duplicate_keys = (
        keys.groupBy(F.col("gold_file").alias("path"), "detail")
        .count()
        .filter("count > 1")
    )
    return duplicate_keys.select(
        F.lit("descriptor keys that clash, of which readers see the last").alias(
            "problem"
        ),
        "path",
        "detail",
    )


def _build_meta_documents(
    name: str, enriched_targets: DataFrame, to_gold: _Transform
) -> MetaDocuments:
    """Prepare each ``body`` as one line of JSON (also valid YAML) for silver, and apply ``to_gold`` for gold."""
    valid_targets = enriched_targets.filter(F.col("body").isNotNull())
    documents = materialize(
        to_gold(valid_targets.select("gold_path", "gold_file", "body"))
    )
    destinations = F.stack(
        F.lit(2), "silver_path", F.lit(None), "gold_file", "index_name"
    ).alias("file_path", "index_name")
    files = valid_targets.select(
        destinations, F.md5(F.concat_ws(" ", "index_name", "body")).alias("fingerprint")
    )
    silver_rows = valid_targets.select(
        F.col("silver_path").alias("content_key"), F.lit(0).alias("position"), "body"
    )
    rows = silver_rows.union(documents.select("gold_file", "position", "body"))
    body = F.col("body")
    output = Output(
        name,
        files.withColumn("content_key", F.col("file_path")),
        lambda _: rows,
        ["position"],
        body,
        body,
    )
    return MetaDocuments(output, documents.drop("position"))


def descriptors(
    publisher: Publisher, datasets: DataFrame, meta_files: DataFrame
) -> MetaDocuments:
    """Prepare the datasets' descriptors, and report missing or unreadable files and key collisions."""
    enriched_targets = _attach_meta_bodies(
        _select_targets(datasets, "dataset", plan.descriptor_path()),
        meta_files,
        _encode_variant_member,
    )
    prepared = _build_meta_documents(
        "descriptors", enriched_targets, flatten_descriptors
    )
    publisher.report(
        "descriptors",
        _find_invalid_meta_files(enriched_targets).union(
            _find_key_collisions(prepared.documents)
        ),
    )
    return prepared


def dictionaries(
    publisher: Publisher, datasets: DataFrame, meta_files: DataFrame
) -> MetaDocuments:
    """Prepare the datasets' dictionaries, and report missing or unreadable files."""
    targets = _select_targets(datasets, "vardict", plan.dictionary_path())
    enriched_targets = _attach_meta_bodies(
        targets, meta_files, _encode_non_null_attributes
    )
    publisher.report("dictionaries", _find_invalid_meta_files(enriched_targets))
    return _build_meta_documents(
        "dictionaries", enriched_targets, lengthen_dictionaries
    )


def explode_descriptor_values(documents: DataFrame) -> DataFrame:
    """Explode gold descriptors into one row per non-null scalar, with its ``field``, ``subfield`` and ``value``."""
    documents = documents.withColumn("body", preserve_whole_floats("body"))
    top_level_values = explode_top_level_values(documents, ["gold_path"]).withColumn(
        "steps", F.array("field")
    )
    values = top_level_values.unionByName(
        explode_nested_values(documents, ["gold_path"]).drop("list_order")
    )
    return values.filter(~F.col("value_type").isin("null", *CONTAINER_TYPES)).select(
        "gold_path",
        F.get("steps", 0).alias("field"),
        F.array_join(F.slice("steps", 2, F.size("steps")), ".").alias("subfield"),
        F.col("value").cast("string").alias("value"),
    )


def build_variable_table(documents: DataFrame) -> DataFrame:
    """Convert gold variable documents to a table with one column per standard attribute."""
    rows = with_fields(documents, DATASET, *VARIABLE_ATTRIBUTES).drop(
        "gold_file", "body"
    )
    return rows.withColumnsRenamed({"id": "variable_id", "aliases": "alias"})
