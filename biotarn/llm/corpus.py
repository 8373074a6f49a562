"""Shared definitions and helpers for corpus tables, documents and word splitting."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotarn.operators.joins import size_aware_lookup_join
from biotarn.runtime.reporting import log
from biotarn.runtime.session import apply_defaults
from biotarn.sources.tables import table_path

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SPACE_BYTE = re.compile(SPACE.encode())
_CHUNK_BYTES = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table from a corpus directory."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, logging a warning if any rows are dropped.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_by`` value is kept.
    If all keys are unique and non-null, the input is returned unchanged; this check shuffles only the keys.
    """
    key_counts_df = df.groupBy(F.col(key).alias("id")).count()
    if key_counts_df.filter((F.col("count") > 1) | F.col("id").isNull()).count() == 0:
        return df
    log.warning("some rows lack or repeat a %s; one row is used for each value", key)
    row = F.struct("*")
    keyed_df = df.filter(F.col(key).isNotNull()).select(key, order_by, row.alias("row"))
    return (
        keyed_df.groupBy(key)
        .agg(F.max_by("row", F.struct(order_by, F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def get_unique_documents(documents_df: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and UTF-8 ``data``, deduplicated with :func:`deduplicate_by_id`."""
    unique_df = deduplicate_by_id(
        documents_df.select(F.col("doc_id").cast("long"), "text")
    )
    return unique_df.select("doc_id", text_bytes().alias("data"))


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the materialized table ``excluded_df``, preserving all columns."""
    packed_df = documents_df.select("doc_id", F.struct("*").alias("row"))
    return size_aware_lookup_join(
        packed_df, excluded_df.select("doc_id"), "doc_id", "left_anti"
    ).select("row.*")


def iter_word_chunks(data: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a text in order, in chunks of about 1 MB, to limit memory use on long texts."""
    start = 0
    while start < len(data):
        delimiter = _SPACE_BYTE.search(data, start + _CHUNK_BYTES)
        end = delimiter.end() if delimiter else len(data)
        yield data[start:end].split()
        start = end
