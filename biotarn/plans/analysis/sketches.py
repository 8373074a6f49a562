"""Approximate aggregates for dashboards, computed from mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean_columns
from biotarn.model import register
from biotarn.model.descriptors import get_dataset_terms
from biotarn.model.indices import DATASET, SUBJECT, get_dated_events, events
from biotarn.operators.columns import with_columns_once
from biotarn.operators.joins import lookup_join
from biotarn.runtime.scratch import materialize
from biotarn.runtime.session import get_task_count
from biotarn.sources.versioned import VersionedTable

# Sketches keep 2**14 entries, which gives a standard error of about 0.8 %.
SKETCH_BITS = 14
TERMS_PER_BLOCK = 64

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_WATERMARK_SCHEMA = "last_doc_id bigint, checksum bigint"


def update_subject_sketches(table: VersionedTable, index_docs: DataFrame) -> None:
    """Incrementally update the stored HLL sketches per data type and year from the indexed documents.

    Only documents above the ``doc_id`` watermark are parsed and merged in. Sketches do not support
    deletion, so they are fully rebuilt if any earlier document has been deleted or replaced.
    """
    version = table.next_version()
    watermark = table.read("seen", _WATERMARK_SCHEMA).first()
    is_processed = (
        F.col("doc_id") <= watermark.last_doc_id
        if watermark and watermark.last_doc_id is not None
        else F.lit(False)
    )
    doc_hash = F.xxhash64("doc_id", "loaded_at")
    watermark_aggs = [
        F.max("doc_id"),
        F.bit_xor(doc_hash),
        F.bit_xor(F.when(is_processed, doc_hash)),
    ]
    new_watermark = materialize(
        index_docs.agg(*watermark_aggs).toDF("last_doc_id", "checksum", "of_seen")
    )
    is_incremental = (
        watermark is not None and new_watermark.first().of_seen == watermark.checksum
    )
    sketches = (
        get_dated_events(
            index_docs.filter(~is_processed) if is_incremental else index_docs,
            "dataset.datatype",
        )
        .filter(F.col("dataset_datatype").isNotNull())
        .groupBy(
            F.lower("dataset_datatype").alias("datatype"),
            F.year("event_date").alias("year"),
        )
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg(SUBJECT, SKETCH_BITS).alias("subjects"),
        )
    )
    merged = (
        table.read("rows", sketches.schema)
        .filter(F.lit(is_incremental))
        .unionByName(sketches)
        .groupBy("datatype", "year")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_union_agg("subjects").alias("subjects"),
        )
    )
    table.commit(version, rows=merged, seen=new_watermark.drop("of_seen"))


def estimate_subjects(table: VersionedTable) -> DataFrame:
    """Return event counts and approximate distinct subjects per data type, by year and for ``all`` years."""
    periods = F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
    return (
        table.read()
        .withColumn("period", periods)
        .groupBy("datatype", "period")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("subjects")).alias("approx_subjects"),
        )
    )


def sketch_terms(index_docs: DataFrame) -> DataFrame:
    """Build a theta sketch of study subjects (``people``) per subject ``term``, omitting terms with none."""
    dataset_sketches = (
        events(index_docs, DATASET, SUBJECT)
        .dropna(subset=["dataset_filename", SUBJECT])
        .groupBy("dataset_filename")
        .agg(F.theta_sketch_agg(SUBJECT, SKETCH_BITS).alias("people"))
    )
    return (
        lookup_join(
            get_dataset_terms(index_docs), dataset_sketches, "dataset_filename", "inner"
        )
        .groupBy("term")
        .agg(F.theta_union_agg("people", SKETCH_BITS).alias("people"))
    )


def estimate_term_overlap(index_docs: DataFrame) -> DataFrame:
    """Estimate the number of study subjects shared by each pair of subject terms.

    The result covers all term pairs and is computed tile by tile from the sketches alone. Each sketch
    is replicated to the tiles in its row and column, so no subject-level join is needed.
    """
    sketches = materialize(sketch_terms(index_docs))
    num_tasks = get_task_count(index_docs.sparkSession)
    num_buckets = max(
        math.ceil(sketches.count() / TERMS_PER_BLOCK), 2 * math.isqrt(num_tasks)
    )

    def replicate(suffix: str, bucket_column: str, replica_column: str) -> DataFrame:
        return sketches.select(
            F.col("term").alias(f"term_{suffix}"),
            F.col("people").alias(f"people_{suffix}"),
            F.pmod(F.hash("term"), F.lit(num_buckets)).alias(bucket_column),
            F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias(
                replica_column
            ),
        ).repartition(num_tasks, "down", "across")

    pairs = replicate("a", "down", "across").join(
        replicate("b", "across", "down").hint("merge"), ["down", "across"]
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("people_a", "people_b"))
    return pairs.filter(F.col("term_a") < F.col("term_b")).select(
        "term_a", "term_b", overlap.alias("approx_shared")
    )


def describe_measures(register_rows: DataFrame) -> DataFrame:
    """Return the count, range and approximate percentiles per measure and sub-cohort, excluding sentinel codes."""
    measure_map = F.map_from_arrays(
        F.lit(list(register.MEASURES)), F.array(*register.MEASURES)
    )
    cells = register_rows.select(
        *clean_columns("delproj"), F.explode(measure_map).alias("measure", "cell")
    )
    readings = with_columns_once(cells, value=register.reading("cell")).filter(
        F.col("value").isNotNull()
    )
    probabilities = F.lit(list(PERCENTILES.values()))
    stats = readings.groupBy("delproj", "measure").agg(
        F.count("value").alias("n_readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.percentile_approx("value", probabilities, PERCENTILE_ACCURACY).alias(
            "percentiles"
        ),
    )
    percentile_columns = {
        name: F.col("percentiles")[i] for i, name in enumerate(PERCENTILES)
    }
    return stats.withColumns(percentile_columns).drop("percentiles")
