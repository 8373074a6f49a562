"""Approximate nearest neighbours by inner product, using cross-polytope LSH (Andoni et al., 2015).

Each hash applies a pseudorandom rotation (three rounds of sign flips and fast Hadamard transforms)
to a unit vector and returns the nearest signed axis. A bucket id concatenates enough hashes to keep
the bucket size constant. Every vector is stored in one bucket per table; a query also probes the
next nearest buckets. Spark groups vectors and queries by bucket, where candidates are scored exactly.

The number of probes needed depends on the data, so a sample of queries is first answered by brute
force. The search then uses the fewest probes that reach the target recall on that sample.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotarn.llm.corpus import deduplicate_by_id
from biotarn.operators.joins import size_aware_lookup_join
from biotarn.operators.tiles import search_in_tiles
from biotarn.runtime.reporting import log
from biotarn.runtime.scratch import materialize
from biotarn.runtime.tasks import arrow_schema, rows_to_batch, map_partitions

_TOP_K_SCHEMA = "query_id long, vec_id array<long>, score array<double>"
_MAX_BATCH_CELLS = 2**20


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the last axis, whose length must be a power of two."""
    width = values.shape[-1]
    for _ in range(width.bit_length() - 1):
        even, odd = values[..., 0::2], values[..., 1::2]
        values = np.concatenate([even + odd, even - odd], axis=-1)
    return values / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables of ``2 ** bits`` buckets each, for vectors of up to ``width`` dimensions (a power of two)."""

    n_tables: int
    bits: int
    width: int
    seed: int

    def buckets(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return ``n_probes`` bucket ids per vector and table, nearest first. Ids are unique across tables."""
        batch_size = max(1, _MAX_BATCH_CELLS // (self.n_tables * self.width * n_probes))
        return np.concatenate(
            [
                self._probe(vectors[i : i + batch_size], n_probes)
                for i in range(0, len(vectors), batch_size)
            ]
        )

    def _probe(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        normalised = np.pad(
            vectors / np.abs(vectors).max(axis=1, keepdims=True),
            [(0, 0), (0, self.width - vectors.shape[1])],
        )
        normalised = (
            normalised / np.linalg.norm(normalised, axis=1, keepdims=True)
        ).astype(np.float32)
        shape = (len(vectors), self.n_tables, -1)
        bucket_ids = np.tile(np.arange(self.n_tables), len(vectors)).reshape(shape)
        scores = np.zeros(bucket_ids.shape, np.float32)
        for remaining_bits in range(self.bits, 0, -self.width.bit_length()):
            rotated = normalised[:, np.newaxis]
            for signs in rng.choice(
                np.float32([-1, 1]), (3, self.n_tables, self.width)
            ):
                rotated = hadamard_transform(rotated * signs)
            # The last hash uses fewer axes if fewer bits remain in the bucket id.
            projections = rotated[..., : 2 ** (remaining_bits - 1)]
            axis_scores = np.concatenate([projections, -projections], axis=-1)
            joint_scores = (
                scores[..., np.newaxis] + axis_scores[..., np.newaxis, :]
            ).reshape(shape)
            top_idx = (
                joint_scores.argmax(-1, keepdims=True)
                if n_probes == 1
                else np.argsort(-joint_scores, stable=True)[..., :n_probes]
            )
            prefix_idx, axis_idx = np.divmod(top_idx, axis_scores.shape[-1])
            bucket_ids = (
                np.take_along_axis(bucket_ids, prefix_idx, -1) * axis_scores.shape[-1]
                + axis_idx
            )
            scores = np.take_along_axis(joint_scores, top_idx, -1)
        return bucket_ids


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pa.table(rows)["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _search_top_k(
    k: int, stored: pa.Table | pa.RecordBatch, query_table: pa.Table
) -> Iterator[tuple]:
    """Yield the top ``k`` stored vectors by inner product for each query, excluding the query itself."""
    if not len(stored) or not len(query_table):
        return
    vectors = _to_matrix(stored)
    queries = _to_matrix(query_table)
    ids = stored["vec_id"].to_numpy()
    # Rounding in a matrix product varies by position, so use it only to prune candidates. Rescore them
    # with a consistent summation order, so that identical vectors tie and a pair always has the same score.
    tolerances = 1e-12 * np.abs(vectors).max() * np.abs(queries).sum(axis=1)
    for query_id, query, approx_scores, tolerance in zip(
        query_table["vec_id"].to_pylist(), queries, queries @ vectors.T, tolerances
    ):
        cutoff = (
            np.partition(approx_scores, -k - 1)[-k - 1]
            if len(approx_scores) > k
            else -np.inf
        )
        candidate_idx = np.flatnonzero(
            ~(approx_scores < cutoff - tolerance) & (ids != query_id)
        )
        scores = (vectors[candidate_idx] * query).sum(axis=1)
        top_idx = np.lexsort((ids[candidate_idx], -scores))[:k]
        yield query_id, ids[candidate_idx[top_idx]], scores[top_idx]


def _merge_top_k(
    partial_results: DataFrame, k: int, max_occurrences: int = 1
) -> DataFrame:
    """Merge partial results into a distinct top ``k`` per query. A vector may appear up to ``max_occurrences`` times."""

    def aggregate_top_k(candidates: DataFrame, *keys: str | Column) -> DataFrame:
        sorted_pairs = F.sort_array(F.flatten(F.collect_list("best")))
        return candidates.groupBy(*keys).agg(
            F.slice(
                F.array_distinct(F.slice(sorted_pairs, 1, k * max_occurrences)), 1, k
            ).alias("best")
        )

    pairs = F.zip_with(
        "score",
        "vec_id",
        lambda score, vec_id: F.struct((-score).alias("far"), vec_id.alias("vec_id")),
    )
    candidates = partial_results.select(
        "query_id",
        pairs.alias("best"),
        (F.spark_partition_id() / 256).cast("int").alias("part"),
    )
    return aggregate_top_k(aggregate_top_k(candidates, "query_id", "part"), "query_id")


def _rank_neighbours(top_k: DataFrame) -> DataFrame:
    neighbours = top_k.select("query_id", F.posexplode("best"))
    return neighbours.select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0 - F.col("col.far")).alias("score"),
    )


def _get_valid_vectors(
    embeddings: DataFrame, is_query: Column
) -> tuple[DataFrame, int]:
    """Return the valid rows (``vec_id``, zero-padded ``vector``, ``is_query``) and their common dimension."""
    is_double = embeddings.schema["embedding"].dataType.simpleString() != "array<float>"
    vector = (
        F.col("embedding")
        .cast("array<double>" if is_double else "array<float>")
        .alias("vector")
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), vector, is_query.alias("is_query")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    rows = deduplicate_by_id(
        rows.filter(is_finite & F.exists("vector", lambda value: value != 0)),
        "vec_id",
        "vector",
    )
    dimension = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padding = F.array_repeat(F.lit(0).cast("float"), dimension - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", padding)), dimension


def _top_k_in_partition(
    k: int, sample: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    """Compute each query's top ``k`` over a partition, retaining only the current top vectors between batches."""
    retained, top_k = [], []
    for batch in batches:
        stored = pa.Table.from_batches([*retained, batch])
        top_k = list(_search_top_k(k, stored, sample))
        top_ids = np.concatenate([ids for _, ids, _ in top_k] or [[]])
        retained = stored.filter(
            np.isin(stored["vec_id"].to_numpy(), top_ids)
        ).to_batches()
    yield top_k


def _tune_probe_count(
    tables: CrossPolytopeTables,
    stored: DataFrame,
    sample: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Return the minimum number of probes per table that reaches the target ``recall`` on the query ``sample``."""
    ground_truth = _rank_neighbours(
        _merge_top_k(
            map_partitions(
                stored, partial(_top_k_in_partition, k, sample), _TOP_K_SCHEMA
            ),
            k,
        )
    )
    true_neighbours = size_aware_lookup_join(
        stored, materialize(ground_truth), "vec_id", "inner"
    ).toArrow()
    if not len(true_neighbours):
        return 1
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), true_neighbours["query_id"].to_numpy()
    )
    neighbour_buckets = tables.buckets(_to_matrix(true_neighbours), 1)

    def measure_recall(n_probes: int) -> float:
        probed = tables.buckets(_to_matrix(sample), n_probes)
        return np.mean(
            [
                (probed[i] == buckets).any()
                for i, buckets in zip(query_indices, neighbour_buckets)
            ]
        )

    upper_bound = 1
    while measure_recall(upper_bound) < recall:
        upper_bound *= 2
    min_probes = bisect_left(
        range(upper_bound), recall, upper_bound // 2 + 1, key=measure_recall
    )
    log.info(
        "%d probes in each of %d tables reach a recall of %.3f",
        min_probes,
        tables.n_tables,
        measure_recall(min_probes),
    )
    return min_probes


def _assign_buckets(
    rows: DataFrame, tables: CrossPolytopeTables, n_probes: int
) -> DataFrame:
    def with_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _MAX_BATCH_CELLS // (tables.n_tables * n_probes))
        for chunk in (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            buckets = tables.buckets(_to_matrix(chunk), n_probes).reshape(
                len(chunk), -1
            )
            yield chunk.append_column(
                "bucket", pa.array(list(buckets), pa.list_(pa.int64()))
            )

    bucketed = rows.mapInArrow(
        with_buckets,
        f"vec_id long, vector {dict(rows.dtypes)['vector']}, bucket array<long>",
    )
    return materialize(bucketed).withColumn("bucket", F.explode("bucket"))


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.96,
    n_tables: int = 10,
    bucket_rows: int = 256,
    tile_rows: int = 1024,
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """For each row matching ``is_query``, find the approximate top ``k`` other rows by ``embedding`` inner product.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id.
    The ``recall`` is measured on ``sample_size`` queries against all rows. A query with fewer than
    ``k`` results is retried with more probes until it has ``k`` or all available rows.

    Vectors that are null, all zero, or contain a null or non-finite value are dropped, as are rows with
    a null ``vec_id``. Duplicate ids keep the greatest vector. Shorter vectors are zero-padded.
    Empty input gives an empty result, and other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive and recall above 0 and at most 1")
    rows, dimension = _get_valid_vectors(embeddings, is_query)
    pending_queries = rows.filter("is_query").drop("is_query")
    # Ties go to the smaller id, so only k copies of a vector are needed, plus one in case it is the query itself.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    stored = materialize(
        rows.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .select("vec_id", "vector")
    )
    n_stored = stored.count()
    bits = max(1, (n_stored // bucket_rows).bit_length() - 1)
    tables = CrossPolytopeTables(
        n_tables, bits, 1 << (dimension - 1).bit_length(), seed
    )
    sample = (
        pending_queries.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")
    )
    n_probes = _tune_probe_count(tables, stored, sample, k, recall)
    output_schema = arrow_schema(_TOP_K_SCHEMA)

    def search_tile(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.table(
            rows_to_batch(_search_top_k(k, vectors, queries), output_schema)
        )

    index = _assign_buckets(stored, tables, 1)
    results = None
    while True:
        probes = _assign_buckets(pending_queries, tables, n_probes)
        partial_results = search_in_tiles(
            index,
            probes,
            ["bucket"],
            "vec_id",
            F.lit(1 / tile_rows),
            search_tile,
            _TOP_K_SCHEMA,
        )
        completed = materialize(
            _merge_top_k(partial_results, k, n_tables).filter(
                F.size("best") >= min(k, n_stored - 1)
            )
        )
        results = completed if results is None else results.union(completed)
        pending_queries = pending_queries.join(
            completed.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"
        )
        if n_probes >= 2 ** bits or pending_queries.isEmpty():
            return _rank_neighbours(results)
        n_probes *= 4
