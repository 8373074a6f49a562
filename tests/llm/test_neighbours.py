"""Cross-polytope LSH achieves high recall against brute-force search and returns exact scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from biotarn.llm.neighbours import (
    CrossPolytopeTables,
    hadamard_transform,
    find_nearest_neighbours,
)
from tests.support.tables import assert_same_rows, collect_records


def embeddings(spark, vectors, ids=None):
    df = spark.createDataFrame(
        list(zip(ids or range(len(vectors)), vectors)),
        "vec_id long, embedding array<float>",
    )
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("vector", "bucket", "score", "rank", "query_id")
        }
    )


def test_hadamard_transform_is_orthonormal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(
        np.abs(matrix), 0.25
    )


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    tables = CrossPolytopeTables(3, 6, 8, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 7))
    probes = tables.buckets(vectors, 64)
    assert np.array_equal(probes[..., :1], tables.buckets(5 * vectors, 1))
    assert all(sorted(row.ravel()) == list(range(3 * 64)) for row in probes)


def test_recall_with_unequal_norms_skewed_buckets_and_small_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    df = embeddings(spark, vectors.tolist())
    neighbours = collect_records(
        find_nearest_neighbours(
            df,
            F.col("vec_id") % 20 == 0,
            10,
            bucket_rows=12,
            tile_rows=16,
            sample_size=80,
        )
    )
    vectors_f64, hits = vectors.astype(np.float64), 0
    for query_id in range(0, 3000, 20):
        scores = (vectors_f64 * vectors_f64[query_id]).sum(axis=1)
        query_neighbours = sorted(
            (row for row in neighbours if row["query_id"] == query_id),
            key=lambda row: row["rank"],
        )
        ids = [row["vec_id"] for row in query_neighbours]
        assert [row["rank"] for row in query_neighbours] == list(
            range(1, 11)
        ) and query_id not in ids
        assert [row["score"] for row in query_neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        assert ids == sorted(set(ids), key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len(
            set(ids)
            & set(
                [
                    vec_id
                    for vec_id in np.argsort(-scores, stable=True)
                    if vec_id != query_id
                ][:10]
            )
        )
    assert hits / len(neighbours) >= 0.9


def test_skips_invalid_vectors_and_finds_all_valid_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors = [
        [1.0, 0.0],
        [2.0],
        [2.0, 5.0],
        [2.0, 1.0],
        [-3.0, 0.0],
        [9.0, 9.0],
        *invalid_vectors,
    ]
    df = embeddings(spark, vectors, [0, 1, 2, 2, 3, None, *range(10, 70, 10)])
    neighbours = find_nearest_neighbours(
        df, F.col("vec_id") % 10 == 0, recall=0.1, n_tables=1, bucket_rows=1
    )
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(neighbours, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -3.0)])


@pytest.mark.parametrize("vectors", [[], [[1.0]], [None, [1.0], [2.0]]])
def test_result_is_empty_without_rows_candidates_or_queries(spark, vectors):
    assert find_nearest_neighbours(
        embeddings(spark, vectors), F.col("vec_id") == 0
    ).isEmpty()
