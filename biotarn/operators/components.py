"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count grows logarithmically with path length, and the edge count never increases.
Each step is an aggregation and a lookup join, so the neighbours of a high-degree node are never
collected in a single task. Before edges are materialised, each task applies path compression to
its local edges, which eliminates most iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.operators.joins import lookup_join
from biotarn.runtime.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches a task buffers at a time: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each chunk of edges so that nodes point directly to the minimum node of their local component."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes = (
            pa.chunked_array(edges["high"].chunks + edges["low"].chunks).unique().sort()
        )
        high, low = (
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("high", "low")
        )
        parent = np.arange(len(nodes))
        while np.any(parent[high] != parent[low]):
            np.minimum.at(
                parent,
                np.maximum(parent[high], parent[low]),
                np.minimum(parent[high], parent[low]),
            )
            while np.any(parent[parent] != parent):
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(parent[non_roots])}
        )


def _settle(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.distinct().mapInArrow(_compress_paths, edges_df.schema))


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, min_neighbours_df, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges_df, _get_min_neighbours(edges_df), "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component``, the minimum reachable node, to each row of ``nodes_df``.

    ``nodes_df`` has a ``node`` column; ``edges_df`` holds undirected edges in columns ``a`` and ``b``.
    """
    non_loop_edges_df = edges_df.filter(F.col("a") != F.col("b"))
    current_edges_df = _settle(
        non_loop_edges_df.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
    )
    while not _is_star_forest(current_edges_df):
        current_edges_df = _settle(_small_star(_large_star(current_edges_df)))
    components_df = current_edges_df.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return lookup_join(nodes_df, components_df, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def with_component_size(components_df: DataFrame) -> DataFrame:
    """Add ``size``, the number of rows in the row's component."""
    return lookup_join(
        components_df,
        components_df.groupBy("component").agg(F.count("*").alias("size")),
        "component",
    )
