"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Two sets match when their overlap reaches a minimum determined by their sizes, so each document is a
T-occurrence query, answered by DivideSkip. Spark prunes and partitions the sets to keep each task
small without missing any match:

1. Documents with identical sets are deduplicated, with the smallest id as the representative.
2. A set can only match if enough of its shingles occur in other sets. This filter is applied to a
   short prefix of every set, and then to all shingles of the sets that pass.
3. Matching sets share one of their rarest shingles. Sets connected this way form a candidate group
   (the ``family`` column).
4. A candidate group is searched in one task or, if it is large, partitioned. A few members are
   replicated to every partition to connect large clusters of near-duplicates. Only members outside
   the group's largest component must then query all partitions.

A search skips documents already connected to the query, so a cluster of near-duplicates costs about
one edge per member rather than one per pair. Shingles are compared by 64-bit fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from biotarn.llm.corpus import get_unique_documents, exclude_documents
from biotarn.llm.divide_skip import InvertedIndex
from biotarn.llm.fingerprints import fingerprint_windows, fingerprint_words
from biotarn.operators.components import connected_components
from biotarn.operators.joins import lookup_join, size_aware_lookup_join
from biotarn.operators.tiles import search_in_tiles
from biotarn.runtime.scratch import materialize
from biotarn.runtime.tasks import (
    arrow_schema,
    rows_to_batch,
    map_groups,
    map_rows,
    rows_of,
)

_EDGE_SCHEMA = "a long, b long, overlap long, similarity double"
# Extra prefix length beyond the minimum, as a fraction of set size. Longer prefixes prune more candidates.
_PREFIX_SURPLUS = Fraction(2, 25)
# Fixed cost that each set adds to a task, measured in shingles.
_SET_OVERHEAD = 128
# Approximate number of members of a candidate group that are replicated to all its partitions.
_BRIDGES = 16


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of :func:`jaccard_join`.

    ``documents`` has each ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``representative_id`` (the smallest id with the same set). ``links`` has edges ``a < b``
    between representatives, with their ``overlap`` and ``similarity``.
    """

    documents: DataFrame
    links: DataFrame


class _ShingleSet(NamedTuple):
    doc_id: int
    n_shared: int
    group: int
    shingles: np.ndarray


def build_shingle_set(data: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct fingerprints of a text's ``width``-word shingles. A shorter text is one shingle."""
    word_hashes = fingerprint_words(data.lower())
    shingles = np.sort(
        fingerprint_windows(word_hashes, min(width, len(word_hashes))).view(np.int64)
    )
    return shingles[
        np.flatnonzero(np.append(shingles[1:] != shingles[:-1], len(shingles) > 0))
    ]


def _build_sketch(
    width: int, threshold: Fraction, doc_id: int, data: bytes
) -> Iterator[tuple]:
    """Yield a document's id, set size, digest, minimum prefix overlap and prefix, for prefix filtering.

    A prefix's length is the number of shingles allowed not to match, plus a surplus. The prefixes
    of two matching sets therefore overlap by at least the smaller surplus.
    """
    shingles = build_shingle_set(data, width)
    min_overlap = math.ceil(threshold * len(shingles))
    prefix = shingles[
        : len(shingles) - min_overlap + math.ceil(_PREFIX_SURPLUS * len(shingles))
    ]
    digest = xxh3_128_digest(shingles) if len(shingles) else None
    yield doc_id, len(shingles), digest, math.ceil(
        _PREFIX_SURPLUS * min_overlap
    ), prefix


def _build_full_set(
    width: int, threshold: Fraction, doc_id: int, data: bytes
) -> Iterator[tuple]:
    shingles = build_shingle_set(data, width)
    yield doc_id, math.ceil(threshold * len(shingles)), shingles


def _build_shared_postings(sets: DataFrame) -> DataFrame:
    """Return one row per set and shingle, with the shingle's ``count``, for shingles that occur in multiple sets."""
    postings = sets.select("doc_id", "needed", F.explode("shingles").alias("shingle"))
    return lookup_join(
        postings,
        postings.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )


def _find_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return each candidate set's group (``family``) and ``n_shared``, an upper bound on any overlap."""
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    ranked = _build_shared_postings(sets).withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    rare_postings = materialize(
        ranked.filter("rank >= needed").select("doc_id", "shingle", "rank")
    )
    min_doc_ids = rare_postings.groupBy("shingle").agg(F.min("doc_id").alias("a"))
    edges = lookup_join(rare_postings, min_doc_ids, "shingle").select(
        "a", F.col("doc_id").alias("b")
    )
    nodes = rare_postings.groupBy(F.col("doc_id").alias("node")).agg(
        F.max("rank").alias("n_shared")
    )
    return connected_components(nodes, edges).withColumnsRenamed(
        {"node": "doc_id", "component": "family"}
    )


def _find_edges(
    threshold: Fraction,
    every_link: bool,
    stored: Sequence[_ShingleSet],
    queries: Iterable[tuple[_ShingleSet, int]],
) -> Iterator[tuple]:
    """For each ``(query, search_limit)``, yield edges to matches among the first ``search_limit`` stored sets.

    Unless ``every_link`` is set, yield at most one edge per component not yet connected to the query.
    """
    index = InvertedIndex([member.shingles for member in stored])
    sizes, n_shared, components = np.array(
        [(len(member.shingles), member.n_shared, member.group) for member in stored]
    ).T
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    for query, search_limit in queries:
        query_size = len(query.shingles)
        min_overlaps = -(-numerator * (sizes + query_size) // denominator)
        is_candidate = (min_overlaps <= np.minimum(n_shared, query.n_shared)) & (
            components != query.group
        )
        is_candidate[search_limit:] = False
        if not is_candidate.any():
            continue
        search_mask = bytearray(is_candidate)
        for match_idx, overlap in index.search(
            query.shingles, int(min_overlaps[is_candidate].min()), search_mask
        ):
            if overlap >= min_overlaps[match_idx]:
                pair = sorted((query.doc_id, stored[match_idx].doc_id))
                yield *pair, overlap, overlap / (
                    query_size + len(stored[match_idx].shingles) - overlap
                )
                if not every_link:
                    in_component = components == components[match_idx]
                    (
                        np.frombuffer(search_mask, bool)[in_component],
                        components[in_component],
                    ) = (False, query.group)


def _sort_by_connectivity(rows: Iterable[tuple]) -> list[_ShingleSet]:
    """Sort sets by ascending number of unshared shingles, so a search visits the likeliest matches first."""
    return sorted(
        map(_ShingleSet._make, rows),
        key=lambda member: (len(member.shingles) - member.n_shared, member.doc_id),
    )


def _search_partition(
    threshold: Fraction, every_link: bool, rows: list[tuple]
) -> Iterator[tuple]:
    members = _sort_by_connectivity(rows)
    return _find_edges(
        threshold, every_link, members, zip(members, range(len(members)))
    )


def _search_tile(
    threshold: Fraction,
    every_link: bool,
    layout: pa.Schema,
    stored: pa.Table,
    asking: pa.Table,
):
    members, queries = (
        _sort_by_connectivity(rows_of(side.select(_ShingleSet._fields)))
        for side in (stored, asking)
    )
    edges = (
        _find_edges(
            threshold, every_link, members, ((query, len(members)) for query in queries)
        )
        if members
        else ()
    )
    return pa.table(rows_to_batch(edges, layout))


def _build_edges(
    sets: DataFrame, threshold: Fraction, every_link: bool, part_shingles: int
) -> DataFrame:
    load_fraction = F.least(
        (F.size("shingles") + _SET_OVERHEAD) / part_shingles, F.lit(1.0)
    )
    candidates = materialize(
        _find_candidate_groups(sets).join(
            sets.select("doc_id", load_fraction.alias("share")), "doc_id"
        )
    )
    group_sizes = candidates.groupBy("family").agg(
        F.count("*").alias("n_members"), F.ceil(F.sum("share")).alias("n_parts")
    )
    members = materialize(
        lookup_join(
            candidates, group_sizes.filter("n_members > 1"), "family", "inner"
        ).drop("share")
    )

    doc_hash = F.xxhash64("doc_id")
    is_replicated = F.pmod(F.xxhash64(doc_hash), F.col("n_members")) < F.least(
        F.lit(_BRIDGES), F.expr("n_members / n_parts")
    )
    partition_ids = F.when(
        is_replicated, F.sequence(F.lit(0), F.col("n_parts") - 1)
    ).otherwise(F.array(F.pmod(doc_hash, "n_parts")))
    member_sets = size_aware_lookup_join(sets, members, "doc_id", "inner").withColumn(
        "group", F.col("doc_id")
    )
    member_sets = member_sets.select(
        "family", F.explode(partition_ids).alias("part"), *_ShingleSet._fields
    )
    local_edges = materialize(
        map_groups(
            member_sets,
            ["family", "part"],
            partial(_search_partition, threshold, every_link),
            _EDGE_SCHEMA,
        )
    )

    partitioned_nodes = members.filter("n_parts > 1").withColumnRenamed(
        "doc_id", "node"
    )
    if partitioned_nodes.isEmpty():
        return local_edges
    components = connected_components(
        partitioned_nodes, local_edges.limit(0) if every_link else local_edges
    )
    components = materialize(
        components.withColumnsRenamed({"node": "doc_id", "component": "group"})
    )
    component_sizes = components.groupBy("family", "group").count()
    largest_components = (
        component_sizes.groupBy("family")
        .agg(F.max(F.struct("count", "group"))["group"].alias("group"))
        .drop("family")
    )
    remaining = materialize(
        lookup_join(components, largest_components, "group", "left_anti")
    )
    stored, queries = (
        size_aware_lookup_join(sets, side, "doc_id", "inner")
        for side in (components, remaining)
    )
    search_tile = partial(
        _search_tile, threshold, every_link, arrow_schema(_EDGE_SCHEMA)
    )
    cross_edges = search_in_tiles(
        stored, queries, ["family"], "doc_id", load_fraction, search_tile, _EDGE_SCHEMA
    )
    return materialize(local_edges.union(cross_edges).distinct())


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    every_link: bool = False,
    part_shingles: int = 2**18,
) -> JaccardJoinResult:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are compared after ASCII lowercasing. Connected components are always exact, but only enough
    edges to connect them are returned, unless ``every_link`` requests all matching pairs of distinct sets.
    Each task indexes about ``part_shingles`` shingles at a time, which affects only performance.

    A text with fewer than ``width`` words is one shingle; a null or empty text has no shingles or edges.
    Long texts are not truncated, and empty input gives an empty result. Rows with a null ``doc_id`` are
    dropped, and duplicate ids keep the greatest text. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = get_unique_documents(documents)
    schema = (
        "doc_id long, n_shingles long, digest binary, needed int, shingles array<long>"
    )
    sketches = materialize(
        map_rows(texts, partial(_build_sketch, width, exact_threshold), schema)
    )
    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
    doc_nodes = lookup_join(sketches, representatives, "digest").withColumn(
        "node", F.coalesce("node", "doc_id")
    )
    doc_nodes = materialize(doc_nodes.select("doc_id", "n_shingles", "node"))

    prefix_postings = _build_shared_postings(
        exclude_documents(sketches, doc_nodes.filter("doc_id != node"))
    )
    candidate_ids = materialize(
        prefix_postings.groupBy("doc_id", "needed")
        .count()
        .filter("count >= needed")
        .select("doc_id")
    )
    candidate_texts = size_aware_lookup_join(
        texts, candidate_ids, "doc_id", "left_semi"
    )
    schema = "doc_id long, needed int, shingles array<long>"
    sets = materialize(
        map_rows(
            candidate_texts, partial(_build_full_set, width, exact_threshold), schema
        )
    )

    edges = _build_edges(sets, exact_threshold, every_link, part_shingles)
    components = connected_components(doc_nodes, edges)
    id_columns = F.col("component").alias("component_id"), F.col("node").alias(
        "representative_id"
    )
    return JaccardJoinResult(
        components.select("doc_id", "n_shingles", *id_columns), edges
    )
