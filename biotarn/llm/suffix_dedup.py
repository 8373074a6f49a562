"""Remove long repeated byte strings using suffix arrays partitioned by content.

A corpus-wide suffix array would not fit on one machine and is not needed: identical strings contain
the same *anchor*, their minimizer, at the same offset. Texts are split into *contexts*, each covering
the consecutive windows that share an anchor, and only contexts with a repeated anchor are shuffled.
Contexts are grouped by anchor. Sorting the reversed bytes before the anchor finds where matches
start; sorting the suffixes from those offsets gives the match lengths. Both use deep-shallow sorting
on the actual bytes, so fingerprints are only used for partitioning and cannot cause false matches.

Skewed anchors are salted. Each salt bucket (``share``) is sorted independently, and its distinct
contexts are reprocessed with longer anchors, which separate contexts that differ. Once an anchor
reaches full length its contexts are all identical, so each further pass keeps one per bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.llm.corpus import get_unique_documents
from biotarn.llm.deep_shallow import iter_lcp_intervals, sort_suffixes
from biotarn.llm.fingerprints import (
    find_equal_runs,
    find_minimizers,
    fingerprint_windows,
)
from biotarn.llm.spans import SPANS_TYPE, collect_spans, merge_spans, unpack_spans
from biotarn.operators.joins import lookup_join
from biotarn.runtime.scratch import materialize
from biotarn.runtime.tasks import map_groups, map_rows

_WINDOW_BATCH_SIZE = 2**15
# Each pass reduces the number of candidate anchor positions per window by this factor.
_NARROWING_FACTOR = 20

# A context is the byte range ``[start, end)`` of a document, with its anchor at relative offset ``lead``. ``origin``
# is the source text's offset in the document. If a run of identical contexts follows, ``run_end`` is its end offset.
_CONTEXT_BOUNDS_SCHEMA = """doc_id long, origin int,
    anchor array<long>, start array<int>, end array<int>, lead array<int>, run_end array<int>"""
_CONTEXT_SCHEMA = "anchor long, share long, doc_id long, start int, lead int, salted boolean, data binary"
# Each row is either a repeated span or a context with its ``data`` for the next pass.
_REPEAT_SCHEMA = "doc_id long, start int, end int, data binary"


class _Context(NamedTuple):
    doc_id: int
    start: int
    lead: int
    salted: bool
    data: bytes


def _find_context_bounds(
    length: int, places: int, doc_id: int, origin: int, data: bytes
) -> Iterator[tuple]:
    """Yield a text's context bounds for windows of ``length`` bytes with ``places`` candidate anchor positions."""
    for offset in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        chunk = data[offset : offset + _WINDOW_BATCH_SIZE + length - 1]
        fingerprints = fingerprint_windows(
            np.frombuffer(chunk, np.uint8), length - places + 1
        )
        minimizers = find_minimizers(fingerprints, places)
        start, count = find_equal_runs(minimizers)
        anchor = fingerprints[minimizers[start]]
        end = start + count + (length - 1)
        lead = minimizers[start] - start
        base_offset = origin + offset
        # Periodic text produces one context per period. Keep only the first of each identical run.
        run_end = np.zeros(len(start), np.int32)
        keep_mask = np.ones(len(start), bool)
        for i in np.flatnonzero(anchor[1:] == anchor[:-1])[::-1].tolist():
            if chunk[start[i] : end[i]] == chunk[start[i + 1] : end[i + 1]]:
                run_end[i], keep_mask[i + 1] = (
                    run_end[i + 1] or base_offset + end[i + 1],
                    False,
                )
        bounds = np.array(
            [base_offset + start, base_offset + end, lead, run_end], np.int32
        )
        yield doc_id, origin, anchor[keep_mask].view(np.int64), *bounds[:, keep_mask]


def _slice_contexts(
    doc_id: int, origin: int, data: bytes, cuts: list[dict]
) -> Iterator[tuple]:
    for spec in cuts:
        context = data[spec["start"] - origin : spec["end"] - origin]
        yield spec["anchor"], spec["share"], doc_id, spec["start"], spec["lead"], spec[
            "salted"
        ], context


def _find_repeats(length: int, rows: list[tuple]) -> Iterator[tuple]:
    """Yield the repeated spans in one anchor's bucket and, if salted, its distinct contexts for the next pass."""
    contexts = [_Context(*row) for row in rows]
    spans_by_doc = defaultdict(set)
    prefix_order, prefix_lcp = sort_suffixes(
        [context.data[: context.lead][::-1] for context in contexts]
    )
    for lo, hi, depth in iter_lcp_intervals(prefix_lcp):
        candidates = [contexts[index] for index in prefix_order[lo:hi]]
        candidates = [
            context
            for context in candidates
            if len(context.data) - context.lead + depth >= length
        ]
        suffix_order, suffix_lcp = sort_suffixes(
            [context.data[context.lead - depth :] for context in candidates]
        )
        for rank, match_length in enumerate(suffix_lcp):
            if match_length >= length:
                for context in (
                    candidates[suffix_order[rank]],
                    candidates[suffix_order[rank + 1]],
                ):
                    start = context.start + context.lead - depth
                    spans_by_doc[context.doc_id].add((start, start + match_length))
    for doc_id, spans in spans_by_doc.items():
        yield from ((doc_id, start, end, None) for start, end in merge_spans(spans))
    if contexts[0].salted:
        distinct = {context.data: context for context in sorted(contexts)}
        yield from (
            (context.doc_id, context.start, None, context.data)
            for context in distinct.values()
        )


def _run_sort_pass(
    texts: DataFrame, length: int, places: int, share_size: int
) -> tuple[DataFrame, DataFrame]:
    """Run one pass and return the repeated spans found and the input texts for the next pass."""
    bound_arrays = materialize(
        map_rows(
            texts, partial(_find_context_bounds, length, places), _CONTEXT_BOUNDS_SCHEMA
        )
    )
    bounds = bound_arrays.select(
        "doc_id",
        "origin",
        F.inline(F.arrays_zip("anchor", "start", "end", "lead", "run_end")),
    )
    repeated_anchors = bounds.groupBy("anchor").count().filter("count > 1")
    n_buckets = F.ceil(F.col("count") / share_size)
    salt = F.pmod(F.xxhash64("doc_id", "start"), n_buckets).alias("share")
    spec = F.struct(
        "anchor", salt, "start", "end", "lead", (n_buckets > 1).alias("salted")
    )
    specs = (
        lookup_join(bounds, repeated_anchors, "anchor", "inner")
        .groupBy("doc_id", "origin")
        .agg(F.collect_list(spec))
    )
    contexts = map_rows(
        texts.join(specs, ["doc_id", "origin"]), _slice_contexts, _CONTEXT_SCHEMA
    )
    results = materialize(
        map_groups(
            contexts,
            ["anchor", "share"],
            partial(_find_repeats, length),
            _REPEAT_SCHEMA,
        )
    )
    periodic_spans = bounds.filter("run_end > 0").select("doc_id", "start", "run_end")
    spans = results.filter("end IS NOT NULL").drop("data").union(periodic_spans)
    return spans, results.filter("end IS NULL").select(
        "doc_id", F.col("start").alias("origin"), "data"
    )


def _remove_byte_spans(
    doc_id: int, data: bytes, repeated: np.ndarray | None
) -> Iterator[tuple]:
    spans = unpack_spans(repeated)
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    cleaned = b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    yield doc_id, len(data), len(data) - len(cleaned), spans, cleaned


def remove_repeated_bytes(
    documents: DataFrame, length: int = 400, share_size: int = 512
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once, within or across documents.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the merged removed ``spans``
    and the ``kept`` bytes. A span may split a multi-byte character; use ``make_valid_utf8`` to repair it.
    ``share_size`` is the approximate maximum number of contexts per salt bucket and only affects performance.

    All occurrences are removed, including the first and overlapping ones. Matches never cross document boundaries.
    Null text is treated as empty, long text is not truncated, and empty input gives an empty result. Rows with a
    null ``doc_id`` are dropped; for duplicate ids, the maximum text is used. Other columns are ignored.
    """
    if length < 1 or share_size < 2:
        raise ValueError("length must be at least 1 and share_size at least 2")
    unique_docs = get_unique_documents(documents)
    texts = unique_docs.select("doc_id", F.lit(0).alias("origin"), "data")
    max_anchor_offset = length * 3 // 4
    span_dfs = []
    while not (span_dfs and texts.isEmpty()):
        spans, texts = _run_sort_pass(texts, length, max_anchor_offset + 1, share_size)
        span_dfs.append(spans)
        max_anchor_offset //= _NARROWING_FACTOR
    repeated_spans = (
        reduce(DataFrame.union, span_dfs).groupBy("doc_id").agg(collect_spans())
    )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    )
    return map_rows(
        unique_docs.join(repeated_spans, "doc_id", "left"), _remove_byte_spans, schema
    )
