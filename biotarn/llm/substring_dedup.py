"""Deduplicate passages that appear in an earlier document, using level-wise window doubling.

A 50-word window can only repeat if all of its 25-word windows do, which in turn requires their
13-word windows to repeat. Short windows are therefore counted first, and only those found in at
least two documents are doubled in length, until the full length is reached or no candidates remain.

Each window is mapped to one of its half-length windows, its minimizer. Identical windows have the
same minimizer, so no duplicates are missed, and the first level shuffles only about one narrow row
per 15 words. Counting uses partial aggregation, so a passage in every document does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.llm.corpus import get_unique_documents, iter_word_chunks
from biotarn.llm.fingerprints import (
    find_equal_runs,
    find_minimizers,
    fingerprint_windows,
    fingerprint_words,
)
from biotarn.llm.spans import SPANS_TYPE, coverage_mask, collect_spans, unpack_spans
from biotarn.operators.joins import lookup_join
from biotarn.runtime.scratch import materialize
from biotarn.runtime.tasks import map_rows

# Each entry represents the full-length windows starting in ``[start, end)`` that share a minimizer. ``key`` is
# the minimizer's fingerprint and ``extensions`` is an independent, combined fingerprint of those windows.
_WINDOW_SCHEMA = "doc_id long, start array<int>, end array<int>, key array<long>, extensions array<long>"


def doubling_lengths(window: int, min_length: int) -> list[int]:
    """Return the window length per level, ending at ``window``. Length ``n`` is followed by ``2n`` or ``2n - 1``."""
    lengths = [window]
    while lengths[0] > 1 and (lengths[0] + 1) // 2 >= min_length:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def extend_windows(
    lengths: Sequence[int],
    level: int,
    doc_id: int,
    data: bytes,
    alive: np.ndarray | None = None,
) -> Iterator[tuple]:
    """Group the candidate full-length windows (``alive``) into runs sharing a ``lengths[level]``-word minimizer.

    Fingerprints are always built up from the shortest length, so minimizers are consistent across
    levels and each run at this level is contained in a single run of the previous level.
    """
    word_hashes = fingerprint_words(data)
    if len(word_hashes) < lengths[-1]:
        return
    fingerprints = {lengths[0]: fingerprint_windows(word_hashes, lengths[0])}
    for half_length, length in pairwise(lengths):
        fingerprints[length] = fingerprint_windows(
            fingerprints[half_length], length, half_length
        )
    full_hashes = fingerprint_windows(~word_hashes, lengths[-1])
    starts = (
        np.arange(len(full_hashes))
        if alive is None
        else np.flatnonzero(coverage_mask(unpack_spans(alive), len(full_hashes)))
    )
    minimizers = starts
    for length, half_length in pairwise(reversed(lengths[level:])):
        minimizers = find_minimizers(
            fingerprints[half_length], length - half_length + 1
        )[minimizers]
    run_starts, run_lengths = find_equal_runs(minimizers)
    yield (
        doc_id,
        starts[run_starts].astype(np.int32),
        (starts[run_starts] + run_lengths).astype(np.int32),
        fingerprints[lengths[level]][minimizers[run_starts]].view(np.int64),
        np.add.reduceat(full_hashes[starts], run_starts).view(np.int64),
    )


def _count_level(
    candidates: DataFrame, lengths: Sequence[int], level: int
) -> DataFrame:
    """Return each document's confirmed duplicate windows (``copied``) and remaining candidates (``alive``)."""
    window_arrays = materialize(
        map_rows(candidates, partial(extend_windows, lengths, level), _WINDOW_SCHEMA)
    )
    windows = window_arrays.select(
        "doc_id", F.inline(F.arrays_zip("start", "end", "key", "extensions"))
    )
    remaining_levels = len(lengths) - 1 - level
    join_keys = ["key"] if remaining_levels else ["key", "extensions"]
    key_stats = windows.groupBy(*join_keys).agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.min_by("extensions", "doc_id").alias("first_extensions"),
        (F.min("extensions") != F.max("extensions")).alias("diverges"),
    )
    repeated = lookup_join(
        windows,
        key_stats.filter("first_doc < last_doc").drop("last_doc"),
        join_keys,
        "inner",
    )
    is_duplicate = F.lit(False)
    is_candidate = F.lit(True)
    if remaining_levels <= 1:
        # The last level emits one row per word. To limit that cost, mark a whole run as duplicate
        # when all of its extensions match those in the first document with the same key.
        is_duplicate = (F.col("doc_id") > F.col("first_doc")) & (
            F.col("extensions") == F.col("first_extensions")
        )
        is_candidate = F.col("diverges") & ~is_duplicate
    by_doc = repeated.filter(is_duplicate | is_candidate).groupBy("doc_id")
    return materialize(
        by_doc.agg(
            collect_spans(is_duplicate).alias("copied"),
            collect_spans(is_candidate).alias("alive"),
        )
    )


def _remove_word_spans(
    window: int, doc_id: int, data: bytes, copied: np.ndarray | None
) -> Iterator[tuple]:
    spans = unpack_spans(None if copied is None else copied + (window - 1))
    keep_mask = ~coverage_mask(spans, len(data))
    chunks, n_words = [], 0
    for words in iter_word_chunks(data):
        chunks.append(
            b" ".join(
                compress(words, keep_mask[n_words : n_words + len(words)].tolist())
                if spans
                else words
            )
        )
        n_words += len(words)
    yield doc_id, n_words, sum(end - start for start, end in spans), spans, b" ".join(
        filter(None, chunks)
    )


def remove_duplicate_passages(
    documents: DataFrame, window: int = 50, min_length: int = 8
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word
    offsets and ``text``, the remaining words joined by single spaces. ``min_length`` is the minimum sub-window
    length in words and only affects performance. Full-length windows are compared by 128-bit fingerprint.

    Duplicates are detected on the original input, and repeats within a single document are kept. Null or
    empty text has no words, long text is not truncated, and empty input gives an empty result. Rows with a
    null ``doc_id`` are dropped; for duplicate ids, the maximum text is used. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    unique_docs = get_unique_documents(documents)
    lengths = doubling_lengths(window, min_length)
    candidates, duplicate_dfs = unique_docs, []
    for level in range(len(lengths)):
        level_results = _count_level(candidates, lengths, level)
        duplicate_dfs.append(level_results.filter(F.size("copied") > 0))
        unresolved = level_results.filter(F.size("alive") > 0).select("doc_id", "alive")
        if unresolved.isEmpty():
            break
        candidates = materialize(
            candidates.select("doc_id", "data").join(unresolved, "doc_id")
        )
    duplicates = (
        reduce(DataFrame.union, duplicate_dfs)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("copied")))
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
    )
    cleaned = map_rows(
        unique_docs.join(duplicates, "doc_id", "left"),
        partial(_remove_word_spans, window),
        schema,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))
