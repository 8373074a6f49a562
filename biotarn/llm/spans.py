"""Utilities for half-open ranges ``[start, end)`` of byte or word offsets in a document."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"

Span = tuple[int, int]


def collect_spans(condition: Column | None = None) -> Column:
    """Aggregate a document's ``start`` and ``end`` columns into a list, optionally filtered by ``condition``.

    Each span is packed into a single long; use :func:`unpack_spans` to decode the list.
    """
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    return F.collect_list(packed if condition is None else F.when(condition, packed))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def unpack_spans(packed: np.ndarray | None) -> list[Span]:
    """Decode and merge the output of :func:`collect_spans`. Return an empty list for null."""
    return (
        []
        if packed is None
        else merge_spans(divmod(span, 2**32) for span in packed.tolist())
    )


def coverage_mask(spans: Iterable[Span], length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true at every position covered by a span."""
    mask = np.zeros(length, bool)
    for start, end in spans:
        mask[start:end] = True
    return mask
