"""Deterministic pseudorandom values.

Each value is a hash of its keys, which include a seed and a purpose label. Unlike ``rand(seed)``, it
does not depend on partitioning, so reruns and task retries produce the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_sort_key(*keys: Column | str) -> Column:
    """Return a sort key that puts rows in a deterministic pseudorandom order."""
    return F.xxhash64(*keys)


def random_int(low: int, high: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return (low + F.pmod(random_sort_key(*keys), F.lit(high - low + 1))).cast("int")
