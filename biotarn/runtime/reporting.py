"""Log warnings for non-fatal data quality issues."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("biotarn")


def log_findings(findings: DataFrame, example_column: str) -> None:
    """Log one warning per ``problem`` (a fixed message), with its count and a value from ``example_column``."""
    summary = findings.groupBy("problem").agg(
        F.count("*").alias("n"), F.min(example_column).alias("example")
    )
    for problem, n, example in sorted(summary.collect()):
        log.warning("%s: %d, such as %s", problem, n, example)
