"""Consent form validation and resolution of each subject's effective consent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.operators.ranking import latest_per_key

CONSENT, REFUSAL = "consent", "refusal"

# The latest form takes precedence. Ties go to the form registered last.
PRECEDENCE = ("effective_at", "consent_id")


def _normalised_decision() -> Column:
    return F.lower(F.trim("decision"))


def form_counts() -> Column:
    """Return whether a form has a ``subject_id`` and a consent or refusal decision, ignoring case and padding."""
    return F.col("subject_id").isNotNull() & _normalised_decision().isin(
        CONSENT, REFUSAL
    )


def counted_forms(consents: DataFrame) -> DataFrame:
    """Return valid forms with ``effective_at`` set to ``decided_at``, falling back to ``received_at``."""
    return consents.filter(form_counts()).select(
        "subject_id",
        "consent_id",
        _normalised_decision().alias("decision"),
        F.coalesce("decided_at", "received_at").alias("effective_at"),
    )


def get_effective_consents(consents: DataFrame) -> DataFrame:
    """Return the latest valid form for each subject from a batch or streaming DataFrame."""
    return latest_per_key(counted_forms(consents), ["subject_id"], PRECEDENCE)


def get_opted_out_subjects(consents: DataFrame) -> DataFrame:
    """Return the ``subject_id`` of each subject whose latest valid form is a refusal."""
    return (
        get_effective_consents(consents)
        .filter(F.col("decision") == REFUSAL)
        .select("subject_id")
    )
