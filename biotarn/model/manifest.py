"""The manifest of datasets expected in the lake, with their members and target indices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.paths import (
    BRONZE,
    GOLD,
    PART_NAME,
    SILVER,
    file_name,
    lake_path,
)
from biotarn.functions.people import format_subject_id
from biotarn.operators.joins import lookup_join
from biotarn.operators.ordinals import with_position

REGISTER = "register"
OLINK = "olink"
METABOLON = "metabolon"
VENDORS = (OLINK, METABOLON)
DATA_TYPES = (REGISTER, *VENDORS)

DEFAULT_SEED = 42


def datasets(manifest_df: DataFrame) -> DataFrame:
    """Add ``file_path`` (the bronze path) and ``source`` (the lowercase data type, or null if unrecognised)."""
    source = F.lower("data_type")
    return manifest_df.withColumns(
        {
            "file_path": lake_path(BRONZE, "file_name"),
            "source": F.when(source.isin(*DATA_TYPES), source),
        }
    )


def filter_by_source(manifest_df: DataFrame, source: str) -> DataFrame:
    """Return the datasets whose lowercased data type equals ``source``."""
    return datasets(manifest_df).filter(F.col("source") == source)


def get_delivered_datasets(
    manifest_df: DataFrame, source: str, raw_df: DataFrame
) -> DataFrame:
    """Return the datasets for ``source`` whose bronze file has rows in ``raw_df``."""
    return filter_by_source(manifest_df, source).join(
        raw_df.select("file_path").distinct(), "file_path", "left_semi"
    )


def _silver_path(prefix: str, extension: str) -> Column:
    """Build a dataset's silver path, such as ``meta_event_<dataset>_<data_type>.tsv``, skipping null parts."""
    return lake_path(
        SILVER,
        F.concat(
            F.concat_ws("_", F.lit(prefix), "dataset", "data_type"), F.lit(extension)
        ),
    )


def descriptor_path() -> Column:
    """Return the silver path of a dataset's descriptor."""
    return _silver_path("meta_file", ".yaml")


def dictionary_path() -> Column:
    """Return the silver path of a dataset's variable dictionary."""
    return _silver_path("meta_vardict", ".yaml")


def events_path() -> Column:
    """Return the silver path of an assay dataset's sample events."""
    return _silver_path("meta_event", ".tsv")


def analytes_path() -> Column:
    """Return the silver path of an assay dataset's analytes."""
    return _silver_path("meta_analytes", ".tsv")


def is_valid_target(target: Column) -> Column:
    """Return whether an element of ``targets`` has the fields required to build and load it."""
    return (
        target["kind"].isNotNull()
        & target["index_file"].isNotNull()
        & target["index_id"].isNotNull()
    )


def suffix_duplicate_path(path: Column, occurrence: Column) -> Column:
    """Insert ``-2``, ``-3``, etc. before the extension of a duplicate path, leaving the first occurrence unchanged."""
    suffixed_path = F.regexp_replace(
        path, r"(?s)^(.*?)(\.[^./]*)?\z", F.format_string("$1-%d$2", occurrence)
    )
    return F.when(occurrence == 1, path).otherwise(suffixed_path)


def _count_matching_targets(target_array: Column, attribute: str) -> Column:
    return F.size(
        F.filter(
            target_array,
            lambda target: is_valid_target(target)
            & (target[attribute] == F.col(attribute)),
        )
    )


def targets(manifest_df: DataFrame) -> DataFrame:
    """Explode the manifest into one row per valid target, keeping the dataset columns.

    Adds the target's attributes, with ``index_id`` renamed to ``index_name``; ``kind_no`` and ``file_no``, its
    position among the dataset's targets with the same kind and the same file, respectively; ``gold_path``; and
    ``gold_file``, which is the gold path, or this target's part file if several targets share that path.
    """
    exploded_df = datasets(manifest_df).select(
        "*", F.posexplode("targets").alias("target_no", "target")
    )
    seen_targets = F.slice("targets", 1, F.col("target_no") + 1)
    gold_path = lake_path(GOLD, "index_file")
    file_no = _count_matching_targets(seen_targets, "index_file")
    is_shared = _count_matching_targets(F.col("targets"), "index_file") > 1
    part_path = F.format_string(
        f"%s/{PART_NAME}", gold_path, file_no, file_name(gold_path)
    )
    return (
        exploded_df.filter(is_valid_target(F.col("target")))
        .select("*", "target.*")
        .withColumnRenamed("index_id", "index_name")
        .withColumns(
            {
                "kind_no": _count_matching_targets(seen_targets, "kind"),
                "file_no": file_no,
                "gold_path": gold_path,
                "gold_file": F.when(is_shared, part_path).otherwise(gold_path),
            }
        )
        .drop("targets", "target", "target_no")
    )


def get_target_indices(manifest_df: DataFrame) -> DataFrame:
    """Aggregate targets by ``index_name``, returning ``n_targets`` and the minimum ``mapping_template``."""
    return (
        targets(manifest_df)
        .groupBy("index_name")
        .agg(
            F.count("*").alias("n_targets"),
            F.min("mapping_template").alias("mapping_template"),
        )
    )


def rank_members(members_df: DataFrame) -> DataFrame:
    """Add ``subject_id`` and ``member_pos``, the 1-based position in the project's member list."""
    ranked_df = with_position(members_df, ["project"], ["member_no"], "member_pos")
    return ranked_df.withColumn("subject_id", format_subject_id("individual"))


def with_sample_counts(datasets_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Add ``n_members`` and ``n_samples``, counting one sample per member row and sample set."""
    member_counts_df = members_df.groupBy("project").agg(
        F.count("*").alias("n_members")
    )
    joined_df = lookup_join(datasets_df, member_counts_df, "project").fillna(
        {"n_members": 0}
    )
    return joined_df.withColumn(
        "n_samples",
        F.col("n_members") * F.coalesce(F.array_size("sample_sets"), F.lit(0)),
    )
