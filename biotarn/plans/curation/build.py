"""Full and incremental builds of the lake's silver and gold layers.

Each output type has a single Spark plan covering all datasets; the manifest is joined, not looped
over. Each dataset has a fingerprint of all its inputs. An incremental run rewrites only the datasets
whose fingerprint has changed, and produces the same documents as a full build.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotarn.functions.people import format_subject_id
from biotarn.model.assays import ANNOTATION_SHEET, PROTEIN_IDENTITY, SAMPLE_SHEET
from biotarn.model.indices import DATASET, SUBJECT
from biotarn.model.manifest import (
    METABOLON,
    OLINK,
    REGISTER,
    VENDORS,
    datasets,
    filter_by_source,
    targets,
)
from biotarn.operators.digests import digest_by, row_hash, with_fingerprint
from biotarn.operators.fields import with_fields
from biotarn.operators.joins import lookup_join, with_membership_flag
from biotarn.plans.curation import (
    analytes,
    meta_documents,
    register_events,
    sample_events,
)
from biotarn.plans.curation.publishing import Output, Publisher, TableProduct
from biotarn.plans.intake import landing
from biotarn.runtime.scratch import materialize, materialize_partitioned
from biotarn.runtime.session import run_concurrently, shared
from biotarn.sources.bulk import read_pairs
from biotarn.sources.lake import Lake
from biotarn.sources.tables import read_tables
from biotarn.sources.versioned import VersionedTable


@dataclass(frozen=True)
class RawData:
    """The read-only inputs of a build, excluding the manifest."""

    register_rows: DataFrame
    protein_rows: DataFrame
    sheet_rows: DataFrame
    project_members: DataFrame
    subjects: DataFrame
    meta_files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawData:
        """Read the input tables from ``data_dir`` using their declared schemas."""
        return cls(
            *read_tables(spark, data_dir, *[field.name for field in fields(cls)])
        )

    @classmethod
    def from_bronze(
        cls,
        lake: Lake,
        manifest: DataFrame,
        data_dir: str,
        subject_header: str = "subject_id",
    ) -> RawData:
        """Read raw rows from the bronze files listed in the manifest, and report unreadable files."""

        def read_source(source: str, reader: Callable) -> tuple[DataFrame, DataFrame]:
            rows, unreadable = reader(lake, filter_by_source(manifest, source))
            return rows if source == METABOLON else materialize(rows), unreadable

        readers = {
            REGISTER: partial(landing.read_registers, subject_header=subject_header),
            OLINK: landing.read_proteins,
            METABOLON: landing.read_sheets,
        }
        raw_rows, unreadable = zip(
            *run_concurrently(
                lake.spark,
                [partial(read_source, *reader) for reader in readers.items()],
            )
        )
        findings = reduce(DataFrame.union, unreadable).toDF("path", "detail")
        Publisher(lake).report(
            "raw_files", findings.withColumn("problem", F.lit(landing.UNREADABLE))
        )
        return cls(
            *raw_rows,
            *read_tables(
                lake.spark, data_dir, "project_members", "subjects", "meta_files"
            ),
        )


class ProteinFileSummary(NamedTuple):
    """The distinct ``samples`` and ``proteins`` of each protein file, without normalization.

    Each entry has the ``row_no`` of its first occurrence and the ``hash_sum`` of all its rows.
    """

    samples: DataFrame
    proteins: DataFrame


def first_mentions(protein_rows: DataFrame) -> ProteinFileSummary:
    """Aggregate each file's sample-protein rows in one pass into the distinct samples and proteins a build needs."""
    hashed = protein_rows.withColumn("hash", row_hash(protein_rows))
    sample_keys = ["file_path", "sample_id"]
    protein_keys = ["file_path", *PROTEIN_IDENTITY]
    summary = hashed.groupingSets(
        [sample_keys, protein_keys], *sample_keys, *PROTEIN_IDENTITY
    ).agg(
        F.min("row_no").alias("row_no"),
        F.sum("hash").alias("hash_sum"),
        F.when(F.grouping("sample_id") == 0, "samples")
        .otherwise("proteins")
        .alias("list"),
    )
    summary = materialize_partitioned(summary, "list")
    return ProteinFileSummary(
        summary.filter("list = 'samples'"), summary.filter("list = 'proteins'")
    )


def fingerprint_deliveries(
    manifest: DataFrame, raw: RawData, protein_summary: ProteinFileSummary | None = None
) -> DataFrame:
    """Return the delivered datasets with a ``fingerprint`` column for change detection.

    It covers the dataset's settings, raw rows and meta files and, for an assay, its members and their subject rows.
    Pass an existing ``protein_summary`` to avoid recomputing it.
    """
    protein_summary = protein_summary or first_mentions(raw.protein_rows)
    digests = {
        REGISTER: digest_by(raw.register_rows, "file_path"),
        OLINK: digest_by(protein_summary.samples, "file_path", "hash_sum"),
        METABOLON: digest_by(raw.sheet_rows, "file_path"),
    }
    file_digests = [
        digest.withColumn("source", F.lit(source)) for source, digest in digests.items()
    ]
    # Force a sort-merge join: the manifest compresses so well that Spark would broadcast it even when it is too large.
    delivered = (
        datasets(manifest)
        .hint("merge")
        .join(reduce(DataFrame.union, file_digests), ["file_path", "source"])
    )

    text_hashes = raw.meta_files.select(
        F.col("file_path").alias("meta_file"), F.md5("file_text").alias("text")
    )
    meta_digests = digest_by(
        lookup_join(
            targets(manifest).select("file_path", "meta_file"), text_hashes, "meta_file"
        ),
        "file_path",
    )
    member_subjects = lookup_join(
        raw.project_members.withColumn("subject_id", format_subject_id("individual")),
        raw.subjects,
        "subject_id",
    )
    member_digests = digest_by(member_subjects, "project").withColumn(
        "source", F.explode(F.lit(list(VENDORS)))
    )
    return with_fingerprint(delivered, meta_digests, member_digests).drop("digest")


def _get_output_builders(
    publisher: Publisher,
    delivered: DataFrame,
    raw: RawData,
    protein_summary: ProteinFileSummary,
    is_update: bool,
) -> list[Callable[[], Output]]:
    def make_builder(
        product: TableProduct,
        sources: tuple[str, ...],
        curate: Callable[[DataFrame], DataFrame],
    ):
        return partial(
            product.output, delivered.filter(F.col("source").isin(*sources)), curate
        )

    @shared
    def get_metadata_sheets() -> DataFrame:
        """Materialize only the sample and annotation sheets; no output needs the measurement matrices."""
        return materialize(
            raw.sheet_rows.filter(F.col("sheet").isin(SAMPLE_SHEET, ANNOTATION_SHEET))
        )

    def build_sample_events(pending: DataFrame) -> DataFrame:
        members = raw.project_members
        if is_update:
            # Counting and numbering take three passes, so filter out members of unchanged projects first.
            members = materialize(
                lookup_join(members, pending.select("project"), "project", "left_semi")
            )
        return materialize(
            sample_events.sample_events(
                pending,
                members,
                raw.subjects,
                protein_summary.samples,
                get_metadata_sheets(),
            )
        )

    visits = raw.register_rows
    return [
        make_builder(
            register_events.HEALTH_EVENTS,
            (REGISTER,),
            lambda _: materialize(register_events.health_events(visits)),
        ),
        make_builder(
            register_events.QUESTIONNAIRE_EVENTS,
            (REGISTER,),
            lambda _: register_events.questionnaire_events(visits),
        ),
        make_builder(sample_events.SAMPLE_EVENTS, VENDORS, build_sample_events),
        make_builder(
            analytes.METABOLITES,
            (METABOLON,),
            lambda pending: materialize(
                analytes.metabolites(pending, get_metadata_sheets())
            ),
        ),
        make_builder(
            analytes.PROTEINS,
            (OLINK,),
            lambda pending: analytes.proteins(pending, protein_summary.proteins),
        ),
        lambda: meta_documents.descriptors(publisher, delivered, raw.meta_files).output,
        lambda: meta_documents.dictionaries(
            publisher, delivered, raw.meta_files
        ).output,
    ]


def build(lake: Lake, manifest: DataFrame, raw: RawData) -> DataFrame:
    """Build or update every delivered dataset, and return one row per target.

    ``n_docs`` is the target's document count. ``rebuilt`` is true if its dataset's inputs have
    changed since the last successful build.
    """
    publisher = Publisher(lake)
    build_log = VersionedTable(lake.spark, f"{lake.root}/records/datasets")
    version = build_log.next_version()
    previous_fingerprints = build_log.read("rows", "fingerprint string")
    report_unknown_types = partial(
        publisher.report, "data_types", sample_events.find_unknown_data_types(manifest)
    )
    protein_summary, _ = run_concurrently(
        lake.spark, [partial(first_mentions, raw.protein_rows), report_unknown_types]
    )
    delivered = materialize(fingerprint_deliveries(manifest, raw, protein_summary))
    outputs = run_concurrently(
        lake.spark,
        _get_output_builders(
            publisher, delivered, raw, protein_summary, is_update=version > 0
        ),
    )
    row_counts = publisher.publish(*outputs, exhaustive=True)
    build_log.commit(version, rows=delivered.select("fingerprint").distinct())
    return (
        targets(
            with_membership_flag(
                delivered, previous_fingerprints, "fingerprint", "is_unchanged"
            )
        )
        .join(row_counts.toDF("gold_file", "n_docs"), "gold_file", "left")
        .fillna({"n_docs": 0})
        .select(
            "gold_path",
            "gold_file",
            "kind",
            "index_name",
            (~F.col("is_unchanged")).alias("rebuilt"),
            "n_docs",
        )
    )


def _read_gold_fields(lake: Lake, built_targets: DataFrame, *keys: str) -> DataFrame:
    """Read the given fields from every document in the targets' gold files, along with its ``gold_file``."""
    pairs = read_pairs(
        lake, lake.locate(built_targets.select(F.col("gold_file").alias("file_path")))
    )
    return with_fields(
        pairs.select(F.col("file_path").alias("gold_file"), "body"), *keys
    ).drop("body")


def list_documents(lake: Lake, built_targets: DataFrame) -> DataFrame:
    """List the targets' gold documents with their identifying fields: an event's subject and date, or an analyte."""
    keys = (
        DATASET,
        SUBJECT,
        "event_date",
        "pat_code",
        "data_id",
        "OlinkID",
        "CHEMICAL_NAME",
    )
    event_columns = {
        SUBJECT: F.col(SUBJECT),
        "event_date": F.col("event_date").try_cast("date"),
    }
    event_columns |= {name: F.col(name) for name in ("pat_code", "data_id")}
    # Spark estimates the documents' size from the much smaller file list, so an inner join would broadcast them.
    # Every document has a target, so a left join returns the same rows.
    return lookup_join(
        _read_gold_fields(lake, built_targets, *keys), built_targets, "gold_file"
    ).select(
        "gold_path",
        "index_name",
        "dataset_filename",
        *[
            F.when(F.col("kind").endswith("events"), value).alias(name)
            for name, value in event_columns.items()
        ],
        F.when(
            F.col("kind") == "analytes", F.coalesce("OlinkID", "CHEMICAL_NAME")
        ).alias("analyte"),
    )


def update(lake: Lake, manifest: DataFrame, raw: RawData) -> DataFrame:
    """Run :func:`build` on an existing lake, and return metrics from each target's gold file to verify the changes."""
    built_targets = materialize(build(lake, manifest, raw).drop("n_docs"))
    metrics = (
        _read_gold_fields(lake, built_targets, "sample_freezethaw", "dataset.embargo")
        .groupBy("gold_file")
        .agg(
            F.count("*").alias("n_docs"),
            F.sum(F.col("sample_freezethaw").try_cast("bigint")).alias(
                "freezethaw_sum"
            ),
            F.max("dataset_embargo").alias("embargo"),
        )
    )
    report = (
        built_targets.join(metrics, "gold_file", "left")
        .fillna({"n_docs": 0})
        .drop("gold_file")
    )
    return report.withColumn(
        "embargo", F.when(F.col("kind") == "dataset", F.col("embargo"))
    )
