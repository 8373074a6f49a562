"""Build health check and questionnaire events from the register extract.

Each visit produces two events: the health check with its blood draw, and the questionnaire, which
may have been answered on another day. Both are emitted for every row, even an incomplete one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean, parse_as, parse_number, parse_rounded
from biotarn.functions.json_text import encode_object
from biotarn.functions.paths import GOLD, SILVER, lake_path
from biotarn.model import register
from biotarn.model.indices import HEALTH_CHECK, QUESTIONNAIRE
from biotarn.model.manifest import REGISTER
from biotarn.operators.fields import with_fields
from biotarn.plans.curation.publishing import (
    Publisher,
    TableProduct,
    with_provenance_headers,
)
from biotarn.plans.curation.sample_events import BLOOD_SAMPLE
from biotarn.sources.bulk import read_pairs
from biotarn.sources.lake import Lake

GOLD_DECIMALS = 2

# Map each event column, in output order, to its source column in the register.
HEALTH_SOURCES = {
    "subject_id": "subject_id",
    "pat_code": "pat_code",
    "sex": "sex",
    "height": "height",
    "weight": "weight",
    "bmi": "bmi",
    "event_setting": "delproj",
    "event_date": "pdatum",
    "event_fasting": "fasta_prov",
} | {measure: measure for measure in register.MEASURES}
QUESTIONNAIRE_SOURCES = {
    "subject_id": "subject_id",
    "pat_code": "pat_code",
    "sex": "sex",
    "event_setting": "delproj",
    "enk": "enk",
    "fasta_enk": "fasta_enk",
    "event_date": "q_date",
    "sambo": "sambo",
}


def _encode_rounded_document(cells: Mapping[str, str]) -> Column:
    rounded_measures = {
        measure: parse_rounded(measure, GOLD_DECIMALS) for measure in register.MEASURES
    }
    return encode_object(
        {
            header: rounded_measures.get(name, F.col(name))
            for name, header in cells.items()
        }
    )


HEALTH_EVENTS = TableProduct(
    name="health_events",
    kind="health_events",
    silver_path=lambda: lake_path(SILVER, F.lit("meta_event_health.tsv")),
    headers=with_provenance_headers(*HEALTH_SOURCES, "event_type", *BLOOD_SAMPLE),
    order=("row_no",),
    encode=_encode_rounded_document,
)
QUESTIONNAIRE_EVENTS = TableProduct(
    name="questionnaire_events",
    kind="questionnaire_events",
    silver_path=lambda: lake_path(SILVER, F.lit("meta_event_questionnaire.tsv")),
    headers=with_provenance_headers(*QUESTIONNAIRE_SOURCES, "event_type"),
    order=("row_no",),
)


def _build_events(
    register_rows: DataFrame, column_mapping: dict[str, str], constants: dict[str, str]
) -> DataFrame:
    """Build events as validated string columns. Measures keep their original digits for exact rounding in gold."""
    cleaned_rows = register_rows.withColumns(
        {source: clean(source) for source in column_mapping.values()}
    )
    validated_columns = {
        name: (
            F.when(parse_number(source).isNotNull(), F.col(source))
            if source in register.MEASURES
            else parse_as(source, register.COLUMNS[source]).cast("string")
        )
        for name, source in column_mapping.items()
    }
    return cleaned_rows.select(
        "row_no",
        *[value.alias(name) for name, value in validated_columns.items()],
        *[F.lit(value).alias(name) for name, value in constants.items()],
        F.col("file_path").alias("dataset_filename"),
        F.lit(REGISTER).alias("dataset_datatype"),
    )


def health_events(register_rows: DataFrame) -> DataFrame:
    """Build one health check event per raw row (batch or streaming), using the sample date as the event date."""
    return _build_events(
        register_rows, HEALTH_SOURCES, {"event_type": HEALTH_CHECK, **BLOOD_SAMPLE}
    )


def questionnaire_events(register_rows: DataFrame) -> DataFrame:
    """Build one questionnaire event per raw row (batch or streaming). Its date never falls back to the sample date."""
    return _build_events(
        register_rows, QUESTIONNAIRE_SOURCES, {"event_type": QUESTIONNAIRE}
    )


def cast_event_columns(events: DataFrame) -> DataFrame:
    """Cast the event date and measures from validated strings to date and double."""
    column_types = {"event_date": "date"} | dict.fromkeys(register.MEASURES, "double")
    return events.withColumns(
        {
            name: F.col(name).cast(column_types[name])
            for name in events.columns
            if name in column_types
        }
    )


def _publish_extract(
    lake: Lake, product: TableProduct, events: DataFrame, project: str, index_name: str
) -> DataFrame:
    """Publish one register's events without a manifest, and return its gold documents as typed rows."""
    output = product.single_output(
        events,
        project,
        f"/lake/{GOLD}/{project}/index_{product.kind}.ndjson",
        index_name,
    )
    Publisher(lake).publish(output)
    documents = read_pairs(
        lake, lake.locate(output.files.filter("index_name IS NOT NULL"))
    ).select("body")
    return cast_event_columns(
        with_fields(documents, *product.headers.values()).drop("body")
    )


def publish_health_events(
    lake: Lake, register_rows: DataFrame, project: str
) -> DataFrame:
    """Write one register's health checks to silver and gold, and return the documents as written."""
    events = health_events(register_rows)
    return _publish_extract(
        lake, HEALTH_EVENTS, events, project, f"{project}--health--sample--events"
    )


def publish_questionnaire_events(
    lake: Lake, register_rows: DataFrame, project: str
) -> DataFrame:
    """Write one register's questionnaires to silver and gold, and return the documents as written."""
    events = questionnaire_events(register_rows)
    return _publish_extract(
        lake, QUESTIONNAIRE_EVENTS, events, project, f"{project}--questionnaire--events"
    )
