"""Tests for parsing settings files and mapping templates, using synthetic inputs with common mistakes."""

from __future__ import annotations

import json

from pyspark.sql.types import StructType

from biotarn.plans.intake.queries import read_lake_settings
from biotarn.sources.settings import Settings
from biotarn.sources.tables import SCHEMAS
from tests.support.tables import assert_same_rows, collect_records, write_tables

SETTINGS = """
settings: {filename: no project}
version: 3
reg:
  filename: '{not a map}'
  data_type: ignored
  meta_vardict_health_template: meta/h.yaml
  meta_events_template: never used
  es_indices:
    index_health_vardict: {index_file: f, index_id: 7, index_mapping_template: a/b/m.json}
    index_events: ~
x1:
  individuals: [3, "04", ~, many, [5], 3]
  datasets:
    1: &shared {seed: "9", filename: [a], samplesets: {z: {vip_age: 40yrs, add_freeze_thaw: 1.5}, a: ~}}
    again: {<<: *shared, seed: 9999999999, samplesets: [z]}
    note: no dataset
x2: {individuals: 8}
x3: {datasets: ~}
"""
RULES = [
    {
        "match_mapping_type": "string",
        "match_pattern": "regex",
        "path_match": "a.*b",
        "mapping": {"type": "text"},
    },
    {"match_mapping_type": "long", "path_match": "PI.*", "mapping": "keyword"},
]
TEMPLATE = json.dumps(
    {"dynamic_templates": [*({"any name": rule} for rule in RULES), None]}
)


def test_settings_are_parsed_into_records_and_tables(spark, tmp_path):
    files = {
        "/s.yaml": SETTINGS.replace("\n", "\r\n"),
        "/t/m.json": TEMPLATE,
        "/yaml.json": "a: 1",
        "/empty.yaml": None,
    }
    lake_dir = write_tables(
        tmp_path,
        settings_files=[
            {"file_path": path, "file_text": text} for path, text in files.items()
        ],
    )
    result_df = read_lake_settings(spark, lake_dir, output=f"{tmp_path}/out")
    assert_same_rows(
        [
            [value for value in row.values() if value is not None]
            for row in collect_records(result_df)
        ],
        [
            ("/s.yaml", "dataset", "reg", "register", "{not a map}"),
            (
                "/s.yaml",
                "target",
                "reg",
                1,
                "vardict",
                "f",
                "7",
                "m.json",
                "meta/h.yaml",
            ),
            ("/s.yaml", "target", "reg", 2, "events"),
            ("/s.yaml", "dataset", "x1", "1", 9),
            ("/s.yaml", "sample_set", "x1", "1", 1, "z", "40yrs"),
            ("/s.yaml", "sample_set", "x1", "1", 2, "a"),
            ("/s.yaml", "dataset", "x1", "again"),
            *[
                ("/s.yaml", "member", "x1", *member)
                for member in [(1, 3), (2, 4), (3,), (4,), (5,), (6, 3)]
            ],
            ("/s.yaml", "member", "x2", 1, 8),
            ("/t/m.json", "rule", 1, "m.json", "string", "a.*b", "text"),
            ("/t/m.json", "rule", 2, "m.json", "long", "PI.*"),
            ("/t/m.json", "rule", 3, "m.json"),
            ("/yaml.json", "unreadable"),
            ("/empty.yaml", "unreadable"),
        ],
    )
    numeric_dtypes = {
        "item_no": "bigint",
        "draw_salt": "int",
        "add_freeze_thaw": "int",
        "individual": "bigint",
    }
    assert {
        name: dtype for name, dtype in result_df.dtypes if dtype != "string"
    } == numeric_dtypes
    for name in "manifest", "project_members", "mapping_rules":
        written_schema = spark.read.parquet(f"{tmp_path}/out/{name}.parquet").schema
        assert (
            written_schema.simpleString()
            == StructType.fromDDL(f"file_path string, {SCHEMAS[name]}").simpleString()
        )


def test_wildcard_paths_can_be_converted_to_regex(spark):
    rules_df = Settings(
        spark.createDataFrame([("/m.json", TEMPLATE)], SCHEMAS["settings_files"])
    ).rules(wildcards=True)
    assert_same_rows(
        rules_df.select("rule_no", "path_regex"),
        [(1, "a.*b"), (2, r"PI\..*"), (3, None)],
    )
