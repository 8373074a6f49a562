"""End-to-end CLI tests on a synthetic data lake, from raw file ingestion to query results."""

from __future__ import annotations

import itertools
import json

import pytest
import yaml

from biotarn import cli
from biotarn.model import register
from tests.support.files import write_files
from tests.support.tables import assert_same_rows, collect_records
from tests.support.xlsx import build_workbook

REGISTER_PATH = "/lake/1_bronze/health/extract.tsv"
X1_METABOLITES_PATH = "/lake/1_bronze/x1/data_1/ML+CDT 1.XLSX"
X1_PROTEINS_PATH = "/lake/1_bronze/x1/data_2/npx.csv"
X2_METABOLITES_PATH = "/lake/1_bronze/x2/data_1/run.xlsx"


def _to_delimited_text(rows, separator):
    return "".join(
        separator.join(map(str, cells)) + "\n"
        for cells in [rows[0], *map(dict.values, rows)]
    )


def _make_index_settings(**names):
    template = {"index_mapping_template": "templates/mapping_keywords.json"}
    return {
        f"index_{kind}": {"index_file": f"index_{kind}.ndjson", "index_id": name}
        | template
        for kind, name in names.items()
    }


def _make_assay_settings(path, vendor, *ages):
    project, dataset, filename = path.split("/")[3:]
    return {
        "data_type": vendor,
        "filename": filename,
        "samplesets": {
            f"set_{age}": {"vip_age": f"{age}yrs", "add_freeze_thaw": 0} for age in ages
        },
        "meta_dataset_template": f"meta/{vendor}.yaml",
        "es_indices": _make_index_settings(
            dataset="datasets",
            analytes=f"{project}--analytes",
            events=f"{project}--{dataset}--sample--events",
        ),
    }


def _build_metabolite_workbook(n_samples):
    samples = [
        ["PARENT_SAMPLE_NAME", "GROUP_NAME"],
        ["pool", "QC"],
        *[[f"S-{n}", "Block 1"] for n in range(n_samples)],
    ]
    return build_workbook(
        {
            "Sample Meta Data": dict(enumerate(samples, 1)),
            "Chemical Annotation": {1: ["CHEM_ID"], 2: ["35"]},
        }
    )


def _make_person(subject_no):
    subject = {
        "subject_id": f"p{subject_no:07d}",
        "birth_date": "1755-01-01",
        "sex": "f",
        "height": 165,
    }
    for age in register.WAVES:
        subject |= {
            f"vip{age}_date": f"{1755 + age}-01-{subject_no:02d}",
            f"vip{age}_freezethaw": 1,
            f"vip{age}_weight": 70,
        }
    return subject


def _files(subjects):
    """Build the input files: 30 subjects in the register, the first 20 in both x1 assays, and 25 at two ages in x2."""
    visits = [
        dict.fromkeys(register.COLUMNS, "NA")
        | {"subject_id": subject["subject_id"], "pdatum": subject[f"vip{age}_date"]}
        for subject, age in itertools.product(subjects, register.WAVES)
    ]
    protein = {"OlinkID": "OID1", "UniProt": "P1", "Assay": "IL1", "Panel": "A"}
    x1_datasets = {
        "data_1": _make_assay_settings(X1_METABOLITES_PATH, "metabolon", 40),
        "data_2": _make_assay_settings(X1_PROTEINS_PATH, "olink", 40),
    }
    settings = {
        "settings": {"n_tot": 30},
        "health": {
            "filename": "extract.tsv",
            "meta_vardict_health_template": "meta/variables.yaml",
            "es_indices": _make_index_settings(
                health_events="health--sample--events", health_vardict="health--vardict"
            ),
        },
        "x1": {"individuals": list(range(1, 21)), "datasets": x1_datasets},
        "x2": {
            "individuals": list(range(1, 26)),
            "datasets": {
                "data_1": _make_assay_settings(X2_METABOLITES_PATH, "metabolon", 40, 50)
            },
        },
    }
    keyword_template = {
        "strings": {"match_mapping_type": "string", "mapping": {"type": "keyword"}}
    }
    return {
        "settings.yaml": yaml.safe_dump(settings),
        "subjects.tsv": _to_delimited_text(subjects, "\t").replace(
            "subject_id", "person"
        ),
        "templates/mapping_keywords.json": json.dumps(
            {"dynamic_templates": [keyword_template]}
        ),
        "meta/metabolon.yaml": "PI: {1: {name: Orn Vell}}\ndataset: {analytics_platform: Metabolon}",
        "meta/olink.yaml": "dataset: {analytics_platform: Olink}",
        "meta/variables.yaml": "var1: {id: height, aliases: [langd, length]}",
        REGISTER_PATH: _to_delimited_text(visits, "\t").replace("subject_id", "person"),
        X1_METABOLITES_PATH: _build_metabolite_workbook(20),
        X1_PROTEINS_PATH: _to_delimited_text(
            [
                {"SampleID": sample_id} | protein
                for sample_id in ["CONTROL_1", *range(20)]
            ],
            ";",
        ),
        "/lake/1_bronze/x1/data_2/doc/plate_map.csv": "well;sample\nA1;1\n",
        X2_METABOLITES_PATH: _build_metabolite_workbook(50),
    }


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Ingest, build and load the lake, then return a function that runs a CLI job and reads its result."""
    subjects = [_make_person(subject_no) for subject_no in range(1, 31)]
    root = write_files(tmp_path_factory.mktemp("root"), _files(subjects))
    tables_dir = f"{tmp_path_factory.mktemp('work')}/tables"

    def run_job(job, *options):
        output_path = f"{tmp_path_factory.mktemp('answer')}/result"
        cli.main([job, tables_dir, *options, "--save", output_path])
        return spark.read.parquet(output_path)

    lake_options = "--lake", root, "--subject-header", "person"
    run_job(
        "ingest-lake",
        *lake_options,
        "--settings",
        f"{root}/settings.yaml",
        "--subjects",
        f"{root}/subjects.tsv",
    )
    run_job("build-from-files", *lake_options)
    run_job("reload-store", "--lake", root)
    return run_job


def test_list_datasets_reports_document_counts(ask):
    expected = [
        (REGISTER_PATH, 92, 2),
        (X1_METABOLITES_PATH, 22, 3),
        (X1_PROTEINS_PATH, 22, 3),
        (X2_METABOLITES_PATH, 52, 3),
    ]
    assert_same_rows(ask("list-datasets"), expected)


def test_counts_subjects_by_dataset_overlap_and_combination(ask):
    assert sorted(
        row["n_shared"] for row in collect_records(ask("dataset-overlap"))
    ) == [20, 20, 20, 20, 20, 25]
    assert_same_rows(
        ask("dataset-combinations").drop("datasets"), [(4, 20), (2, 5), (1, 5)]
    )


def test_counts_documents_per_sample_event_for_platform(ask):
    counts_df = ask("platform-event-tally", "--platform", "Metabolon")
    assert_same_rows(counts_df.groupBy("n_docs").count(), [(2, 20), (1, 30)])


def test_finds_subjects_with_repeat_visits(ask):
    assert_same_rows(ask("repeat-subjects").groupBy("n_dates").count(), [(3, 30)])


def test_find_combines_filters_and_bucket_aggregations(ask):
    buckets_df = ask(
        "find",
        "--resembles",
        "PI.1.name=Orn Vel",
        "--count-by",
        "dataset.filename.keyword",
        "--size",
        "1",
    )
    assert_same_rows(
        buckets_df.select("bucket", "doc_count", "other_docs"),
        [(X1_METABOLITES_PATH, 1, 1)],
    )
    (hit,) = collect_records(
        ask("find", "--view", "x2*", "--equals", "data_id=S-25", "case_control=case")
    )
    assert json.loads(hit["body"])["subject_id"] == "p0000001"


def test_sql_over_indices_joins_views(ask):
    query = "SELECT d.platform, CHEM_ID, OlinkID FROM analytes JOIN descriptors d USING (dataset_filename)"
    expected = [
        ("Metabolon", "35", None),
        ("Metabolon", "35", None),
        ("Olink", None, "OID1"),
    ]
    assert_same_rows(ask("sql-over-indices", "--question", query), expected)


def test_every_job_prints_help(capsys):
    for job_name in cli.jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main([job_name, "--help"])
        assert f"biotarn {job_name}" in capsys.readouterr().out
