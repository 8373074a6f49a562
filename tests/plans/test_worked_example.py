"""Check jobs against hand-computed results on a small synthetic lake with ties, nulls and duplicates."""

from __future__ import annotations

import datetime
import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from biotarn import cli
from tests.support.tables import assert_same_rows, collect_records, write_tables

R = "/lake/1_bronze/register_a/extract.tsv"
A = "/lake/1_bronze/x2/data_1/a.xlsx"
B = "/lake/1_bronze/x20/data_2/b.v1.csv"
GOLD = "/lake/3_gold/x2/data_1/index_e"
STRAY = "/lake/3_gold/x9/index_f"
HEALTH = "r--health--sample--events"
FORMS = "r--questionnaire--events"
SAMPLES = "x--sample--events"
P1, P2, P3 = "p0000001", "p0000002", "p0000003"
EARLY = datetime.datetime(2024, 1, 4)
LATE = datetime.datetime(2024, 1, 5)

day = datetime.date.fromisoformat


def _make_document(dataset, fields):
    return {"dataset.filename": dataset, **fields}


def _make_event(dataset, subject_id, event_type, event_date, **fields):
    return _make_document(
        dataset,
        {
            "subject_id": subject_id,
            "event_type": event_type,
            "event_date": event_date,
            **fields,
        },
    )


def _make_sample(dataset, subject_id, event_date, vendor, **fields):
    return SAMPLES, _make_event(
        dataset,
        subject_id,
        "sample",
        event_date,
        **{"dataset.datatype": vendor},
        **fields,
    )


CASE = _make_sample(
    A,
    P1,
    "1801-01-06",
    "Metabolon",
    case_control="case",
    data_id=238,
    sample_type="plasma",
    sample_freezethaw=2,
)
OLD_DESCRIPTOR = {
    "dataset.analytics_platform": "Metabolon",
    "PI.1": {"name": "Ilvara Tessmnud"},
    "publicaitons.1": {"pmid": 7, "abstract": "INSULIN-like insulin, insulins"},
}
DESCRIPTOR = {
    "dataset.analytics_platform": "Other",
    "PI.1": {"name": "Orn Vell"},
    "PI.2": {"name": "Orn Vell"},
    "subject_terms10": "diet",
    "subject_terms2": "age",
    "ethics.1": {"date": "1990-01-02"},
    "ethics.comment": "none",
}
EMBARGOED_DESCRIPTOR = {
    "dataset.embargo": "2026-01-01",
    "PI.name": "Orn Vell",
    "subject_terms": "diet",
    "publicaitons.1": {"pmid": "9", "abstract": "pro_insulin"},
}
DOCUMENTS = {
    1: (HEALTH, _make_event(R, P1, "health,sample", "1801-01-01", bmi=20.5)),
    2: (HEALTH, _make_event(R, P1, "health,sample", "1801-01-11", bmi="n.d.")),
    3: (FORMS, _make_event(R, P2, "questionnaire", "06.05.1801", enk=None)),
    4: CASE,
    5: CASE,
    6: _make_sample(
        B, P1, "1801-01-06", "olink", case_control="control", sample_freezethaw="10"
    ),
    7: _make_sample(A, P2, "1802-01-01", "metabolon", case_control="control"),
    8: _make_sample(B, P2, None, "OLINK", case_control="Case"),
    9: _make_sample(B, P3, "1803-01-01", "not olink or metabolon"),
    10: _make_sample(A, None, None, None),
    11: ("datasets", _make_document(A, OLD_DESCRIPTOR)),
    12: ("datasets", _make_document(A, DESCRIPTOR)),
    13: ("datasets", _make_document(B, EMBARGOED_DESCRIPTOR)),
    14: ("x--analytes", _make_document(A, {"CHEM_ID": 35, "KEGG": "K1"})),
    15: ("x--analytes", _make_document(A, {"CHEM_ID": 100, "KEGG": "K1"})),
    16: ("x--analytes", _make_document(B, {"CHEM_ID": None, "OlinkID": "OID1"})),
    17: (
        "r--vardict",
        _make_document(R, {"id": "bmi", "aliases": " BMI2", "label": "Fasting index"}),
    ),
    18: (
        "r--vardict",
        _make_document(R, {"id": "form", "aliases": "enk", "label": "sample_fasting"}),
    ),
    19: ("r--vardict", _make_document(R, {"id": "Kroppshöjd"})),
    20: ("notes", "no object"),
}


def _make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_targets(*targets):
    return _make_rows("kind index_file index_id mapping_template", *targets)


def _make_sheet_rows(sheet_name, *rows):
    return [(A, sheet_name, row_no, cells) for row_no, cells in enumerate(rows, 1)]


BULK_ACTION = json.dumps({"index": {"_index": SAMPLES}})
TABLES = {
    "index_docs": _make_rows(
        "doc_id index_name loaded_at body",
        *[(n, name, LATE, json.dumps(body)) for n, (name, body) in DOCUMENTS.items()],
    ),
    "manifest": _make_rows(
        "project dataset data_type file_name sample_sets targets",
        (
            "register_a",
            None,
            "register",
            "extract.tsv",
            None,
            _make_targets(("health_events", "index_h", HEALTH, "k")),
        ),
        (
            "x2",
            "data_1",
            "Metabolon",
            "a.xlsx",
            [{"vip_age": "40yrs"}],
            _make_targets(
                ("events", "index_e", SAMPLES, "k"),
                ("analytes", "index_a", "missing", None),
            ),
        ),
        (
            "x20",
            "data_2",
            "olink",
            "b.v1.csv",
            [{"vip_age": "45yrs"}],
            _make_targets(
                ("events", "index_e", "later", "z"),
                ("analytes", "index_e", "later", "k"),
            ),
        ),
    ),
    "mapping_rules": _make_rows(
        "mapping_template rule_no match_type path_regex field_type",
        ("k", 2, "string", None, "keyword"),
        ("k", 1, "string", "case_.*", "text"),
    ),
    "project_members": _make_rows(
        "project member_no individual",
        ("x20", 10, 2),
        ("x20", 30, 2),
        ("x20", 20, None),
    ),
    "subjects": _make_rows(
        "subject_id sex height vip50_weight",
        (P1, "f", 200.0, 80.0),
        (P2, "M", 0.0, 70.0),
    ),
    "bulk_lines": _make_rows(
        "file_path line_no line_text",
        *[
            (GOLD, n, line)
            for n, line in enumerate(
                [
                    BULK_ACTION,
                    json.dumps(CASE[1]),
                    BULK_ACTION,
                    json.dumps(_make_document(A, {})),
                ],
                1,
            )
        ],
        (STRAY, 2, BULK_ACTION),
    ),
    "consents": _make_rows(
        "consent_id subject_id decision decided_at received_at",
        (1, P2, " Refusal", LATE, LATE),
        (2, P2, "consent", EARLY, LATE),
        (3, P1, "refusal", LATE, LATE),
        *[(4, P1, "consent", None, LATE)] * 2,
        (5, None, "refusal", LATE, LATE),
    ),
    "register_rows": _make_rows(
        "file_path row_no subject_id pat_code delproj pdatum bmi",
        (R, 1, f" {P1}", "007", "VIP", "1801-01-01", "20,5"),
        (R, 5, P3, "007 ", "VIP", "NA", "9999"),
        (R, 9, P2, None, "vip", "1801-02-30", None),
    ),
    "protein_rows": _make_rows(
        "file_path row_no sample_id olink_id npx",
        (B, 1, "CONTROL_1", "OID3", "0"),
        (B, 2, "s9", "OID2", "1.5"),
        (B, 4, " s1", "OID1", "n.d."),
        (B, 7, "s9", "OID2", "2.5"),
    ),
    "sheet_rows": _make_rows(
        "file_path sheet row_no cells",
        *_make_sheet_rows(
            "Sample Meta Data",
            ["GROUP_NAME", "PARENT_SAMPLE_NAME"],
            ["QC", "pool"],
            ["Block 1", "m1"],
            ["Block 2"],
        ),
        *_make_sheet_rows(
            "Peak Area Data", ["PARENT_SAMPLE_NAME", "35"], ["m1", "1e3"], ["pool"]
        ),
        *_make_sheet_rows(
            "Chemical Annotation",
            ["CHEM_ID", "CHEMICAL_NAME"],
            ["35", "first"],
            ["35", "second"],
        ),
    ),
}

EXPECTED_RESULTS = {}


def answer(job, schema_ddl, *rows, where="true"):
    """Register a job's expected rows for the subset of its columns declared in ``schema_ddl``."""
    EXPECTED_RESULTS[job] = schema_ddl, rows, where


answer(
    "list-datasets",
    "dataset_filename string, doc_count bigint, n_indices bigint",
    (R, 6, 3),
    (A, 8, 3),
    (B, 5, 3),
)
answer(
    "dataset-members",
    "dataset_filename string, subject_id string, doc_count bigint",
    (R, P1, 2),
    (R, P2, 1),
    (A, P1, 2),
    (A, P2, 1),
    (B, P1, 1),
    (B, P2, 1),
    (B, P3, 1),
)
answer(
    "dataset-overlap",
    "dataset_a string, dataset_b string, n_a bigint, n_b bigint, n_shared bigint, jaccard double",
    (R, A, 2, 2, 2, 1.0),
    (R, B, 2, 3, 2, 2 / 3),
    (A, B, 2, 3, 2, 2 / 3),
)
answer(
    "dataset-combinations",
    "datasets array<string>, n_datasets int, n_subjects bigint",
    ([R, A, B], 3, 2),
    ([B], 1, 1),
)
answer(
    "repeat-subjects",
    "subject_id string, n_dates bigint, first_date date, last_date date",
    (P1, 3, day("1801-01-01"), day("1801-01-11")),
)
answer(
    "select-cohort", "subject_id string, n_docs bigint, n_datasets bigint", (P2, 2, 2)
)
answer(
    "top-subjects-in-dataset",
    "subject_id string, doc_count bigint, bucket_rank int",
    (P1, 2, 1),
    (P2, 1, 2),
)
answer(
    "platform-event-tally",
    "subject_id string, event_date string, setting string, n_docs bigint, n_datasets bigint",
    (P1, "1801-01-06", None, 2, 1),
    (P2, "1802-01-01", None, 1, 1),
    (None, None, None, 1, 1),
)
answer(
    "sample-reuse",
    "subject_id string, n_datasets bigint, vendors array<string>, max_freezethaw int, label_conflict boolean",
    (P1, 2, ["metabolon", "olink"], 10, True),
)
answer(
    "nearest-health-visit",
    "doc_id bigint, health_doc_id bigint, gap_days int, bmi double",
    (4, 1, -5, 20.5),
    (5, 1, -5, 20.5),
    (6, 1, -5, 20.5),
    (7, None, None, None),
    (9, None, None, None),
)
answer(
    "dataset-catalog",
    """platform string, embargo date, subject_terms array<string>, n_approvals int, last_approval date,
    n_publications int""",
    ("Other", None, ["age", "diet"], 1, day("1990-01-02"), 0),
    (None, day("2026-01-01"), ["diet"], 0, None, 1),
)
answer(
    "subject-term-facets",
    "term string, n_datasets bigint, n_subjects bigint",
    ("diet", 2, 3),
    ("age", 1, 2),
)
answer(
    "investigator-portfolio",
    "pi_name string, n_datasets bigint, n_publications bigint, n_subjects bigint",
    ("Orn Vell", 2, 1, 3),
)
answer(
    "analyte-coverage",
    "analyte_kind string, analyte_id string, n_datasets bigint, n_subjects bigint",
    ("metabolite", "35", 1, 2),
    ("metabolite", "100", 1, 2),
    ("protein", "OID1", 1, 3),
)
answer(
    "term-filter",
    "doc_id bigint, icd_o string, data_id string",
    (4, None, "238"),
    (5, None, "238"),
)
answer(
    "search-hits", "hit_no int, doc_id bigint, total_hits bigint", (1, 4, 2), (2, 5, 2)
)
answer(
    "path-text-match",
    "dataset_filename string, n_tokens int, doc_count bigint, n_subjects bigint",
    (A, 2, 8, 2),
)
answer(
    "abstract-search",
    "doc_id bigint, pmid string, matched array<string>, n_hits int",
    (11, "7", ["insulin"], 2),
)
answer(
    "variable-search",
    "variable_id string, matched_fields array<string>",
    ("bmi", ["label"]),
    ("Kroppshöjd", ["id"]),
)
answer(
    "fuzzy-investigator-search",
    "doc_id bigint, pi_name string, edits int",
    (11, "Ilvara Tessmnud", 1),
)
answer(
    "wildcard-match",
    "search_text string, doc_id bigint",
    ("insul*", 11),
    *[("/lake/1_bronze/x2*", n) for n in range(4, 17)],
)
answer(
    "events-view",
    "doc_id bigint, event_date date, data_id string, bmi double",
    (1, day("1801-01-01"), None, 20.5),
    (2, day("1801-01-11"), None, None),
    (3, None, None, None),
    (4, day("1801-01-06"), "238", None),
    where="doc_id NOT BETWEEN 5 AND 10",
)
answer(
    "event-facets",
    "bucket string, doc_count bigint, bucket_rank int, other_docs bigint",
    (A, 4, 1, 0),
    (R, 3, 2, 0),
    (B, 3, 3, 0),
    ("2", 2, 1, 0),
    ("10", 1, 2, 0),
    where="field IN ('dataset.filename', 'sample_freezethaw', 'icd_o')",
)
answer(
    "data-view-stats",
    "view_pattern string, n_indices bigint, n_docs bigint, n_datasets bigint, n_subjects bigint",
    ("*events", 3, 10, 3, 3),
    ("*--sample--events", 2, 9, 3, 3),
    ("*--questionnaire--events", 1, 1, 1, 1),
    ("datasets", 1, 3, 2, 0),
    ("*--analytes", 1, 3, 2, 0),
    ("*--vardict", 1, 3, 1, 0),
)
answer(
    "sql-over-indices",
    "platform string, event_year int, sex string, n_events bigint, n_subjects bigint",
    ("Other", 1801, "f", 2, 1),
    ("Other", 1802, "M", 1, 1),
    ("Other", None, None, 1, 0),
    (None, 1801, "f", 1, 1),
    (None, None, "M", 1, 1),
    (None, 1803, None, 1, 1),
)
answer(
    "index-link-audit",
    """dataset_filename string, in_manifest boolean, n_descriptors bigint, n_events bigint, n_analytes bigint,
    n_without_subject bigint, n_unknown_subjects bigint, n_extra_copies bigint""",
    (R, True, 0, 3, 0, 0, 0, 0),
    (A, True, 2, 4, 2, 1, 0, 1),
    (B, True, 1, 3, 1, 0, 1, 0),
    (None, False, 0, 0, 0, 0, 0, 0),
)
answer(
    "index-stats",
    "index_name string, in_manifest boolean, n_docs bigint, n_datasets bigint, last_loaded_at timestamp_ntz",
    (SAMPLES, True, 7, 2, LATE),
    ("notes", False, 1, 0, LATE),
    ("later", True, 0, 0, None),
    where=f"index_name IN ('{SAMPLES}', 'notes', 'later')",
)
answer(
    "missing-indices",
    "index_name string, n_targets bigint, mapping_template string, to_create boolean",
    ("missing", 1, None, False),
    ("later", 2, "k", True),
)
answer(
    "profile-fields",
    "index_name string, field string, n_null bigint, n_date bigint, n_string bigint, n_double bigint",
    (FORMS, "enk", 1, 0, 0, 0),
    (HEALTH, "bmi", 0, 0, 1, 1),
    (FORMS, "event_date", 0, 0, 1, 0),
    (HEALTH, "event_date", 0, 2, 0, 0),
    (SAMPLES, "event_date", 2, 5, 0, 0),
    where="field IN ('enk', 'bmi', 'event_date')",
)
answer(
    "apply-mapping-rules",
    "index_name string, field string, rule_no int, field_type string",
    (SAMPLES, "case_control", 1, "text"),
    (SAMPLES, "subject_id", 2, "keyword"),
    (HEALTH, "subject_id", 2, "keyword"),
    (FORMS, "subject_id", None, "text+keyword"),
    (HEALTH, "bmi", None, "float"),
    where="field IN ('case_control', 'subject_id', 'bmi', 'enk')",
)
answer(
    "view-type-conflicts",
    "field string, value_type string, n_indices bigint, n_docs bigint, first_index string",
    ("bmi", "number", 1, 1, HEALTH),
    ("bmi", "string", 1, 1, HEALTH),
    ("event_date", "date", 2, 7, HEALTH),
    ("event_date", "string", 1, 1, FORMS),
    ("sample_freezethaw", "number", 1, 2, SAMPLES),
    ("sample_freezethaw", "string", 1, 1, SAMPLES),
)
answer(
    "vardict-coverage",
    "variable_name string, status string, n_filled bigint",
    ("bmi", "documented", 2),
    ("enk", "alias_only", 0),
    ("Kroppshöjd", "unused", 0),
    ("subject_id", "undocumented", 3),
    ("event_type", "undocumented", 3),
    ("event_date", "undocumented", 3),
)
answer(
    "reload-diff",
    "dataset_filename string, n_unchanged bigint, n_added bigint, n_removed bigint",
    (A, 1, 1, 3),
)
answer(
    "resolve-index-settings",
    "file_path string, dataset string, kind string, mapping_template string, status string",
    (GOLD, "data_1", "events", "k", "ok"),
    (STRAY, None, None, None, "bad_action"),
)
answer(
    "validate-manifest",
    "project string, problem string, detail string",
    ("x2", "no_members", None),
    ("x20", "unknown_age", "45yrs"),
    ("x20", "unknown_template", "z"),
    ("x20", "overruled_template", "later"),
    ("x20", "repeated_index_file", "index_e"),
)
answer(
    "validate-register",
    "row_no bigint, column_name string, problem string, raw_value string",
    (1, "bmi", "unparsable", "20,5"),
    (5, "subject_id", "unknown_subject", P3),
    (5, "pat_code", "repeated_code", "007 "),
    (5, "pdatum", "missing", "NA"),
    (9, "pat_code", "missing", None),
    (9, "pdatum", "unparsable", "1801-02-30"),
)
answer(
    "validate-deliveries",
    "file_path string, n_found bigint, n_expected bigint, status string",
    (B, 2, 3, "short"),
    (A, 2, 0, "surplus"),
)
answer(
    "manifest-file-plan",
    "vendor string, report_path string, n_samples bigint",
    ("metabolon", "/lake/1_bronze/x2/data_1/doc/a.DOCX", 0),
    ("olink", "/lake/1_bronze/x20/data_2/doc/b.DOCX", 3),
)
answer(
    "infer-column-types",
    "column_name string, n_values bigint, inferred_type string",
    ("GROUP_NAME", 3, "string"),
    ("35", 1, "double"),
    ("CHEM_ID", 2, "long"),
    ("CHEMICAL_NAME", 2, "string"),
    where="column_name != 'PARENT_SAMPLE_NAME'",
)
answer(
    "merge-register-updates",
    "pat_code string, n_versions bigint, bmi double, pdatum date",
    ("007", 2, 9999.0, None),
)
answer(
    "first-cohort-rows",
    "cohort_pos int, row_no bigint, pdatum date",
    (1, 1, day("1801-01-01")),
    (2, 5, None),
)
answer(
    "enrich-visits",
    "row_no bigint, ref_weight double, ref_bmi double",
    (1, 80.0, 20.0),
    (5, None, None),
    (9, 70.0, None),
)
answer(
    "unpivot-waves",
    "sex string, wave int, bmi double",
    ("f", 40, None),
    ("f", 50, 20.0),
    ("f", 60, None),
    ("M", 40, None),
    ("M", 50, None),
    ("M", 60, None),
)
answer(
    "lookup-member-attributes",
    "member_pos bigint, subject_id string, is_known boolean, sex string",
    (1, P2, True, "M"),
    (2, None, False, None),
    (3, P2, True, "M"),
)
answer(
    "study-sample-ids",
    "vendor string, sample_no bigint, data_id string, first_row_no bigint",
    ("olink", 1, "s9", 2),
    ("olink", 2, "s1", 4),
    ("metabolon", 1, "m1", 3),
    ("metabolon", 2, None, 4),
)
answer(
    "protein-matrix",
    "sample_id string, olink_ids array<string>, readings array<double>, n_readings int",
    ("s9", ["OID1", "OID2"], [None, 2.5], 1),
    ("s1", ["OID1", "OID2"], [None, None], 0),
)
answer(
    "subject-protein-values",
    "row_no bigint, subject_id string, case_control string, npx double",
    (2, P2, "case", 1.5),
    (7, P2, "case", 2.5),
    (4, None, "control", None),
)
answer(
    "metabolite-values-long",
    "chem_id string, sample_name string, reading double, chemical_name string",
    ("35", "m1", 1000.0, "first"),
    ("35", "pool", None, "first"),
)
answer(
    "analyte-identity-groups",
    "chem_id string, group_id string, group_size bigint",
    ("35", "100", 2),
    ("100", "100", 2),
)
answer(
    "dataset-families",
    "dataset_filename string, family_id string, n_subjects bigint",
    (R, R, 3),
    (A, R, 3),
    (B, R, 3),
)
answer(
    "variable-synonym-groups",
    "variable_name string, group_name string, group_size bigint",
    ("bmi", "bmi", 2),
    ("bmi2", "bmi", 2),
    ("form", "enk", 2),
    ("enk", "enk", 2),
    ("kroppshöjd", "kroppshöjd", 1),
)
answer(
    "consent-index",
    "subject_id string, consent_id bigint, decision string, effective_at timestamp_ntz, n_forms bigint",
    (P2, 1, "refusal", LATE, 2),
    (P1, 4, "consent", LATE, 2),
)
answer("exclude-opt-outs", "doc_id bigint", (1,), (2,), (4,), (5,), (6,), (9,), (10,))
answer(
    "available-case-samples",
    "platform string, icd_o string, n_subjects bigint, n_samples bigint",
    ("Other", None, 1, 1),
)


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory):
    """Return a future for each selected job. Jobs run concurrently because query planning dominates their runtime."""
    lake_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_job(job):
        schema_ddl, _, where = EXPECTED_RESULTS[job]
        result_df = (
            cli.jobs()[job](spark, lake_dir)
            .filter(where)
            .select(*StructType.fromDDL(schema_ddl).names)
        )
        return result_df.schema.simpleString(), collect_records(result_df)

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_schema_and_rows(outcomes, job):
    (schema_ddl, expected_rows, _), (actual_schema, actual_rows) = (
        EXPECTED_RESULTS[job],
        outcomes[job].result(),
    )
    assert actual_schema == StructType.fromDDL(schema_ddl).simpleString()
    assert_same_rows(actual_rows, expected_rows)
