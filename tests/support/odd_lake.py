"""Generate a small lake of edge cases, with data as dirty as the table schemas allow.

All data is synthetic, including the subjects, the names, and the deliberately corrupted cells,
lines and files.
"""

from __future__ import annotations

import datetime
import itertools
import json
import random

import yaml

from biotarn.model import assays, register
from tests.support.xlsx import build_workbook

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NA",
        " NA ",
        "na",
        "n.d.",
        "a;b",
        "a\tb",
        "\tx",
        '"',
        '""',
        'say "hi"',
        "back\\slash",
        '\\"',
    ),
    *(
        "two\nlines",
        "\n",
        "cr\r\nlf",
        "lone\rcr",
        "åäö",
        "😀",
        "#hash",
        "null",
        "true",
        " x",
        " ",
        "%41+",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "1,5",
        "1e3",
        "1E-2",
        "+7",
        "007",
        "-0",
        "0",
        "-3",
        "1.005",
        "2.675",
        "-0.125",
        ".5",
        "5.",
        "1e400",
        "1e-400",
    ),
    *(
        "NaN",
        "Infinity",
        "0x1F",
        "1d",
        " 12.5 ",
        "5\n",
        "8888",
        "9999.0",
        "2147483648",
        "9223372036854775808",
        "١٢",
    ),
]
EDGE_CASE_DATES = [
    "1801-02-29",
    "1801-1-1",
    "06.05.1801",
    " 1801-05-06 ",
    "1801-05-06T10:00",
    "1582-10-10",
    "0001-01-01",
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "[]",
    '[{"subject_id":"p0000001"}]',
    '"text"',
    "12",
    "null",
    '{"subject_id":"p00',
    "{'a':1}",
]
INVALID_JSON_OBJECTS += [
    '{"subject_id":"p0000001"} junk',
    '{"a":1}{"b":2}',
    '{"a":1},"b":2',
    '{"a":1}}]',
    '{"a":01}',
]
DECOY_DOCUMENTS = [
    {"index": {"_index": "decoy"}},
    {"deep": {"subject_id": "p0000009", "": [[], [True]]}},
]

PROJECTS = ["x1", "x2", "x20", "x 3+", "xå=4", "007", "x%25"]
NAMES = [
    "Ilvara Tessmund",
    "Ilvara Tesmund",
    "Ilvraa Tessmnud",
    "ilvara tessmund",
    "Ilvära Tessmund",
    "Orn Vell",
    "",
]
TERMS = ["glioma", "Glioma", "diet", "sleep", "ageing", "", "blod tryck"]
ABSTRACTS = [
    "INSULIN-like thawing.\n",
    "insulins, pro_insulin",
    "Ett FÖRSÖK; insulin insulin",
    "nothing",
    "",
]
VARIABLES = [
    "bmi",
    "BMI ",
    "height",
    "langd",
    "sex",
    "fasting",
    "sample_fasting",
    "enk",
    "skol",
    "chol",
    "",
    "icd_o",
]
COMPOUNDS = ["35", "50", "55", "9", "100", "100001987", "999926119", "777"]
INVALID_META_CONTENTS = [
    "",
    "# only a comment\n",
    "just a sentence",
    "a: [1, 2\nb: 3",
    "- a\n- b\n",
    "a: b: c",
    "{}",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.people = [f"p{n:07d}" for n in range(1, 17)] + ["p123456789"]
        self.manifest = [*self.registers(), *self.assays()]
        self.targets = [
            (row, target)
            for row in self.manifest
            for target in row["targets"] or []
            if target
        ]

    def mostly(self, default, edge_cases=(None,), share=0.15):
        return self.pick(edge_cases) if self.random.random() < share else default

    def some(self, values, max_count):
        return self.random.choices(values, k=self.random.randint(0, max_count))

    def positions(self, start=1):
        """Return an infinite iterator of increasing integers with occasional small and very large gaps."""
        steps = (self.mostly(1, [2, 3, 70_000, 2**40], 0.1) for _ in itertools.count())
        return itertools.accumulate(steps, initial=start)

    def day(self):
        return datetime.date(1800, 1, 1) + datetime.timedelta(
            self.pick([0, 2, 4, 6, 400, 402, 3000])
        )

    def moment(self):
        return datetime.datetime(2023, 3, 26, 2, 30) + datetime.timedelta(
            hours=self.pick([0, 1, 22, 500, 9000])
        )

    def subject(self):
        return self.mostly(
            self.pick(self.people),
            [None, "p0000001", "P0000002", "p0000003 ", "p0009999"],
            0.25,
        )

    def number(self, mean):
        return self.mostly(
            f"{self.random.gauss(mean, mean / 20):.3f}",
            EDGE_CASE_NUMBERS + EDGE_CASE_STRINGS,
            0.3,
        )

    @staticmethod
    def path(row, zone="1_bronze", file_name=None):
        parts = [
            "/lake",
            zone,
            row["project"],
            row["dataset"],
            file_name or row["file_name"] or "unlisted.csv",
        ]
        return "/".join(part for part in parts if part is not None)

    def files_of(self, data_type):
        rows = [
            row
            for row in self.manifest
            if (row["data_type"] or "").lower() == data_type
        ]
        return sorted(
            {self.path(row) for row in rows[1:] + self.some(self.manifest, 2)}
        )

    def dataset(self, project, dataset, data_type, file_name, indices):
        def make_target(kind, index_id):
            meta_file = (
                f"/meta/{project}/{dataset}_{kind}.{self.mostly('yaml', ['toml'], 0.3)}"
            )
            return {
                "kind": self.mostly(kind, [None, "other"], 0.06),
                "index_file": self.mostly(
                    f"index_{kind}.ndjson", [None, "index_all.ndjson"], 0.08
                ),
                "index_id": self.mostly(
                    index_id, [None, "shared--events", 'odd "name"'], 0.1
                ),
                "mapping_template": self.pick(
                    [None, "events.json", "datasets.json", "unknown.json"]
                ),
                "meta_file": (
                    self.mostly(meta_file) if kind in ("dataset", "vardict") else None
                ),
            }

        def make_sample_set(n):
            age = self.mostly(
                f"{self.pick(register.WAVES)}yrs", [None, "45yrs", "40YRS"]
            )
            return {
                "set_name": f"set_{n}",
                "vip_age": age,
                "add_freeze_thaw": self.mostly(self.pick([0, 1])),
            }

        return {
            "project": project,
            "dataset": dataset,
            "data_type": self.mostly(
                data_type,
                [None, data_type.title(), data_type.upper(), "somalogic"],
                0.2,
            ),
            "file_name": self.mostly(
                file_name, [None, "no_extension", "a.b.c.txt", "ends."], 0.12
            ),
            "draw_salt": self.mostly(7),
            "sample_sets": self.mostly(
                [
                    self.mostly(make_sample_set(n))
                    for n in range(self.pick([0, 1, 2, 3]))
                ],
                share=0.1,
            ),
            "targets": self.mostly(
                [self.mostly(make_target(*index), share=0.04) for index in indices],
                share=0.05,
            ),
        }

    def registers(self):
        for project in ("register_x", "register_a", "register_b", "register c"):
            indices = [
                ("dataset", "datasets"),
                ("vardict", f"{project}--health--vardict"),
                ("vardict", f"{project}--questionnaire--vardict"),
                ("health_events", f"{project}--health--sample--events"),
                ("questionnaire_events", f"{project}--questionnaire--events"),
            ]
            yield self.dataset(project, None, "register", "extract.tsv", indices)

    def assays(self):
        files = {"olink": "NPX 17+91.csv", "metabolon": "ML+CDT plasma.XLSX"}
        for project, (n, vendor) in itertools.product(PROJECTS, enumerate(files, 1)):
            indices = [
                ("dataset", "datasets"),
                ("analytes", f"{project}--{vendor}--analytes"),
                ("events", f"{project}--data{n}--sample--events"),
                ("vardict", f"{project}--vardict"),
            ]
            yield self.dataset(
                project,
                self.mostly(f"data_{n}", [f"data/{n}"], 0.1),
                vendor,
                files[vendor],
                indices,
            )

    def subjects(self):
        for subject_id in self.people:
            row = {
                "birth_date": self.day(),
                "sex": self.pick("mffF"),
                "height": self.mostly(170.5, [0.0]),
            }
            for age in register.WAVES:
                row[f"vip{age}_date"] = self.day()
                row[f"vip{age}_freezethaw"] = self.pick([0, 1, 2])
                row[f"vip{age}_weight"] = self.random.uniform(50, 99)
            yield {"subject_id": subject_id} | {
                name: self.mostly(value) for name, value in row.items()
            }

    def project_members(self):
        for project in PROJECTS[:-1] + ["unlisted"]:
            for member_no, _ in zip(
                self.positions(self.pick([-2, 0, 1])), range(self.random.randint(1, 12))
            ):
                individual = self.mostly(
                    self.random.randint(1, 18), [None, 123456789, -5, 0]
                )
                yield {
                    "project": project,
                    "member_no": member_no,
                    "individual": individual,
                }

    def register_rows(self):
        for path in self.files_of("register"):
            for row_no, _ in zip(self.positions(), range(40)):
                codes = {
                    "pat_code": f"0{self.random.randint(1, 30)}",
                    "sex": self.pick("mmffM"),
                    "delproj": self.pick(["VIP", "VIP", " VIP", "MO", "MA", "vip"]),
                    **{
                        name: self.pick(["1", "02", "8888"])
                        for name in ("enk", "fasta_enk", "fasta_prov")
                    },
                }
                yield {
                    "file_path": path,
                    "row_no": row_no,
                    "subject_id": self.subject(),
                    **{
                        name: self.mostly(code, EDGE_CASE_STRINGS)
                        for name, code in codes.items()
                    },
                    **{
                        name: self.mostly(
                            str(self.day()), EDGE_CASE_DATES + ["NA", None], 0.3
                        )
                        for name in ("pdatum", "q_date")
                    },
                    **{
                        name: self.number(170 if name == "height" else 80)
                        for name in register.MEASURES
                    },
                    "sambo": self.mostly("2", EDGE_CASE_NUMBERS, 0.5),
                }

    def protein_rows(self):
        for path in self.files_of("olink") + ["/elsewhere/stray.csv"]:
            samples = [str(n) for n in range(self.pick([2, 9, 30]))] + [
                "CONTROL_1",
                " CONTROL_2",
                "control",
                " 1",
            ]
            for row_no, _ in zip(self.positions(), range(3 * len(samples))):
                protein = self.random.randint(1, 4)
                cells = {
                    "sample_id": self.pick(samples),
                    "olink_id": f"OID{protein}",
                    "uniprot": f"P{protein}",
                }
                cells |= {
                    "assay": f"IL{protein}",
                    "panel": "1",
                    "plate_id": "plate 1",
                    "qc_warning": "Pass",
                }
                cells = {
                    name: self.mostly(cell, EDGE_CASE_STRINGS, 0.1)
                    for name, cell in cells.items()
                }
                cells = self.mostly(
                    cells | {"lod": self.number(1), "npx": self.number(5)}, [{}], 0.03
                )
                yield {"file_path": path, "row_no": row_no} | cells

    def sheets(self):
        samples = [f"S-{n}" for n in range(self.pick([3, 10, 40]))]
        values_by_column = {
            "CHEM_ID": COMPOUNDS,
            "LIB_ID": ["1", "+02", "3.50"],
            "CAS": ["1801-05-06"],
            assays.SAMPLE_NAME: samples,
            "GROUP_NAME": ["Block 1", "a Block", "Block 2", "Block 3", "QC", "block"],
        }
        headers = {
            assays.ANNOTATION_SHEET: assays.ANNOTATION_HEADERS,
            assays.SAMPLE_SHEET: [assays.SAMPLE_NAME, "BOX", "GROUP_NAME"],
            "Data Key & <Explanation>": ["note", *[None] * 27, "far"],
            **dict.fromkeys(assays.MATRIX_SHEETS, [assays.SAMPLE_NAME, *COMPOUNDS]),
        }
        sheets = {}
        for sheet, names in self.random.sample(
            sorted(headers.items()), self.pick([5, 6, 6])
        ):
            header = [
                self.mostly(name, [None, "NA", f" {name} "], 0.08)
                for name in [*names, *self.some(names, 1)]
            ]
            self.random.shuffle(header)
            sheets[sheet] = self.mostly({1: header}, [{}], 0.06)
            for row_no, _ in zip(itertools.count(2, self.pick([1, 3])), samples):
                cells = [
                    self.pick(values_by_column.get((name or "").strip(), ["12", "0.5"]))
                    for name in header
                ]
                cells = [
                    self.mostly(cell, EDGE_CASE_STRINGS + EDGE_CASE_NUMBERS, 0.05)
                    for cell in cells
                ]
                sheets[sheet][row_no] = self.mostly(
                    cells, [[], cells[:2], cells + ["extra"]], 0.1
                )
        return sheets

    def sheet_rows(self):
        for path in self.files_of("metabolon"):
            for sheet, rows in self.sheets().items():
                for row_no, cells in rows.items():
                    yield {
                        "file_path": path,
                        "sheet": sheet,
                        "row_no": row_no,
                        "cells": cells,
                    }

    def workbook_files(self):
        valid_workbooks = [
            build_workbook(self.sheets(), inline) for inline in (False, True)
        ]
        for n, content in enumerate([*valid_workbooks, valid_workbooks[0][:900], b""]):
            yield {
                "file_path": f"/lake/inbox/ML+CDT {n}.{self.pick(['xlsx', 'XLSX'])}",
                "file_bytes": content,
            }

    def descriptor(self):
        def make_numbered(factory):
            return {
                n: self.mostly(factory(), [None, "text"], 0.08)
                for n in self.some([1, 1, 2, 10], 4)
            }

        def make_attrs(**values):
            return {
                name: self.mostly(value)
                for name, value in values.items()
                if self.random.random() > 0.08
            }

        dates = [
            self.day(),
            datetime.date(2025, 1, 1),
            datetime.date(2025, 1, 2),
            "soon",
            "2024-02-30",
        ]
        return make_attrs(
            comment_owner=self.pick(
                EDGE_CASE_STRINGS
                + [True, 12, 2.5, ["lone"], [], {}, [["a", None], {"b": [1, 2]}]]
            ),
            subject_terms=[
                self.mostly(term) for term in self.some(TERMS, self.pick([1, 3, 12]))
            ],
            PI=self.mostly(
                make_numbered(lambda: make_attrs(name=self.pick(NAMES), uni="Norr")),
                [{"name": NAMES[0]}],
            ),
            ethics={"comment": "ok\n"}
            | make_numbered(lambda: make_attrs(dnr="007", date=self.pick(dates))),
            publicaitons=make_numbered(
                lambda: make_attrs(
                    pmid=self.pick([1, "1", 22, "0033"]), abstract=self.pick(ABSTRACTS)
                )
            ),
            dataset=make_attrs(
                filename="placeholder",
                datatype="omics",
                analytics_platform=self.pick(
                    ["Metabolon", "Metabolon", "metabolon", "Olink"]
                ),
                embargo=self.mostly(None, dates, 0.5),
            ),
        )

    def variable(self):
        return {
            "id": self.mostly(self.pick(VARIABLES)),
            "aliases": self.pick(
                [
                    None,
                    self.pick(VARIABLES),
                    [self.mostly(name) for name in self.some(VARIABLES, 3)],
                ]
            ),
            "label": self.pick([None, "KROPPSHÖJD (cm)\n", "Fasting time", "other"]),
            "embargo": self.mostly(None, [self.day()]),
            "verfified": self.mostly(None, [True, False]),
            "unit": self.mostly(None, [1, 0.5, "%"]),
            "note": None,
        }

    def dictionary(self):
        keys = self.some(
            ["var1", "var2", "var3", "var10", "var007", "var", "variable4", "Var5"], 8
        )
        edge_cases = [None, "text", {"id": None}, {"aliases": []}, {"extra": "only"}]
        return {"dataset": self.mostly({"filename": "placeholder"})} | {
            key: self.mostly(self.variable(), edge_cases) for key in keys
        }

    def meta_files(self):
        def to_toml(value):
            if isinstance(value, dict):
                return (
                    "{"
                    + ", ".join(
                        f'"{key}" = {to_toml(v)}'
                        for key, v in value.items()
                        if v is not None
                    )
                    + "}"
                )
            if isinstance(value, list):
                return (
                    "["
                    + ", ".join(to_toml(item) for item in value if item is not None)
                    + "]"
                )
            return (
                str(value)
                if isinstance(value, datetime.date)
                else json.dumps(value, ensure_ascii=False)
            )

        referenced_paths = sorted(
            {target["meta_file"] for _, target in self.targets if target["meta_file"]}
        )
        for path in referenced_paths[2:] + ["/meta/unused_dataset.yaml"]:
            content = self.descriptor() if "_dataset" in path else self.dictionary()
            if path.endswith(".toml"):
                text = "".join(
                    f"{key} = {to_toml(value)}\n"
                    for key, value in content.items()
                    if value is not None
                )
            else:
                text = yaml.safe_dump(content, sort_keys=False)
            yield {
                "file_path": path,
                "file_text": self.mostly(
                    text.replace("\n", self.pick(["\n", "\r\n"])), INVALID_META_CONTENTS
                ),
            }

    def event(self, kind):
        fields = {
            "subject_id": self.subject(),
            "event_date": self.mostly(
                str(self.day()), EDGE_CASE_DATES + [None, 18010506]
            ),
        }
        code = self.pick([str, int])(self.random.randint(1, 9))
        if kind == "health_events":
            measures = {
                name: self.pick([21, 22.25, "23.5", "high", None, [1.5, 2]])
                for name in ("bmi", "blods0")
            }
            return (
                fields
                | measures
                | {
                    "event_type": "health,sample",
                    "pat_code": code,
                    "event_setting": "MO",
                }
            )
        if kind == "questionnaire_events":
            return fields | {
                "event_type": "questionnaire",
                "pat_code": code,
                "enk": self.pick(EDGE_CASE_STRINGS),
                "Sex": "m",
                "sex": "f",
            }
        return fields | {
            "event_type": self.mostly("sample", ["Sample", "sample "]),
            "sample_type": self.mostly("plasma", ["Plasma", "serum"]),
            "sample_setting": "VIP",
            "sample_freezethaw": self.pick([0, "0", "2", 10, "x", 1.5]),
            "case_control": self.mostly(
                self.pick(["case", "control"]), ["Case", "control ", True]
            ),
            "icd_o": self.pick([9440, "9440", "9400", None]),
            "data_id": code,
            "dataset.datatype": self.pick(["olink", "Olink", "metabolon"]),
        }

    def analyte(self):
        identifiers = {
            name: self.mostly(None, ["A", "B", 7, "7"], 0.04)
            for name in ("INCHIKEY", "HMDB", "KEGG", "PUBCHEM")
        }
        chem_id = self.pick([str, int])(self.random.randint(1, 40))
        return self.pick(
            [
                identifiers | {"CHEM_ID": chem_id},
                {"OlinkID": f"OID{self.random.randint(1, 5)}"},
            ]
        )

    def flat_descriptor(self):
        flat = {}
        for key, value in self.descriptor().items():
            if isinstance(value, dict):
                flat |= {
                    f"{key}.{child_key}": child_value
                    for child_key, child_value in value.items()
                }
            elif key == "subject_terms" and value:
                flat |= (
                    {key: value[0]}
                    if len(value) == 1
                    else {f"{key}{n}": term for n, term in enumerate(value, 1)}
                )
            elif key != "subject_terms":
                flat[key] = value
        return flat

    def bodies(self, row, kind):
        factories = {
            "dataset": (self.flat_descriptor, 2),
            "analytes": (self.analyte, 9),
            "vardict": (
                lambda: self.variable()
                | {"aliases": self.mostly(None, VARIABLES, 0.1)},
                5,
            ),
        }
        factory, max_count = factories.get(kind, (lambda: self.event(kind), 25))
        for _ in range(self.random.randint(1, max_count)):
            base_fields = factory() | {"dataset.filename": self.path(row)}
            fields = {
                key: self.mostly(value, share=0.04)
                for key, value in base_fields.items()
            }
            fields = self.mostly({}, DECOY_DOCUMENTS, 0.05) | fields
            text = json.dumps(
                fields,
                default=str,
                ensure_ascii=self.pick([True, False]),
                separators=(",", ":"),
            )
            json_variants = [
                f" {text}\r\n",
                text.replace("/", "\\/"),
                text.replace("case", "c\\u0061se"),
                text.replace('":', '" :\t'),
            ]
            text = self.mostly(
                self.mostly(text, json_variants, 0.1),
                INVALID_JSON_OBJECTS + ["{}"],
                0.05,
            )
            yield from [text] * self.mostly(1, [2, 3])

    def index_docs(self, pending_docs):
        docs = [
            (target["index_id"], body)
            for row, target in self.targets[3:]
            for body in self.bodies(row, target["kind"])
        ]
        docs += self.random.sample(pending_docs, len(pending_docs) // 4)
        self.random.shuffle(docs)
        for doc_id, (index_name, body) in zip(self.positions(-3), docs):
            yield {
                "doc_id": doc_id,
                "index_name": index_name or "stray_events",
                "loaded_at": self.moment(),
                "body": body,
            }

    def bulk_lines(self, pending_docs):
        files = {}
        for row, target in self.random.sample(self.targets, len(self.targets) // 2):
            name = self.mostly(
                target["index_file"] or "old_index_1.txt",
                ["notes.txt", "Index_2.ndjson"],
                0.08,
            )
            path = self.mostly(
                self.path(row, "3_gold", name),
                [f"/index_loose/{name}", f"/lake/3_gold/{name}"],
                0.08,
            )
            for body in self.bodies(row, target["kind"]):
                index_name = self.mostly(target["index_id"], ["stray_events"], 0.05)
                action = json.dumps(
                    {"index": {"_index": index_name}},
                    separators=self.pick([None, (",", ":")]),
                )
                invalid_actions = [
                    "",
                    '{"index":{}}',
                    '{"index":"a"}',
                    '{"create":{"_index":"a"}}',
                    action[:-1],
                ]
                files.setdefault(path, []).extend(
                    [
                        self.mostly(action, invalid_actions, 0.08),
                        body.replace("\r\n", ""),
                    ]
                )
                pending_docs.append((index_name, body))
        for path, lines in files.items():
            for line_no, text in enumerate(lines, 1):
                if self.random.random() > 0.03:
                    yield {"file_path": path, "line_no": line_no, "line_text": text}

    def consents(self):
        for consent_id in self.random.sample(range(100), 50):
            row = {
                "consent_id": consent_id,
                "subject_id": self.subject(),
                "decision": self.mostly(
                    self.pick(["consent", "refusal"]),
                    [None, " Refusal ", "CONSENT", "later", "refusal\t"],
                    0.3,
                ),
                "decided_at": self.mostly(self.moment()),
                "received_at": self.moment(),
            }
            yield from [row] * self.mostly(1, [2])


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table in random order, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    pending_docs = []
    rules = [
        ("datasets.json", 2, "string", None, "keyword"),
        ("datasets.json", 1, "string", "publicaitons.*abstract|comment", "text"),
        ("events.json", 5, "string", None, "keyword"),
        ("events.json", 7, "long", "(?i)ICD_O", "keyword"),
    ]
    rule_columns = (
        "mapping_template",
        "rule_no",
        "match_type",
        "path_regex",
        "field_type",
    )
    tables = {
        "manifest": generator.manifest,
        "subjects": generator.subjects(),
        "project_members": generator.project_members(),
        "register_rows": generator.register_rows(),
        "protein_rows": generator.protein_rows(),
        "sheet_rows": generator.sheet_rows(),
        "workbook_files": generator.workbook_files(),
        "meta_files": generator.meta_files(),
        "mapping_rules": [dict(zip(rule_columns, rule)) for rule in rules],
        "bulk_lines": generator.bulk_lines(pending_docs),
        "index_docs": generator.index_docs(pending_docs),
        "consents": generator.consents(),
    }
    rows_by_table = {name: list(rows) for name, rows in tables.items()}
    return {
        name: generator.random.sample(rows, len(rows))
        for name, rows in rows_by_table.items()
    }
