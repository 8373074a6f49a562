"""Reference implementations of the queries in plain DuckDB SQL, used to verify results independently.

The statements favour clarity over scalability and are not run by any job. They share the CTEs in
``model/sql`` and invoke the cell parsing rules below as macros, such as ``@clean(column)``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_CELL_RULES = {
    "clean": "nullif(nullif(trim({0}, ' '), ''), 'NA')",
    "int": "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN try_cast({0} AS INTEGER) END",
    "long": "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN try_cast({0} AS BIGINT) END",
    "number": (
        "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
        "AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
    ),
    "date": (
        "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {0} >= '0001' "
        "THEN try_cast({0} AS DATE) END"
    ),
    "tokens": r"regexp_extract_all(lower({0}), '[\p{{L}}\p{{N}}_]+')",
}


def _collect_ctes(
    query: str, shared_ctes: dict[str, str], collected: dict[str, str]
) -> dict[str, str]:
    """Recursively add the shared CTEs that ``query`` references to ``collected``, in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if name in shared_ctes and name not in collected:
            _collect_ctes(
                shared_ctes[name],
                {other: sql for other, sql in shared_ctes.items() if other != name},
                collected,
            )
            collected[name] = shared_ctes[name]
    return collected


def build_statement(package: str, name: str) -> str:
    """Build a self-contained statement over the lake's tables from a package's ``sql/<name>.sql`` file."""
    shared_ctes = {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in (files("biotarn.model") / "sql").iterdir()
    }
    query = (files(package) / "sql" / f"{name}.sql").read_text("utf-8")
    definitions = ",\n".join(
        f"{cte} AS (\n{sql})"
        for cte, sql in _collect_ctes(query, shared_ctes, {}).items()
    )
    statement = (
        f"WITH RECURSIVE {definitions}\nSELECT * FROM (\n{query})"
        if definitions
        else query
    )
    return re.sub(
        r"@(\w+)\(([^()]*)\)",
        lambda match: _CELL_RULES[match[1]].format(f"({match[2]})"),
        statement,
    )
