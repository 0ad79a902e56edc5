"""Reference DuckDB SQL that defines each job's expected output from the input tables.

The statements are stored in each package's ``sql`` directory. They favour readability over
scalability so they can serve as a specification, and the tests compare every job against its
statement. A ``-- uses: a, b AS c`` directive includes other statements as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def get_statement_names() -> set[str]:
    return set(_load_statements())


def get_equivalent_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(statement: str) -> None:
        for line in _USES_PATTERN.findall(statement):
            for dependency in line.split(", "):
                source, _, alias = dependency.partition(" AS ")
                add_dependencies(_load_statements()[source])
                ctes.setdefault(alias or source, _load_statements()[source])

    add_dependencies(_load_statements()[name])
    ctes[name] = _load_statements()[name]
    definitions = ",\n".join(f"{table} AS (\n{body})" for table, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
