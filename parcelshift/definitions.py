"""Reference SQL queries for the jobs, written in DuckDB's dialect and using the default settings.

The queries favor readability over scalability, and the tests compare every job with its reference query. Each query
is a file in the ``sql`` directory of the job's package. A ``-- needs: a, b`` line declares the files it depends on.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("parcelshift.jobs", "parcelshift.streaming")
_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def list_query_names() -> set[str]:
    return set(_load_statements())


def build_query(name: str) -> str:
    """Build the named query with its dependencies inlined, so that it references only source tables."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs).

    A dependency of the form ``a = b`` overrides ``a`` with the file ``b`` throughout the query.
    """
    overrides = {
        name: file for name, file in _parse_dependencies(statement) if name != file
    }
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name, _ in _parse_dependencies(sql):
            if name not in ctes:
                dependency_sql = _load_statements()[overrides.get(name, name)]
                add_dependencies(dependency_sql)
                ctes[name] = dependency_sql

    add_dependencies(statement)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"


def _parse_dependencies(statement: str) -> list[tuple[str, str]]:
    dependencies = [
        dep.split("=")
        for line in _DEPENDENCY_PATTERN.findall(statement)
        for dep in line.split(",")
    ]
    return [(dep[0].strip(), dep[-1].strip()) for dep in dependencies]


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }
