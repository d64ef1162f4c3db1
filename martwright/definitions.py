"""Reference SQL definitions of each query's result, independent of its Spark plan.

Every package keeps these statements in its ``sql`` folder, and the tests run them on DuckDB to validate the Spark
jobs. A statement declares its dependencies with a line such as ``-- uses: first, second``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_sql_definition(name: str) -> str:
    """Return the named SQL statement, including its dependencies, as a query over the staged tables."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as common table expressions (CTEs)."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    dependencies = []
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


@cache
def _load_statements() -> dict[str, str]:
    folders = [
        package / "sql"
        for package in resources.files(__package__).iterdir()
        if (package / "sql").is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
    }
