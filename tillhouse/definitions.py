"""Reference SQL definitions of each job's output, used to validate the jobs on data that fits on one machine.

The queries use DuckDB's dialect and live in each package's ``sql`` directory. They reference the input
tables by name. A first line of ``-- uses: a, b`` declares dependencies on other definitions, and ``${a}``
inlines a complete definition so that it can run against data other than the input tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Return the named definition as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    ctes: dict[str, str] = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {
        name: _PLACEHOLDER_PATTERN.sub(lambda match: load_sql_definition(match[1]), sql)
    }
