"""Reference implementations of the queries in DuckDB SQL, for cross-checking on small datasets.

The SQL favours simplicity (range joins, unbounded windows, recursion), whereas the Spark code
favours scalability. It expects the raw tables as views and a UTC session time zone. Each file
declares its dependencies in a ``-- Uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_sql(name: str) -> str:
    """Load the SQL file ``name`` as a complete statement, including its dependencies."""
    return prepend_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_ctes(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as common table expressions."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- Uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                resolve_dependencies(body)
                ctes.setdefault(name, body)

    resolve_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
