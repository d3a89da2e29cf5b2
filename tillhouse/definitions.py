"""Reference SQL definitions for each query, stored in the ``sql`` directory next to its implementation.

The definitions are written for DuckDB and favor clarity over performance. The tests validate the Spark jobs
against them. A first line ``-- uses: a, b`` declares dependencies on other definitions, which are read as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_PREFIX):
            for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
                _resolve_dependencies(dependency.strip(), resolved)
        resolved[name] = sql
    return resolved


def list_definition_names() -> list[str]:
    return sorted(_SQL_FILES)


def get_sql_definition(name: str) -> str:
    """One self-contained statement over the shop's tables that computes ``name``."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
