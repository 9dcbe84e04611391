"""Reference SQL, in the DuckDB dialect, that defines a query's expected result.

These statements validate results on small datasets, so they favour readability over performance.
A first line of ``-- uses: a, b AS c`` includes statements ``a`` and ``b`` as CTEs, with ``b`` aliased to ``c``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement's transitive dependencies as a mapping of CTE name to SQL, in topological order."""
    uses_match = _USES_PATTERN.match(_load_sql_files()[name])
    ctes = {}
    for entry in uses_match[1].split(", ") if uses_match else []:
        dependency, _, alias = entry.partition(" AS ")
        ctes |= _resolve_dependencies(dependency) | {
            alias or dependency: _load_sql_files()[dependency]
        }
    return ctes


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def statement(name: str) -> str:
    """Return a query's SQL with its dependencies included as CTEs."""
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {cte_sql}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if cte_sql
        else _load_sql_files()[name]
    )
