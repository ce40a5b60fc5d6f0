"""Reference SQL definitions for jobs whose results can be specified exactly.

Each definition is a DuckDB query in a ``sql`` directory next to the job's code. It specifies the
expected output without regard for scalability, and the tests compare the job against it. A
``-- uses:`` line lists the other definitions it reads as views.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        view
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for view in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep for view in direct_deps for dep in [*_resolve_dependencies(view), view]
        )
    )


def has_sql_definition(name: str) -> bool:
    """Return whether the job ``name`` has a SQL definition."""
    return name in _load_sql_files()


def sql_definition(name: str) -> str:
    """Return the SQL definition of the job ``name`` as a single query over the input tables."""
    ctes = ",\n".join(
        f"{view} AS (\n{_load_sql_files()[view]})"
        for view in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )
