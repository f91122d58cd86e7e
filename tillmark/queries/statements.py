"""Reference DuckDB SQL statements that define the expected query results.

A ``.sql`` file can declare dependencies on other files with a ``-- uses: a, b`` header. Each
dependency is available as a CTE of the same name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _uses(name: str) -> list[str]:
    header = re.search(
        r"^-- uses: (.+)$", _SQL_FILES[name].read_text("utf-8"), re.MULTILINE
    )
    return header[1].split(", ") if header else []


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    graph = {name: _uses(name)}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build a self-contained SQL statement over views named after the stored tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_SQL_FILES[cte_name].read_text('utf-8')})"
        for cte_name in TopologicalSorter(_build_dependency_graph(name)).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
