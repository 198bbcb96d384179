"""Reference SQL for the queries, in DuckDB's dialect.

A file may reference the input tables and the result of any other file by name. The statements
favor readability over performance; they document the queries and serve as their test oracles.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every SQL file in the package, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parents[1].rglob("*.sql"))
    }


def resolve_sql_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_files()[current]))
            & sql_files().keys()
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    return list(TopologicalSorter(dependencies).static_order())


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with dependencies as materialized CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_files()[cte_name]})"
        for cte_name in resolve_sql_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
