"""Reference DuckDB SQL that the tests use to compute the expected query results.

Each file is a single SELECT over the input tables. A ``-- uses: a, b`` line declares dependencies
on other files, which the statement can then reference as tables.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _parse_dependencies(sql: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]


def prepend_dependencies(sql: str) -> str:
    """Prepend a SELECT's transitive dependencies as CTEs, in topological order."""
    graph, pending = {}, _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = _parse_dependencies(_read_sql(name))
            pending += graph[name]
    ctes = [
        f"{name} AS (\n{_read_sql(name)})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def statement(name: str) -> str:
    return prepend_dependencies(_read_sql(name))
