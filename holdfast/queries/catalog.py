"""Look up queries by name and build the DuckDB reference SQL they are tested against."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_FOLDER = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def all_queries() -> dict[str, Query]:
    """Return the public functions of every topic package, keyed by name."""
    topics = [
        importlib.import_module(f"{__package__}.{module.name}")
        for module in pkgutil.iter_modules([str(_FOLDER)])
        if module.ispkg
    ]
    return {
        name: function
        for topic in topics
        for name, function in inspect.getmembers(topic, inspect.isfunction)
        if function.__module__ == topic.__name__ and not name.startswith("_")
    }


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8") for file in _FOLDER.glob("*/*.sql")
    }


def _parse_dependencies(statement: str) -> list[str]:
    lines = [line for line in statement.splitlines() if line.startswith(_USES_PREFIX)]
    return [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_USES_PREFIX).split(",")
    ]


def has_expected_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _load_sql_files()


def expected_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a single statement over the input tables, with `-- uses:` dependencies as CTEs.

    `overrides` maps SQL file stems to replacement statements.
    """
    statements = {**_load_sql_files(), **(overrides or {})}
    graph, pending = {}, [name]
    while pending:
        node = pending.pop()
        graph[node] = _parse_dependencies(statements[node])
        pending += [dep for dep in graph[node] if dep not in graph]
    sorted_nodes = TopologicalSorter(graph).static_order()
    ctes = ",\n".join(
        f"{node} AS MATERIALIZED (\n{statements[node]})" for node in sorted_nodes
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
