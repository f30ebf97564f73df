"""Registry of queries and their reference SQL.

A query is a public function taking ``(spark, folder)`` in one of the ``queries`` modules. Its
reference SQL, if any, is in ``sql/<name>.sql`` next to that module. The SQL runs in DuckDB over the
landed tables and shares no code with the Spark plans, so the two can be checked against each other.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

_PACKAGES = (
    "quadlake.plans.responses",
    "quadlake.plans.catalog",
    "quadlake.plans.media",
    "quadlake.plans.tools",
    "quadlake.plans.runs",
    "quadlake.plans.quality",
    "quadlake.plans.dashboards",
    "quadlake.plans.estimates",
    "quadlake.jobs",
    "quadlake.streaming",
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in package order."""
    modules = [import_module(f"{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and clustering queries have none."""
    return name in _load_sql_files()


def build_sql(name: str) -> str:
    """Build the SQL statement for ``name``, with transitive ``-- uses:`` dependencies as CTEs."""
    sql_by_name = _load_sql_files()
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }
