"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favour clarity over performance, and the tests compare the Spark jobs' results against
them. A query declares a dependency on another SQL file by selecting from its name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def is_defined(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(query):
            if dependency not in ctes and is_defined(dependency):
                add_cte(dependency)
        ctes[cte_name] = query

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
