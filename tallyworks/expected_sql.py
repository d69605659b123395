"""DuckDB reference queries defining the expected output of plans and streams, independent of Spark.

``NAME.sql`` is stored next to the code for plan ``NAME``; files prefixed with '_' are helpers that
define no plan's full result. A ``-- uses: a, b`` line includes those files as CTEs. ``${a}``
inlines statement ``a`` as a subquery, which can reference the CTEs in its enclosing scope.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def load_expected_sql() -> dict[str, str]:
    """Return the reference query for every plan and stream that has one, keyed by name."""
    return {
        name: build_statement(name)
        for name in sorted(_read_sql_files())
        if not name.startswith("_")
    }


def build_statement(name: str) -> str:
    """Expand a SQL file into a self-contained query that references the input tables by name."""
    ctes = [
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys([*_resolve_dependencies(name), name])
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(r"\$\{(\w+)\}", lambda match: f"({build_statement(match[1])})", query)


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"(?m)^-- uses: (.*)", _read_sql_files()[name]))
    )
    return [
        cte_name
        for dep in direct_deps
        for cte_name in (*_resolve_dependencies(dep), dep)
    ]


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
