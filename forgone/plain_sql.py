"""Reference implementations of the queries and jobs in plain DuckDB SQL.

Each ``.sql`` file is stored next to the corresponding Spark code and named after its result. It
may select from the input tables and from other reference queries. The queries favour clarity
over speed, and the tests validate the Spark output against them. A file that starts with
``-- After restatements`` runs against the ledgers with the downloaded restatements applied.
"""

import functools
import re
from pathlib import Path


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_find_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    query = _with_dependencies(name)
    is_restated = (
        _find_sql_files()[name]
        .read_text(encoding="utf-8")
        .startswith("-- After restatements")
    )
    return with_restated_ledgers(query) if is_restated else query


def with_restated_ledgers(query: str) -> str:
    """Wrap ``query`` so that it reads the restated ledgers instead of the raw ones."""
    layouts = ("totals", "detail")
    restated_ctes = ", ".join(
        f"new_{name} AS ({build_query(f'restated_{name}')})" for name in layouts
    )
    alias_ctes = ", ".join(f"waiver_{name} AS (FROM new_{name})" for name in layouts)
    return f"WITH {restated_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"


def _with_dependencies(name: str) -> str:
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in _find_sql_files() and cte_name not in sql_by_name:
            sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
                add_cte(dependency)
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
