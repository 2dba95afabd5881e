"""Independent DuckDB SQL reference queries for each job's result, using the job's default options.

``<job>.sql`` selects from the stored tables, which are registered as views of the same name. A first line of
``-- uses: a, b`` also makes the results of other files available as tables. The queries favour simplicity
over generality: they handle only common HTML entities and do not support ``>`` inside attributes.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def has_sql_query(job: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return (_SQL_DIR / f"{job}.sql").is_file()


def statement(job: str) -> str:
    """Build a self-contained query for a job's result, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.*)", query)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            if dependency not in ctes:
                add_cte(dependency)
        ctes[name] = query

    add_cte(job)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {job}"
