"""Reference SQL definitions of the reports and jobs, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` folder. They favour simplicity over scalability,
and the tests check the Spark results against them. A ``-- uses: a, b`` line includes other
definitions as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Return definition ``name`` and its dependencies as a single query over the source tables."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_files = {
        path.stem: path for root in roots for path in root.glob("**/sql/*.sql")
    }
    sql_by_name: dict[str, str] = {}

    def add_definition(definition_name: str) -> None:
        sql = sql_files[definition_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_definition(dependency)
        sql_by_name.setdefault(definition_name, sql)

    add_definition(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
