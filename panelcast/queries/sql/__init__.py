"""DuckDB SQL reference implementations of the queries, used to cross-check results in tests.

Each file contains one SELECT and can reference the input tables and other files by name.
A ``<<name>>`` placeholder expands to another file's full statement, so that it can run against different input.
"""

from __future__ import annotations

import re
from importlib import resources


def _read_sql_file(name: str) -> str | None:
    file = resources.files(__name__) / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def build_statement(name: str) -> str:
    """Build a self-contained statement for a SQL file by inlining the files it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation not in ctes and (sql := _read_sql_file(relation)):
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
                add_cte(dependency)
            ctes[relation] = re.sub(
                r"<<(\w+)>>", lambda match: build_statement(match[1]), sql
            )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
