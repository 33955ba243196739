"""Reference implementations of the plans in DuckDB SQL.

They share no code with the Spark plans and favour clarity over scalability, so they serve as an
independent check. ``sql/<name>.sql`` can reference other files as tables by declaring them as
dependencies in a line such as ``-- uses: settled_months, loan_labels``.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_DIR = files("creditloom.plans") / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements, including those used only as dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a standalone SQL statement with all dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by its own name."""
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )
