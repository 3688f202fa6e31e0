"""DuckDB SQL statements that state what some jobs return, over the same tables as views.

They are written independently of the Spark plans (correlated subqueries,
per-row lookups) and are used to test the jobs; each file is named after the
job whose result it states.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
