"""Runnable entry points: reports over a folder of tables, and scheduled jobs that write stores.

``sql/`` holds DuckDB statements of what the jobs and streams store, at default parameters, for
the tests to compare against.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
