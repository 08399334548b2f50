"""Report, segment, navigation and recommendation operators: DataFrames in, DataFrames out.

``sql/`` holds, per query, an independent DuckDB statement of the same result over the stored
tables (registered as views under their table names) at the default parameters. Tests run both
and compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
