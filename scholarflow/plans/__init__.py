"""Named jobs: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect, tables registered as views under their names)
    stating what job ``name`` returns; used to test the Spark jobs."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
