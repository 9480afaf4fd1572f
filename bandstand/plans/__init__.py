"""Table builders and analytical queries, as functions from DataFrames to DataFrames.

``sql/`` holds, per query, standard SQL over the raw tables that states what the query
returns; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """Reference SQL of query ``name`` over views named after the raw tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
