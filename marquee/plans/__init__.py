"""The movie jobs, and the plain SQL that states what several of them return.

Each ``<name>.sql`` file beside the job modules is a DuckDB query over the
movie tables (registered as views under their names) that computes the same
rows as the job of that name.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    """Names of the jobs that have SQL stating their result."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
