"""Reference SQL of the jobs, kept beside them as ``sql/<job>.sql``.

Each file states a job's result in plain SQL (DuckDB dialect) over the source tables
registered as views under their names. The tests run both and compare; the SQL is a
statement of what a job returns, not how the Spark job computes it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("ratecast.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files("ratecast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
