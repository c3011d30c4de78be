"""Independent SQL statements of what some jobs return, for cross-checking.

Each ``sql/<job>.sql`` file is written by hand against views named like the
tables (``shipments``, ``mode_codes`` ...) in a portable SQL dialect (it runs
on DuckDB). The files are not generated from the DataFrame code, so a test
comparing the two catches mistakes in either.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The hand-written SQL for job ``name``, or None when there is none."""
    path = resources.files("freightstats.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files("freightstats.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
