"""Plain DuckDB statements for the jobs that can be expressed in SQL."""

from __future__ import annotations

from importlib.resources import files


def get_statement(job: str) -> str:
    """Return the SQL statement for ``job``. It reads from views named after the tables."""
    return files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
