"""DuckDB reference queries that define the jobs' expected results.

The queries favor clarity over performance, so that the tests can validate the Spark jobs against
them. ``${name}`` expands to the query in another file in this directory. Files with a leading
underscore are shared fragments rather than jobs.
"""

from __future__ import annotations

import re
from datetime import date
from importlib import resources

# Non-default job arguments that the reference queries assume.
ARGUMENTS = {
    "add_read_books": {"today": date(2025, 7, 7)},
    "challenge_pace": {"day": date(2025, 6, 30)},
    "completion_notices_stream": {"end_of_feed": True},
    "completions_stream": {"end_of_feed": True},
    "erase_accounts": {"dormant_before": date(2022, 7, 1)},
    "feed_batch_status": {"end_of_feed": True},
}


def list_job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name[:-4] for name in filenames if name.endswith(".sql") and name[0] != "_"
    )


def get_statement(name: str) -> str:
    """Return a fully expanded query, which expects views named after the platform's tables."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: get_statement(match[1]), template)
