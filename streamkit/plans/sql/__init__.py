"""DuckDB SQL stating the expected result of the jobs a query can describe.

Each ``NAME.sql`` file beside this module computes what the job ``NAME``
returns, over the feed tables registered as views under their names. The test
suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Map of job name to the SQL text of its expected result."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
