"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes a job's result directly over the landed
tables, registered as views under their table names.  The test suite runs
the job on Spark and the SQL on DuckDB and compares the two.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Reference SQL text by job name."""
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
