"""Reference SQL of the queries whose result SQL can state exactly.

Each file in ``sql/`` is a DuckDB query over the raw tables registered as
views under their own names; tests compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
