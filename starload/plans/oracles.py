"""Independent DuckDB statements that state what some jobs return.

Each ``<job>.sql`` file beside the job modules computes that job's result
straight from the source tables (registered as views under their own names)
without the Spark code path, so tests can compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
