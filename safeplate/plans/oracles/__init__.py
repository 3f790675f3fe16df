"""Reference SQL, in DuckDB dialect, stating what some jobs return.

Each ``<job>.sql`` file reads the landed feeds as views named after the
feeds and computes the same rows as the job of that name.  The test suite
runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
