"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside the job modules computes that job's result in DuckDB over the same tables
registered as views under their names. They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL text}`` for every SQL file beside the job modules."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
