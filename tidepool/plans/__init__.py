"""Batch plans over a folder of stored tables, and the jobs that write them.

``tidepool.plans.batch`` returns each result as a DataFrame, computed from
the stored tables of a warehouse folder. ``tidepool.plans.jobs`` runs the
same plans with their sinks: archive, topics, indexes, reject tables and the
offset ledger. Reference SQL for the results lives beside them as
``<name>.sql`` (DuckDB dialect, tables registered as views by name).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL that states the result of plan ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
