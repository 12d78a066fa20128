"""Reference SQL (DuckDB dialect) stating what each query returns, one file per query.

The input tables are expected as views named after their files (site_catalog, gold_obs, ...).
Timestamps are returned as UTC wall-clock values without zone.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a reference statement."""
    out: dict[str, str] = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
