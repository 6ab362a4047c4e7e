"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file is a query over the six raw tables, registered as
views under their table names. Tests run them with DuckDB and compare the
results with the Spark jobs of the same name. ``_clean.sql`` holds the shared
common table expressions (clean incidents and actions) the others build on.
"""

from __future__ import annotations

from importlib import resources

AS_OF = "2025-10-01"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_queries() -> dict[str, str]:
    """``{job name: complete SQL}`` for every job that has reference SQL."""
    prefix = _text("_clean.sql").replace("{AS_OF}", AS_OF)
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            body = entry.read_text(encoding="utf-8").replace("{AS_OF}", AS_OF)
            out[entry.name[:-4]] = prefix + "\n" + body
    return out
