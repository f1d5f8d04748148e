"""Plain-SQL statements of what the batch jobs return, used to test them.

Each ``sql/<job>.sql`` states a job's result over the tables registered as
views under their own names (written for DuckDB). Statements that build on
the gap-session steps or on the split landed lines start from a shared
prefix, ``_tagged.sql`` or ``_landing.sql``.
"""

from __future__ import annotations

from importlib import resources

_PREFIXES = {
    "_tagged": ("tagged", "tagged_last", "sessions", "gaps"),
    "_landing": ("timed", "status", "fields"),
}


def _read(name: str) -> str:
    return resources.files("eventide.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files("eventide.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The full statement for job ``name``, with its shared prefix if it needs one."""
    body = _read(name).strip()
    if body.upper().startswith("WITH"):
        return body
    for prefix, ctes in _PREFIXES.items():
        words = body.replace("(", " ").replace(")", " ").replace(",", " ").split()
        if any(w in ctes for w in words):
            return _read(prefix).rstrip() + "\n" + body
    return body
