"""Reference DuckDB queries for selected jobs, stored in ``sql`` folders next to the job code.

The queries favor simplicity over scalability. Tests compare each job's output with its query.
"""

from importlib.resources import files

_PACKAGES = ["plans", "analytics", "streaming"]


def equivalent_sql() -> dict[str, str]:
    """Return the reference queries, keyed by job name. Queries use the warehouse table names."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in sorted((files("matchlake") / package / "sql").iterdir(), key=str)
    }
