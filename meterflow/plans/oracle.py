"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is one SELECT over views named after the tables
(``usage_records``, ``consent_entries``, ``hour_profiles``) and the shared
views of ``sql/shared_views.sql``.  The test suite runs them in DuckDB and
compares with the Spark jobs; timestamps come out as naive UTC.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "shared_views"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def with_shared_views(select: str) -> str:
    """A complete DuckDB statement: the shared views, then ``select``."""
    shared = _strip_comments((SQL_DIR / f"{SHARED}.sql").read_text()).strip()
    return f"WITH {shared}\n{select.strip()}"


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    return {path.stem: with_shared_views(path.read_text())
            for path in sorted(SQL_DIR.glob("*.sql")) if path.stem != SHARED}
