"""Reference SQL for queries whose result plain SQL can state.

Each `sql/<query>.sql` file is a DuckDB query over the source tables
(registered as views under their table names), prefixed by the shared star
views in `sql/star_views.sql`.  They are an independent statement of what
each query returns, used to test the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
STAR_VIEWS = "star_views"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != STAR_VIEWS)


def reference_sql(query: str) -> str:
    """Full DuckDB SQL for `query`: the star views followed by the query."""
    views = (SQL_DIR / f"{STAR_VIEWS}.sql").read_text()
    body = (SQL_DIR / f"{query}.sql").read_text()
    return views.rstrip() + "\n" + body


def all_reference_sql() -> dict[str, str]:
    return {q: reference_sql(q) for q in available()}
