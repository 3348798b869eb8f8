"""Reference statements of the reports for DuckDB, used to test the Spark jobs.

Each report has its own ``sql/<name>.sql`` file, written independently
of the Spark code from the same rules.  The statements read the raw
inputs as views named after them (``deals``, ``customers``, ...) and
share the cleaning and fact definitions in ``sql/silver_fact_ctes.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_CTES = "silver_fact_ctes"


def available() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED_CTES)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for report ``name``."""
    ctes = (SQL_DIR / f"{SHARED_CTES}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{ctes}\n{body}"
