"""Reference SQL for the jobs, one ``sql/<job>.sql`` file per job.

Each file states in plain SQL (DuckDB dialect, tables as views under their
store names) what the job of the same name returns with its default
parameters. The test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
