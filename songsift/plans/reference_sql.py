"""DuckDB SQL stating what the table jobs return, for testing them.

Each ``sql/<job>.sql`` file queries the raw tables (registered as views under
their own names) and returns exactly the rows of the job of the same name in
:mod:`songsift.plans.table_jobs`. Jobs whose results are learned (the forest and
everything scored by it) or approximate have no SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
