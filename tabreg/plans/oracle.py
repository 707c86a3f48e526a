"""DuckDB statements that state what a job returns, one ``.sql`` file per job.

Each file beside the job modules is named after the job it describes and
reads the tables as views named after them.  Tests run the statement and the
Spark job on the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
