"""DuckDB SQL that states, over the raw tables, what several jobs return.

Each ``<job>.sql`` file beside this module computes the result of the job of
the same name from the tables registered as views under their own names. The
test suite runs both and compares them; the files are plain SQL so they can
also be read as a specification of the job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
