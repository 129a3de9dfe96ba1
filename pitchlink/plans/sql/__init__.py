"""Reference SQL for DuckDB, one file per query, over views named after the input tables.

Each query file is a final ``SELECT`` over the views defined in ``football_tables.sql``;
:func:`reference_sql` joins the two into one statement.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

from pitchlink.functions.text import accent_fold_table

_HERE = Path(__file__).parent


def _quote(text: str) -> str:
    return text.replace("'", "''")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The DuckDB statement that states the result of query ``name``."""
    body = (_HERE / f"{name}.sql").read_text().strip()
    base = (_HERE / "football_tables.sql").read_text()
    base = "\n".join(line for line in base.splitlines() if not line.startswith("--"))
    src, dst = accent_fold_table()
    return f"WITH {base.strip()}\n{body}".replace("{FOLD_FROM}", _quote(src)).replace("{FOLD_TO}", _quote(dst))


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "football_tables")
