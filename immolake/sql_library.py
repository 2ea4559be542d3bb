"""Reference SQL of the queries, for checking the Spark plans against an independent engine.

Each ``.sql`` file states, in DuckDB's dialect over views named like the input
tables, what one query returns.  A file that reads ``clean_listings`` gets the
clean-layer SQL prepended as a common table expression.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = (_HERE / "plans" / "sql",)
_CLEAN_SQL = _HERE / "operators" / "clean_listings.sql"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def clean_listings_sql() -> str:
    return _strip_comments(_CLEAN_SQL.read_text())


def compose(sql: str) -> str:
    """Prepend the clean layer as a CTE when the statement reads ``clean_listings``."""
    body = _strip_comments(sql)
    if not re.search(r"\bclean_listings\b", body):
        return body
    if body.upper().startswith("WITH "):
        return f"WITH clean_listings AS ({clean_listings_sql()}),\n{body[5:]}"
    return f"WITH clean_listings AS ({clean_listings_sql()})\n{body}"


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a reference statement."""
    out = {"clean_listings": clean_listings_sql()}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = compose(path.read_text())
    return out
