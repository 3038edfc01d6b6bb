"""Load the `.sql` files next to the jobs: independent reference implementations in DuckDB SQL.

The queries favour obvious correctness over speed, and the tests compare job output against them.
A file can include another as a subquery with a `${name}` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SUBQUERY = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load `<name>.sql` and expand its subquery placeholders."""
    return expand_subqueries(_find_sql_files()[name])


def expand_subqueries(path: Path) -> str:
    """Read a SQL file and replace each placeholder with the statement it references."""
    sql = path.read_text(encoding="utf-8")
    return _SUBQUERY.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
