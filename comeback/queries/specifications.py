"""Reference SQL for the queries, written in DuckDB's dialect against views named after the tables.

The statements favour clarity over scalability, and the tests compare each query with its reference SQL.
An `-- include: <name>` line expands to the common table expressions in `sql/shared/<name>.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_specifications() -> dict[str, str]:
    """Load the reference SQL for each query that has one, keyed by query name."""
    sql_paths = sorted(
        (path for path in _SQL_DIR.iterdir() if path.name.endswith(".sql")), key=str
    )
    return {
        path.name.removesuffix(".sql"): _expand_includes(path.read_text("utf-8"))
        for path in sql_paths
    }


def _expand_includes(sql: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(
            (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text("utf-8")
        ),
        sql,
    )
