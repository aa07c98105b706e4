"""Independent reference implementations of the queries in DuckDB SQL, not optimized for performance.

`<name>.sql` implements the query of the same name and reads the source tables as views. An `{{other}}` placeholder
includes the statement in `other.sql` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def read_sql(name: str) -> str:
    """Read the named SQL statement and recursively expand its includes."""
    return expand_includes(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{read_sql(match[1])})", sql)
