"""Independent DuckDB SQL implementations of the queries, used as an executable specification."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """List the queries that have a SQL file, skipping shared fragments (prefixed with _)."""
    names = (file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def load_sql(name: str) -> str:
    """Load a query's SQL over the snapshot tables, expanding each ``{{other}}`` to a subquery."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
