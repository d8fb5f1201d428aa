"""Load the DuckDB reference queries that are stored next to the jobs and define their results.

In a query, ``@name`` expands to the contents of ``name.sql`` in parentheses. ``@name(column)``
also substitutes ``column`` for ``$1``. Shared fragments live in ``shared_sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\(([\w.]+)\))?")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent.name != "shared_sql"
    )


def render_sql(name: str, column: str | None = None) -> str:
    """Render self-contained SQL for job ``name``, over views named after the input tables."""
    template = (
        _SQL_FILES[name].read_text(encoding="utf-8").strip().replace("$1", column or "")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({render_sql(*match.groups())})", template
    )
