"""Reference SQL that defines each query's expected result, in DuckDB's dialect.

Each statement is stored next to its query as ``<name>.sql``. It favors readability over performance
and serves only as a test oracle; no job runs it.

Statements support includes. ``{other}`` expands to the query or expression in ``other.sql``, and
``{other: text}`` also substitutes that text for each ``$1``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)(?:: ([^{}]+))?\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and models have no exact result."""
    return name in _find_sql_files()


def render_statement(name: str, argument: str | None = None) -> str:
    """Expand includes into a self-contained statement that references the source tables by name."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    if argument is not None:
        sql = sql.replace("$1", argument)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(*match.groups())})", sql
    )
