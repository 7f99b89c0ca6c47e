"""Reference SQL implementations that the tests use to verify query results.

The reference for a query ``f`` in ``<package>/queries.py`` is ``<package>/sql/f.sql``, provided
the query can be expressed in SQL. Statements use the DuckDB dialect, refer to input tables by name
and favor obvious correctness over performance. ``{{name}}`` expands to the contents of
``operators/sql/shared/name.sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if there is none."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return expand_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def expand_includes(statement: str) -> str:
    def resolve_include(match: re.Match) -> str:
        sql_file = files("dropgate.operators") / "sql" / "shared" / f"{match[1]}.sql"
        return expand_includes(sql_file.read_text("utf-8").strip())

    return _INCLUDE_PATTERN.sub(resolve_include, statement)
