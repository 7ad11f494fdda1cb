"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each statement is named after its query and stored in the ``sql`` directory next to the query's
module. The tests compare the results of the two. A ``$name`` placeholder expands to the common
table expressions (CTEs) in this directory's ``name.sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def expand_shared_ctes(statement: str) -> str:
    """Recursively replace ``$name`` placeholders with the shared CTEs."""

    def load_ctes(placeholder: re.Match) -> str:
        path = files(__name__) / f"{placeholder[1]}.sql"
        return "\n" + expand_shared_ctes(path.read_text(encoding="utf-8")).strip()

    return re.sub(r"\$([a-z_]+)", load_ctes, statement)


def render_query_sql(query: Callable) -> str | None:
    """Return a query function's expanded reference SQL, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    path = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        expand_shared_ctes(path.read_text(encoding="utf-8")) if path.is_file() else None
    )
