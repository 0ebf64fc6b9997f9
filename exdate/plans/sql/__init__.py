"""Independent reference implementations of the named queries in DuckDB SQL.

The statements favour readability over speed, and the tests compare each query with its reference.
They read the input tables as views; ``${name}`` expands to the statement in ``name.sql``.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders into subqueries."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
