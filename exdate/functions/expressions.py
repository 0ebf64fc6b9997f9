"""Adapters for passing SQL strings to DataFrame methods that only accept columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark substitutes ${...} even inside SQL literals, so the dollar sign needs a Unicode escape.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def exprs(*sql: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg`` and ``groupBy``."""
    return [F.expr(text) for text in sql]


def named_exprs(**sql: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(text) for name, text in sql.items()}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(f"'{value.translate(_ESCAPES)}'" for value in values)
