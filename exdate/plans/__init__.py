"""Named queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take an
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_MODULES = (
    "adjusting",
    "auditing",
    "refreshing",
    "files",
    "quality",
    "returns",
    "learning",
    "streams",
    "steps",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions defined in this package's modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
