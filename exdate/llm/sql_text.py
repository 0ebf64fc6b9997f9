"""Helpers for building operators from Spark SQL expression strings."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import count

from exdate.functions.expressions import string_literals

_variable_counter = count()


def string_literal(value: str) -> str:
    """Return ``value`` as a SQL string literal."""
    return string_literals([value])


def nested_literal(value: list | dict, data_type: str) -> str:
    """Build a nested literal of the given type. Constant folding means it is parsed only once."""
    return (
        f"from_json({string_literal(json.dumps(value))}, {string_literal(data_type)})"
    )


def let(value: str, body: Callable[[str], str]) -> str:
    """Bind ``value`` to a variable so it is evaluated once for all its uses in ``body``.

    Spark does not eliminate common subexpressions in lambdas and would evaluate it per element.
    """
    name = f"_v{next(_variable_counter)}"
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def prefix_scan(values: str, combine: Callable[[str, str], str]) -> str:
    """Build an inclusive prefix scan of an array with an associative operator in log2(n) passes."""
    passes_template = "sequence(0, int(log2(size({}) + 1)))"
    step = combine("_so_far[_i - shiftleft(1, _sweep)]", "_x")
    return let(
        values,
        lambda array: (
            f"aggregate({passes_template.format(array)}, {array}, (_so_far, _sweep) -> "
            f"transform(_so_far, (_x, _i) -> if(_i < shiftleft(1, _sweep), _x, {step})))"
        ),
    )


def uniform(*columns: str) -> str:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(columns)}), 11) / {2**53}D)"
