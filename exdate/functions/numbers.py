"""Cleaning, comparing and parsing numbers."""

# Absolute tolerance for floating-point comparisons.
EPSILON = 1e-9

_DECIMAL = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_INTEGER = r"^ *[+-]?\d+ *\z"


def double(value: float) -> str:
    """Format a double literal; Spark would parse a bare ``0.003`` as a decimal."""
    return f"{float(value)!r}D"


def finite(number: str) -> str:
    """Replace NaN and infinity with null. Spark would otherwise order NaN above all numbers."""
    return f"CASE WHEN abs({number}) < double('inf') THEN {number} END"


def differs(left: str, right: str) -> str:
    """Check whether exactly one value is null or the two differ by more than ``EPSILON``."""
    exceeds_tolerance = f"abs({left} - {right}) > {double(EPSILON)}"
    return f"coalesce({exceeds_tolerance}, ({left} IS NULL) != ({right} IS NULL))"


def parse_decimal(text: str) -> str:
    """Parse a finite double; null if invalid. The regex rejects Java literals such as ``1d``."""
    number = finite(f"try_cast({text} AS DOUBLE)")
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL}' THEN {number} END"


def parse_integer(text: str) -> str:
    """Parse an integer; null if invalid."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS BIGINT) END"


def clip_number(number: str, low: float, high: float) -> str:
    """Clip a number to the given bounds, treating null as 0, to limit outliers in model inputs."""
    return f"least(greatest(coalesce({number}, 0D), {double(low)}), {double(high)})"
