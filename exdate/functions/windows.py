"""Window clauses for bars partitioned by ticker.

These assume DataFrames with one row per ticker and day. Window partition size is then bounded by
the number of days, regardless of how many deliveries a ticker had.
"""

BY_DATE = "PARTITION BY ticker ORDER BY trade_date"

# Adjusted bars are already sorted by ordinal, so this ordering avoids an extra sort.
BY_ORDINAL = "PARTITION BY ticker ORDER BY ordinal"

PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def trailing_frame(num_rows: int) -> str:
    """Return a window frame of ``num_rows`` rows ending at the current row."""
    return f"ROWS BETWEEN {num_rows - 1} PRECEDING AND CURRENT ROW"
