"""Momentum portfolios ranked by past returns and rebalanced monthly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs
from exdate.operators.skew import with_global_rank
from exdate.session import checkpoint

BASE_LEVEL = 1000

_MONTH_KEY = ["basis", "month_start"]
_MONTHLY_WINDOW = "PARTITION BY ticker, basis ORDER BY month_start"


def momentum_portfolios(
    periods: DataFrame, lookback: int = 6, n_quantiles: int = 5
) -> DataFrame:
    """Build monthly ``quintile`` portfolios from ``period_returns`` over ``lookback`` prior months.

    Portfolios are built for each ``basis``: ``total`` growth and ``price`` growth. A member with
    no return for the month is treated as flat. ``n_entered`` counts the new members.
    """
    members = _rank_signals(checkpoint(_compute_signals(periods, lookback))).selectExpr(
        "*", f"int({n_quantiles} * position DIV n_ranked) + 1 AS quintile"
    )
    is_retained = (
        f"lag(month_start) OVER ({_MONTHLY_WINDOW}) = add_months(month_start, -1) "
        f"AND lag(quintile) OVER ({_MONTHLY_WINDOW}) = quintile"
    )
    cumulative_window = Window.partitionBy("basis", "quintile").orderBy("month_start")
    return (
        members.selectExpr("*", f"{is_retained} AS stayed")
        .groupBy(*_MONTH_KEY, "quintile")
        .agg(
            *exprs(
                "count(*) AS n_tickers",
                "count_if(stayed IS NOT TRUE) AS n_entered",
                "avg(growth) AS month_growth",
            )
        )
        .withColumn(
            "index_level",
            BASE_LEVEL * F.product("month_growth").over(cumulative_window),
        )
    )


def _compute_signals(periods: DataFrame, lookback: int) -> DataFrame:
    """Compute ``signal`` and ``growth`` per ticker and trading month with a gap-free lookback."""
    monthly_returns = checkpoint(
        periods.filter("contains(period_label, '-')").selectExpr(
            "ticker",
            "date(period_label) AS month_start",
            "stack(2, 'total', total_growth, 'price', price_growth) AS (basis, growth)",
        )
    )
    signal = " * ".join(
        f"lag(growth, {n}) OVER ({_MONTHLY_WINDOW})" for n in reversed(range(lookback))
    )
    lookback_start = f"lag(month_start, {lookback - 1}) OVER ({_MONTHLY_WINDOW})"
    has_next_month = (
        f"lead(month_start) OVER ({_MONTHLY_WINDOW}) = add_months(month_start, 1)"
    )
    # Safe to broadcast: one row per calendar month.
    trading_months = F.broadcast(
        monthly_returns.selectExpr("month_start AS next_month").distinct()
    )
    return (
        monthly_returns.selectExpr(
            "basis",
            "ticker",
            "add_months(month_start, 1) AS next_month",
            f"round({signal}, 8) AS signal",
            f"if({has_next_month}, lead(growth) OVER ({_MONTHLY_WINDOW}), 1D) AS next_growth",
            f"{lookback_start} = add_months(month_start, {1 - lookback}) AS unbroken",
        )
        .filter("unbroken")
        .join(trading_months, "next_month")
        .selectExpr(
            "basis",
            "ticker",
            "next_month AS month_start",
            "signal",
            "next_growth growth",
        )
    )


def _rank_signals(signals: DataFrame) -> DataFrame:
    """Add each ticker's zero-based ``position`` by ascending signal and its month's ``n_ranked``."""
    ranked = with_global_rank(signals, [*_MONTH_KEY, "signal", "ticker"])
    # Safe to broadcast: two rows per calendar month.
    month_stats = ranked.groupBy(*_MONTH_KEY).agg(
        *exprs("min(rank) AS first_rank", "count(*) AS n_ranked")
    )
    return ranked.join(F.broadcast(month_stats), _MONTH_KEY).selectExpr(
        "*", "rank - first_rank AS position"
    )
