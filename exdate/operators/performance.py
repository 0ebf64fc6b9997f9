"""Per-ticker performance metrics, computed on adjusted bars to avoid ex-date distortions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.dates import period_labels
from exdate.functions.expressions import exprs
from exdate.functions.numbers import EPSILON, double
from exdate.functions.windows import (
    BY_ORDINAL,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    trailing_frame,
)
from exdate.operators.adjust import usable_bars
from exdate.operators.bars import BAR_KEY
from exdate.operators.factors import STEP_RATIO, adjusted_values

_BARS_PER_MONTH = 20
_BARS_PER_YEAR = 250
_HIGH_STRIDE = 25


def period_returns(adjusted: DataFrame) -> DataFrame:
    """Compute total, price and distribution growth per ticker by month, year and full history."""
    aggregations = [
        *exprs("sum(n_bars) AS n_bars", "sum(n_action_bars) AS n_action_bars"),
        *(
            F.product(name).alias(name)
            for name in ("total_growth", "distribution_growth")
        ),
    ]
    return (
        usable_bars(adjusted)
        .selectExpr(
            "ticker",
            "trunc(trade_date, 'MONTH') AS month",
            "1 AS n_bars",
            "int(n_actions > 0) AS n_action_bars",
            "adj_factor AS total_growth",
            f"coalesce({STEP_RATIO}, 1D) AS distribution_growth",
        )
        .groupBy("ticker", "month")
        .agg(*aggregations)
        .selectExpr("*", f"explode({period_labels('month')}) AS period_label")
        .groupBy("ticker", "period_label")
        .agg(*aggregations)
        .selectExpr(
            "*", "try_divide(total_growth, distribution_growth) AS price_growth"
        )
    )


def rolling_stats(adjusted: DataFrame) -> DataFrame:
    """Compute the rolling 20-bar mean and volatility and the 250-bar high of the adjusted close.

    Spark rescans a sliding window frame for every row, so the yearly high is computed as the
    maximum of ten 25-bar highs rather than over a single 250-bar frame.
    """
    month_window = f"{BY_ORDINAL} {trailing_frame(_BARS_PER_MONTH)}"
    lagged_highs = ", ".join(
        f"lag(short_high, {offset}) OVER ({BY_ORDINAL})"
        for offset in range(_HIGH_STRIDE, _BARS_PER_YEAR, _HIGH_STRIDE)
    )
    return (
        adjusted_values(adjusted)
        .selectExpr(
            "*",
            f"row_number() OVER ({BY_ORDINAL}) AS n_rows",
            f"try_divide(adj_close, lag(adj_close) OVER ({BY_ORDINAL})) - 1 AS move",
            f"max(adj_close) OVER ({BY_ORDINAL} {trailing_frame(_HIGH_STRIDE)}) AS short_high",
        )
        .selectExpr(
            *BAR_KEY,
            "adj_close",
            f"if(n_rows >= {_BARS_PER_MONTH}, avg(adj_close) OVER ({month_window}), NULL) AS mean_20",
            f"greatest(short_high, {lagged_highs}) AS high_250",
            f"if(n_rows > {_BARS_PER_MONTH}, stddev(move) OVER ({month_window}), NULL) AS volatility_20",
        )
    )


def max_drawdown(adjusted: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, treating values within rounding error as equal."""
    tolerance_factor = double(1 - EPSILON)
    trough_candidate = f"if(level * {tolerance_factor} <= trough_level, struct(trade_date, peak), NULL)"
    reaches_peak = f"adj_close >= trough.peak * {tolerance_factor}"
    has_drawdown = f"trough_level < {tolerance_factor}"
    return (
        adjusted_values(adjusted)
        .selectExpr(
            "*", f"max(adj_close) OVER ({BY_ORDINAL} {CUMULATIVE_FRAME}) AS peak"
        )
        .selectExpr("*", "try_divide(adj_close, peak) AS level")
        .selectExpr(
            "*", f"min(level) OVER ({BY_ORDINAL} {UNBOUNDED_FRAME}) AS trough_level"
        )
        .selectExpr(
            "*",
            f"min({trough_candidate}) OVER ({BY_ORDINAL} {UNBOUNDED_FRAME}) AS trough",
        )
        .filter(reaches_peak)
        .groupBy("ticker")
        .agg(
            *exprs(
                f"min(if({has_drawdown}, trough_level, 1D)) AS trough_level",
                "min(trade_date) AS peak_date",
                "min(trough.trade_date) AS trough_date",
                f"""min(trade_date) FILTER (WHERE {has_drawdown} AND trade_date > trough.trade_date)
                    AS recovery_date""",
            )
        )
    )


def trading_suspensions(
    adjusted: DataFrame, actions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find gaps of one or more ``calendar`` trading days between a ticker's consecutive bars."""
    daily_action_counts = actions.groupBy(
        "ticker", *exprs("ex_date AS trade_date")
    ).count()
    return (
        adjusted.join(calendar, "trade_date")
        .selectExpr(
            "*",
            f"lag(trade_date) OVER ({BY_ORDINAL}) AS last_date",
            f"day_no - lag(day_no) OVER ({BY_ORDINAL}) - 1L AS n_days_missed",
        )
        .filter("n_days_missed > 0")
        .join(daily_action_counts, BAR_KEY, "left")
        .selectExpr(
            "ticker",
            "trade_date AS resume_date",
            "last_date",
            "n_days_missed",
            "n_actions - coalesce(count, 0) AS n_actions_inside",
            "adj_factor AS resume_factor",
        )
    )
