"""Cumulative factors and the adjusted price series built from them.

Every function operates on adjusted bars and reuses their partitioning by ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs
from exdate.functions.prices import amount_or_zero
from exdate.functions.windows import BY_ORDINAL, CUMULATIVE_FRAME
from exdate.operators.adjust import adjust_prices
from exdate.operators.bars import BAR_KEY

# Ratio by which a bar's actions scale all later prices; null if a price is missing or not positive.
STEP_RATIO = """
    CASE WHEN n_actions > 0 AND prev_close > 0 AND prior_close > 0
         THEN prior_close / prev_close
    END"""


def _ticker_window(
    through: int = Window.currentRow, newest_first: bool = False
) -> WindowSpec:
    order = F.desc("ordinal") if newest_first else "ordinal"
    by_ticker = Window.partitionBy("ticker").orderBy(order)
    return by_ticker.rowsBetween(Window.unboundedPreceding, through)


def _strict_product(factor: str, window: WindowSpec) -> dict[str, Column]:
    """Build a window product (``growth``) and null flag (``broken``), since Spark skips nulls."""
    return {
        "growth": F.product(F.expr(factor)).over(window),
        "broken": F.expr(f"bool_or({factor} IS NULL)").over(window),
    }


def hfq_close(adjusted: DataFrame) -> DataFrame:
    """Add the backward-adjusted close: the first close times the running product of factors."""
    first_close = f"first(close_price) OVER ({BY_ORDINAL} {CUMULATIVE_FRAME})"
    return (
        adjusted.withColumns(
            {
                **_strict_product("if(ordinal = 0, 1D, adj_factor)", _ticker_window()),
                "anchor": F.expr(first_close),
            }
        )
        .selectExpr("*", "CASE WHEN NOT broken THEN anchor * growth END AS hfq_close")
        .drop("anchor", "growth", "broken")
    )


def qfq_close(adjusted: DataFrame) -> DataFrame:
    """Add the forward-adjusted close: the last close divided by the product of all later factors.

    It changes with each new bar, so it is computed on demand rather than stored. Sorting newest
    first gives an expanding window frame; a shrinking frame would be recomputed for every row.
    """
    later_bars = _ticker_window(through=-1, newest_first=True)
    last_close = F.first("close_price").over(_ticker_window(newest_first=True))
    qfq_expr = "try_divide(anchor, coalesce(growth, 1D))"
    return (
        adjusted.withColumns(
            {**_strict_product("adj_factor", later_bars), "anchor": last_close}
        )
        .selectExpr(
            "*", f"CASE WHEN broken IS NOT TRUE THEN {qfq_expr} END AS qfq_close"
        )
        .drop("anchor", "growth", "broken")
    )


def with_factors(adjusted: DataFrame) -> DataFrame:
    """Add ``step_ratio`` and the cumulative factors that rebase prices to the first or last bar."""
    return (
        adjusted.selectExpr("*", f"coalesce({STEP_RATIO}, 1D) AS step_ratio")
        .withColumns(
            {
                "back_factor": F.product("step_ratio").over(_ticker_window()),
                "final": F.product("step_ratio").over(
                    _ticker_window(Window.unboundedFollowing)
                ),
            }
        )
        .selectExpr("*", "try_divide(back_factor, final) AS forward_factor")
        .drop("final")
    )


def adjusted_values(adjusted: DataFrame) -> DataFrame:
    """Return the backward-adjusted close (``adj_close``) for each bar with a positive close."""
    valid_bars = with_factors(adjusted).filter("close_price > 0")
    return valid_bars.selectExpr(
        *BAR_KEY, "ordinal", "close_price * back_factor AS adj_close"
    )


def factor_periods(adjusted: DataFrame) -> DataFrame:
    """Return one row per date range over which a ticker's cumulative factors are constant."""
    period_starts = adjusted.filter(f"ordinal = 0 OR {STEP_RATIO} IS NOT NULL")
    return with_factors(period_starts).selectExpr(
        "ticker",
        "trade_date AS valid_from",
        f"lead(trade_date) OVER ({BY_ORDINAL}) AS valid_to",
        "step_ratio",
        "back_factor",
        "forward_factor",
    )


def adjusted_ohlcv(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Forward-adjust OHLCV to each ticker's last bar. Cash dividends do not affect volume."""
    multiple = f"1 + {amount_or_zero('shares_per_10')} / 10"
    splits = actions.selectExpr(
        "*", f"CASE WHEN {multiple} > 0 THEN {multiple} END AS split"
    )
    adjusted = with_factors(adjust_prices(bars, splits, {"split": F.product}))
    later_splits = "try_divide(coalesce(all_splits, 1D), coalesce(splits_so_far, 1D))"
    return adjusted.withColumns(
        {
            "splits_so_far": F.product("split").over(_ticker_window()),
            "all_splits": F.product("split").over(
                _ticker_window(Window.unboundedFollowing)
            ),
        }
    ).selectExpr(
        *BAR_KEY,
        *(
            f"{p}_price * forward_factor AS adj_{p}"
            for p in ("open", "high", "low", "close")
        ),
        f"volume_lots * {later_splits} AS adj_volume",
    )


def weekly_bars(ohlcv: DataFrame) -> DataFrame:
    """Resample ``adjusted_ohlcv`` rows to Monday-to-Sunday weeks, ignoring nulls."""
    return ohlcv.groupBy(
        "ticker", *exprs("trunc(trade_date, 'WEEK') AS week_start")
    ).agg(
        *exprs(
            "max(trade_date) AS last_date",
            "count(*) AS n_bars",
            "min_by(adj_open, trade_date) FILTER (WHERE adj_open IS NOT NULL) AS week_open",
            "max(adj_high) AS week_high",
            "min(adj_low) AS week_low",
            "max_by(adj_close, trade_date) FILTER (WHERE adj_close IS NOT NULL) AS week_close",
            "sum(adj_volume) AS week_volume",
        )
    )


def dense_panel(adjusted: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill the adjusted close over ``calendar`` from each ticker's first to last bar.

    Each bar is exploded over the days until the next bar, so only output rows are generated.
    """

    def forward_fill(value: str) -> str:
        valid_value = f"CASE WHEN close_price > 0 THEN {value} END"
        return (
            f"last({valid_value}) IGNORE NULLS OVER ({BY_ORDINAL} {CUMULATIVE_FRAME})"
        )

    return (
        with_factors(adjusted)
        .join(calendar, "trade_date")
        .selectExpr(
            "ticker",
            "day_no AS bar_day",
            f"lead(day_no) OVER ({BY_ORDINAL}) AS next_bar_day",
            f"{forward_fill('day_no')} AS price_day",
            f"{forward_fill('trade_date')} AS price_date",
            f"{forward_fill('close_price * back_factor')} AS adj_close",
        )
        .selectExpr(
            "*", "explode(sequence(bar_day, nvl(next_bar_day - 1, bar_day))) AS day_no"
        )
        .join(calendar, "day_no")
        .selectExpr(
            *BAR_KEY,
            "day_no = bar_day AS traded",
            "price_date",
            "adj_close",
            "bigint(day_no - price_day) AS stale_days",
        )
    )
