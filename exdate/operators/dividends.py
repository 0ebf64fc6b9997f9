"""Dividend analytics: yields, holding returns and price behaviour around ex-dates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs, named_exprs
from exdate.functions.numbers import double
from exdate.functions.prices import total_cash_per_share, share_multiple
from exdate.functions.windows import BY_ORDINAL, CUMULATIVE_FRAME, UNBOUNDED_FRAME
from exdate.operators.actions import AMOUNTS, clamp_negative_amounts
from exdate.operators.adjust import adjust_prices
from exdate.operators.bars import BAR_KEY
from exdate.operators.landing import attach_actions

DAYS_PER_YEAR = 365

# Bisection searches for annual growth in [1 / _MAX_GROWTH, _MAX_GROWTH], to double precision.
_MAX_GROWTH = 1e9
_BISECTIONS = 60

# A bar's actions combined into one payout per pre-action share; null if the bar has no actions.
_PAYOUT = f"""
    CASE WHEN n_actions > 0 THEN struct(
        trade_date,
        n_payments,
        {total_cash_per_share("actions")} AS cash,
        {share_multiple("actions")} AS multiple)
    END"""


def _with_payouts(bars: DataFrame, actions: DataFrame) -> DataFrame:
    distributions = clamp_negative_amounts(actions).selectExpr(
        "*", "bigint(cash_per_10 > 0) AS n_payments"
    )
    with_actions = attach_actions(bars, distributions, {"n_payments": F.sum})
    return with_actions.selectExpr(
        *BAR_KEY, "ordinal", "close_price", f"{_PAYOUT} AS payout"
    )


def trailing_yield(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each bar's trailing 12-month cash dividends per current share and dividend yield."""
    is_recent = f"paid -> datediff(trade_date, paid.trade_date) < {DAYS_PER_YEAR}"
    return (
        _with_payouts(bars, actions)
        .selectExpr(
            "*",
            f"collect_list(payout) OVER ({BY_ORDINAL} {CUMULATIVE_FRAME}) AS payouts",
        )
        .withColumns(named_exprs(payouts=f"filter(payouts, {is_recent})"))
        .selectExpr(
            *BAR_KEY,
            "aggregate(payouts, 0L, (n, paid) -> n + paid.n_payments) AS n_payments",
            """aggregate(payouts, 0D, (cash, paid) -> (cash + paid.cash) / paid.multiple)
               AS trailing_cash""",
            "CASE WHEN close_price > 0 THEN trailing_cash / close_price END AS dividend_yield",
        )
    )


def holding_irr(bars: DataFrame, actions: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute the money-weighted annual growth of a share held from first to last positive close.

    All cash flows after the purchase are non-negative, so the present value decreases as the
    rate rises and bisection on the log growth rate finds the unique root.
    """

    def present_value(rate: str) -> str:
        def discount(value: str, date: str) -> str:
            return f"{value} * exp(-({rate}) * datediff({date}, buy.trade_date) / {DAYS_PER_YEAR})"

        step = f"{discount('paid.cash', 'paid.trade_date')} + paid.multiple * later"
        sale_value = discount("sell.close_price", "sell.trade_date")
        return f"aggregate(reverse(payouts), {sale_value}, (later, paid) -> {step})"

    limit = double(math.log(_MAX_GROWTH))
    direction = f"if({present_value('rate')} > buy.close_price, 1, -1)"
    rate = f"""aggregate(sequence(1, {_BISECTIONS}), 0D,
                         (rate, halvings) -> rate + {direction} * {limit} / pow(2, halvings))"""
    in_bounds = f"buy.close_price BETWEEN {present_value(limit)} AND {present_value('-' + limit)}"
    trade = "CASE WHEN close_price > 0 THEN struct(trade_date, close_price) END"
    in_holding_period = (
        "paid.trade_date > buy.trade_date AND paid.trade_date <= sell.trade_date"
    )
    return (
        _with_payouts(bars, actions)
        .groupBy("ticker")
        .agg(
            *exprs(
                f"min({trade}) AS buy",
                f"max({trade}) AS sell",
                "sort_array(collect_list(payout)) AS payouts",
            )
        )
        .filter(f"datediff(sell.trade_date, buy.trade_date) >= {min_days}")
        .withColumns(
            named_exprs(payouts=f"filter(payouts, paid -> {in_holding_period})")
        )
        .selectExpr(
            "ticker",
            "buy.trade_date AS buy_date",
            "sell.trade_date AS sell_date",
            "aggregate(payouts, 1D, (shares, paid) -> shares * paid.multiple) AS end_shares",
            """aggregate(reverse(payouts), 0D, (later, paid) -> paid.cash + paid.multiple * later)
               AS cash_received""",
            f"CASE WHEN {in_bounds} THEN exp({rate}) END AS annual_growth",
        )
    )


def annual_distributions(actions: DataFrame) -> DataFrame:
    """Aggregate cash and bonus shares per ticker and year, with the dividend streak to date."""
    by_year = f"PARTITION BY ticker ORDER BY ex_year {CUMULATIVE_FRAME}"
    # Gaps and islands: the year minus the running count of paying years is constant in a streak.
    streak_id = f"ex_year - count_if(total_cash_per_10 > 0) OVER ({by_year})"
    by_streak = f"PARTITION BY ticker, run ORDER BY ex_year {CUMULATIVE_FRAME}"
    return (
        clamp_negative_amounts(actions.filter("ex_date IS NOT NULL"))
        .select("ticker", "ex_date", *AMOUNTS)
        .distinct()
        .groupBy("ticker", *exprs("year(ex_date) AS ex_year"))
        .agg(
            *exprs("count(*) AS n_actions", "sum(cash_per_10) AS total_cash_per_10"),
            F.product(F.expr("1 + shares_per_10 / 10")).alias("share_multiple"),
        )
        .selectExpr("*", f"{streak_id} AS run")
        .selectExpr(
            "*", f"count_if(total_cash_per_10 > 0) OVER ({by_streak}) AS paying_streak"
        )
        .drop("run")
    )


def gap_fill(adjusted: DataFrame) -> DataFrame:
    """Find when the raw close first recovers to its pre-action level, before the next action."""
    event = (
        "if(n_actions > 0, struct(trade_date, ordinal, prior_close, prev_close), NULL)"
    )
    fill_filter = "FILTER (WHERE close_price >= event.prior_close)"
    return (
        adjusted.selectExpr(
            "*",
            f"last({event}) IGNORE NULLS OVER ({BY_ORDINAL} {CUMULATIVE_FRAME}) AS event",
            f"max(if(n_actions > 0, ordinal, NULL)) OVER ({BY_ORDINAL} {UNBOUNDED_FRAME}) AS final_event",
        )
        .filter("event.prev_close > 0 AND event.prev_close < event.prior_close")
        .groupBy(
            "ticker",
            *exprs("event.trade_date AS day", "event.prior_close AS target_price"),
        )
        .agg(
            *exprs(
                f"min(trade_date) {fill_filter} AS fill_date",
                f"min(ordinal - event.ordinal) {fill_filter} AS bars_to_fill",
                "bool_or(event.ordinal < final_event) AS cut_short",
            )
        )
        .selectExpr(
            "ticker",
            "day AS trade_date",
            "target_price",
            """CASE WHEN fill_date IS NOT NULL THEN 'filled'
                    WHEN cut_short THEN 'next_action'
                    ELSE 'open'
               END AS outcome""",
            "fill_date",
            "bars_to_fill",
        )
    )


def drop_ratio(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Regress the ex-date price drop on yield for cash-only dividends, per year (no intercept)."""
    residual_sum_squares = "greatest(yy - xy * xy / xx, 0D)"
    return (
        adjust_prices(bars, actions, dict.fromkeys(AMOUNTS, F.sum))
        .filter(
            "n_actions = 1 AND shares_per_10 = 0 AND close_price > 0 AND prior_close > 0"
        )
        .selectExpr(
            "year(trade_date) AS ex_year",
            "try_divide(cash_per_10 / 10, prior_close) AS x",
            "1 - try_divide(close_price, prior_close) AS y",
        )
        .filter("x > 0 AND x < 1")
        .groupBy("ex_year")
        .agg(
            *exprs(
                "count(*) AS n_events",
                "avg(x) AS mean_yield",
                "avg(y) AS mean_drop",
                "sum(x * x) AS xx",
                "sum(x * y) AS xy",
                "sum(y * y) AS yy",
            )
        )
        .selectExpr(
            "* EXCEPT (xx, xy, yy)",
            "xy / xx AS drop_ratio",
            f"sqrt(try_divide({residual_sum_squares}, n_events - 1) / xx) AS std_error",
        )
    )
