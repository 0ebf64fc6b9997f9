"""Per-action breakdown of price adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs
from exdate.functions.numbers import EPSILON, double
from exdate.functions.prices import (
    ex_reference_price,
    fold_actions,
    running_adjusted_prices,
)
from exdate.operators.actions import (
    AMOUNTS,
    BLOCK,
    default_amounts,
    ex_dates_by_ticker,
    collect_ordered_actions,
)
from exdate.operators.bars import BAR_KEY, with_prior_close
from exdate.operators.landing import roll_to_trading_day
from exdate.operators.skew import salted_join
from exdate.session import checkpoint

_PRICED_BAR_COLUMNS = [*BAR_KEY, "prior_close"]

# The running price array is copied at every step, so a bar's actions are processed in pages.
_PAGE_SIZE = 256


def effective_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the actions that match a bar, with that bar's ``trade_date`` and ``prior_close``."""
    terms = default_amounts(actions).select("ticker", "seq", "ex_date", *AMOUNTS)
    return roll_to_trading_day(
        terms, with_prior_close(bars).select(*_PRICED_BAR_COLUMNS)
    )


def price_ledger(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per effective action, with the previous close before and after applying it.

    Each page of a bar's actions starts from the price produced by applying all earlier pages.
    """
    page_starts = f"sequence(1, size(actions), {_PAGE_SIZE})"
    page_end_price = fold_actions("element_at(prices, -1)", "page")
    merge_lambda = f"(prices, page) -> array_append(prices, {page_end_price})"
    return (
        collect_ordered_actions(effective_actions(bars, actions), _PRICED_BAR_COLUMNS)
        .selectExpr(
            *_PRICED_BAR_COLUMNS,
            f"transform({page_starts}, i -> slice(actions, i, {_PAGE_SIZE})) AS pages",
        )
        .selectExpr(
            "*", f"aggregate(pages, array(prior_close), {merge_lambda}) AS openings"
        )
        .selectExpr(
            *BAR_KEY, "posexplode(arrays_zip(pages, openings)) AS (pages_before, page)"
        )
        .filter("page.pages IS NOT NULL")
        .selectExpr("*", "page.pages AS actions", "page.openings AS opening_price")
        .selectExpr(
            "*", f"{running_adjusted_prices('opening_price', 'actions')} AS trail"
        )
        .selectExpr("*", "slice(trail, 2, size(actions)) AS later")
        .selectExpr(
            *BAR_KEY, "pages_before", "posexplode(arrays_zip(actions, trail, later))"
        )
        .filter("col.actions IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "col.actions.*",
            f"pages_before * {_PAGE_SIZE}L + pos + 1 AS step_no",
            "col.trail AS price_before",
            "col.later AS price_after",
        )
        .select(
            "ticker",
            "seq",
            "trade_date",
            "step_no",
            *AMOUNTS,
            "price_before",
            "price_after",
        )
    )


def order_conflicts(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compare prices of multi-action bars adjusted in stored order, date order and all at once."""
    matched_actions = checkpoint(
        effective_actions(bars, actions).selectExpr("*", "1L AS n_actions")
    )
    totals = dict.fromkeys(["n_actions", *AMOUNTS], F.sum)
    in_stored_order = collect_ordered_actions(
        matched_actions, _PRICED_BAR_COLUMNS, totals
    ).filter("n_actions > 1")
    in_date_order = collect_ordered_actions(
        matched_actions, BAR_KEY, first_by=["ex_date"]
    )
    prices_differ = f"abs(stored_order_price - date_order_price) > {double(EPSILON)}"
    return (
        in_stored_order.join(
            in_date_order.withColumnRenamed("actions", "by_date"), BAR_KEY
        )
        .selectExpr(
            *BAR_KEY,
            "n_actions",
            f"{fold_actions('prior_close', 'actions')} AS stored_order_price",
            f"{fold_actions('prior_close', 'by_date')} AS date_order_price",
            f"{ex_reference_price('prior_close', *AMOUNTS)} AS combined_price",
        )
        .selectExpr("*", f"coalesce({prices_differ}, false) AS order_matters")
    )


def pending_reference_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the opening reference price for each ex-date after a ticker's last bar."""
    ticker_summary = (
        bars.groupBy("ticker")
        .agg(
            *exprs(
                "max(trade_date) AS last_date",
                "max_by(close_price, trade_date) FILTER (WHERE close_price > 0) AS last_close",
            )
        )
        .filter("last_close IS NOT NULL")
        .join(ex_dates_by_ticker(actions), "ticker")
    )
    pending_actions = (
        salted_join(default_amounts(actions), ticker_summary, ["ticker"], BLOCK)
        .filter("ex_date > last_date")
        .selectExpr(
            "ticker",
            "last_close",
            "seq",
            *AMOUNTS,
            "1L AS n_actions",
            "explode(filter(ex_dates, day -> day >= ex_date)) AS opening_date",
        )
    )
    actions_by_date = collect_ordered_actions(
        pending_actions, ["ticker", "opening_date", "last_close"], {"n_actions": F.sum}
    )
    return actions_by_date.selectExpr(
        "ticker",
        "opening_date AS ex_date",
        "last_close",
        "n_actions",
        f"{fold_actions('last_close', 'actions')} AS reference_price",
    )
