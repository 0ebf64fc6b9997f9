"""Calculations for dividends, bonus shares and returns.

Amounts are quoted per 10 shares. Results are not rounded, and division by zero or overflow yields
null. An ``actions`` argument is an array of structs with ``cash_per_10`` and ``shares_per_10``,
in the order the actions apply.
"""

from exdate.functions.numbers import finite
from exdate.functions.windows import PRECEDING_FRAME


def amount_or_zero(value: str) -> str:
    """Return an action's amount, defaulting to 0 if it is null or not finite."""
    return f"coalesce({finite(value)}, 0D)"


def ex_reference_price(price: str, cash_per_10: str, shares_per_10: str) -> str:
    """Compute the reference price per share after a cash dividend and bonus share issue."""
    return finite(f"try_divide({price} - {cash_per_10} / 10, 1 + {shares_per_10} / 10)")


def fold_actions(price: str, actions: str) -> str:
    """Adjust a price for each action in turn. Order matters, so amounts cannot be summed."""
    step = ex_reference_price("price", "action.cash_per_10", "action.shares_per_10")
    return f"aggregate({actions}, {price}, (price, action) -> {step})"


def running_adjusted_prices(price: str, actions: str) -> str:
    """Like ``fold_actions``, but return an array of the initial price and each adjusted price."""
    step = ex_reference_price(
        "element_at(trail, -1)", "action.cash_per_10", "action.shares_per_10"
    )
    return f"aggregate({actions}, array({price}), (trail, action) -> array_append(trail, {step}))"


def share_multiple(actions: str) -> str:
    """Compute the number of shares held per original share after the actions."""
    return f"aggregate({actions}, 1D, (held, action) -> held * (1 + action.shares_per_10 / 10))"


def total_cash_per_share(actions: str) -> str:
    """Compute total dividends per original share, including later dividends on bonus shares."""
    step = "action.cash_per_10 / 10 + (1 + action.shares_per_10 / 10) * later"
    return f"aggregate(reverse({actions}), 0D, (later, action) -> {step})"


def simple_return(close: str, window: str) -> str:
    """Compute the fractional return since the previous close, forward-filling null closes."""
    prev_close = f"last({close}) IGNORE NULLS OVER ({window} {PRECEDING_FRAME})"
    return f"(try_divide(coalesce({close}, {prev_close}), {prev_close}) - 1)"


def seed_first_return(value: str, seed: str, window: str) -> str:
    """Use ``seed`` for a ticker's first row, which has no previous close, else ``value``."""
    return f"CASE WHEN row_number() OVER ({window}) = 1 THEN {seed} ELSE {value} END"


def true_return(close: str, prev_close: str) -> str:
    """Compute the percentage return against a previous close already adjusted for actions."""
    return f"(try_divide({close}, {prev_close}) - 1) * 100"


def adjustment_factor(percent: str) -> str:
    """Convert a percentage return to a daily growth factor."""
    return f"{percent} / 100 + 1"
