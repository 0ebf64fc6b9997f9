"""Detect corporate actions from vendor-adjusted prices and reconcile them with recorded actions.

On an ordinary day the raw, hfq and qfq series have the same return. On an ex-date only the raw
price drops, so a day on which both vendor series diverge from the raw return implies an action.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from exdate.functions.dates import LOG_DATE, collect_date_list, format_date
from exdate.functions.expressions import exprs
from exdate.functions.numbers import double
from exdate.functions.prices import seed_first_return, simple_return
from exdate.functions.windows import BY_DATE
from exdate.operators.actions import ex_dates_by_ticker
from exdate.operators.bars import VENDOR_SERIES

# Return differences above this fraction cannot be explained by the vendor's rounding to cents.
TOLERANCE = 0.003

LOG_COLUMNS = ["ticker", "last_missing_date", "missing_dates", "all_dates"]

Matching = Literal["exact", "rolled"]


def _daily_return_expr(close: str) -> str:
    """Build SQL for a series' daily return as a fraction, with 0 on the ticker's first bar."""
    return seed_first_return(simple_return(close, BY_DATE), "0D", BY_DATE)


def diverges(series: str, tolerance: str) -> str:
    """Build a predicate for a vendor return differing from ``raw_ret`` by more than ``tolerance``."""
    return f"coalesce(abs(raw_ret - {series}_ret) > {tolerance}, false)"


def flag_divergences(aligned: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Add the three returns, a flag per vendor series, and ``detected`` where both are set."""
    closes = {"raw": "close_price", "hfq": "hfq_close", "qfq": "qfq_close"}
    returns = [
        f"{_daily_return_expr(close)} AS {series}_ret"
        for series, close in closes.items()
    ]
    flags = [
        f"{diverges(series, double(tolerance))} AS {series}_flag"
        for series in VENDOR_SERIES
    ]
    return (
        aligned.selectExpr(
            "*", f"lag(trade_date) OVER ({BY_DATE}) AS prior_date", *returns
        )
        .selectExpr("*", *flags)
        .selectExpr("*", "hfq_flag AND qfq_flag AS detected")
    )


def detected_events(flagged: DataFrame) -> DataFrame:
    """Return the days on which both vendor series imply an action."""
    return flagged.filter("detected")


def is_recorded(match: Matching) -> str:
    """Build a predicate that checks whether a flagged day matches one of ``ex_dates``.

    ``exact`` requires the same date. ``rolled`` also accepts the non-trading days immediately
    before it, consistent with price adjustment.
    """
    if match == "exact":
        return "coalesce(array_contains(ex_dates, trade_date), false)"
    if match == "rolled":
        in_date_range = (
            "day >= coalesce(prior_date + 1, trade_date) AND day <= trade_date"
        )
        return f"coalesce(exists(ex_dates, day -> {in_date_range}), false)"
    raise ValueError(f"ex-dates match 'exact' or 'rolled', not {match!r}")


def mark_recorded(
    flagged: DataFrame, actions: DataFrame, match: Matching = "exact"
) -> DataFrame:
    """Add the ticker's ``ex_dates`` and ``recorded``. Joining on ticker avoids reshuffling the bars."""
    with_dates = flagged.join(ex_dates_by_ticker(actions), "ticker", "left")
    return with_dates.selectExpr("*", f"{is_recorded(match)} AS recorded")


def missing_events(
    flagged: DataFrame, actions: DataFrame, match: Matching = "exact"
) -> DataFrame:
    """Return the detected days with no matching recorded action."""
    return mark_recorded(detected_events(flagged), actions, match).filter(
        "NOT recorded"
    )


def audited_days(
    flagged: DataFrame, actions: DataFrame, match: Matching = "exact"
) -> DataFrame:
    """Return each complete ticker's detected days, plus its first day so it is always reported."""
    days = flagged.filter("complete AND (detected OR prior_date IS NULL)")
    return mark_recorded(days, actions, match)


def event_date_lists(days: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Aggregate ``audited_days`` into one log row per ticker, including any ``extra_aggregates``."""
    is_missing = "detected AND NOT recorded"
    last_missing = f"max(trade_date) FILTER (WHERE {is_missing})"
    return days.groupBy("ticker").agg(
        *exprs(
            f"{format_date(last_missing, LOG_DATE)} AS last_missing_date",
            f"{collect_date_list('trade_date', is_missing)} AS missing_dates",
            f"{collect_date_list('trade_date', 'detected')} AS all_dates",
            *extra_aggregates,
        )
    )


def audit_actions(
    aligned: DataFrame,
    actions: DataFrame,
    tolerance: float = TOLERANCE,
    match: Matching = "exact",
) -> DataFrame:
    """Return one log row of detected and unrecorded dates per ticker that has all three series."""
    return event_date_lists(
        audited_days(flag_divergences(aligned, tolerance), actions, match)
    )


def upsert_audit_log(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Upsert ``findings`` into the log by ticker, using ``''`` where there are no dates."""
    return (
        findings.alias("new")
        .join(log.alias("old"), "ticker", "full")
        .selectExpr(
            "ticker",
            *(f"coalesce(new.{c}, old.{c}, '') AS {c}" for c in LOG_COLUMNS[1:]),
        )
    )
