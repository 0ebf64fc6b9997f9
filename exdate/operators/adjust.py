"""True daily returns: total returns including cash dividends and bonus shares."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from exdate.functions.expressions import named_exprs
from exdate.functions.numbers import finite
from exdate.functions.prices import (
    adjustment_factor,
    fold_actions,
    seed_first_return,
    simple_return,
    true_return,
)
from exdate.functions.windows import BY_ORDINAL
from exdate.operators.actions import Totals
from exdate.operators.bars import current_bars, prior_close
from exdate.operators.columns import (
    restore_prefixed_columns,
    prefix_conflicting_columns,
    reserve_columns,
)
from exdate.operators.landing import attach_actions
from exdate.operators.selection import Tickers, build_ticker_request, requested_bars
from exdate.operators.sizing import tasks_for_files

# Columns added by ``adjust_prices``.
DERIVED_COLUMNS = [
    "ordinal",
    "n_actions",
    "prior_close",
    "prev_close",
    "true_pct",
    "adj_factor",
]


@reserve_columns("actions", "plain_pct")
def adjust_prices(
    bars: DataFrame,
    actions: DataFrame,
    totals: Totals | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``DERIVED_COLUMNS`` to bars that are unique by ticker and date, preserving other columns.

    ``prior_close`` is the previous bar's close, and ``prev_close`` is that close adjusted for the
    actions effective on this bar. ``true_pct`` is the percentage return against ``prev_close``,
    and ``adj_factor`` is that return as a daily growth factor. A ticker's first bar falls back to
    ``vendor_pct`` unless it has an action: there is then no close to adjust, so all three are null.

    An input column that conflicts with a derived column is kept as ``input_<name>``. ``totals``
    and ``tasks`` are forwarded to ``attach_actions``.
    """
    unadjusted_pct = seed_first_return(
        f"{simple_return('close_price', BY_ORDINAL)} * 100", "vendor_pct", BY_ORDINAL
    )
    true_pct = finite(
        f"if(n_actions > 0, {true_return('close_price', 'prev_close')}, plain_pct)"
    )
    window_exprs = [prior_close(BY_ORDINAL), f"{unadjusted_pct} AS plain_pct"]
    return (
        attach_actions(
            prefix_conflicting_columns(bars, *DERIVED_COLUMNS),
            actions,
            totals,
            window_exprs,
            tasks,
        )
        .selectExpr("*", f"{fold_actions('prior_close', 'actions')} AS prev_close")
        .selectExpr("*", f"{true_pct} AS true_pct")
        .selectExpr("*", f"{adjustment_factor('true_pct')} AS adj_factor")
    )


def adjust_requested(
    deliveries: DataFrame, actions: DataFrame, tickers: Tickers
) -> DataFrame:
    """Adjust the current bars of the requested tickers (or all), filtering before any shuffle."""
    request = build_ticker_request(deliveries.sparkSession, tickers)
    bars = requested_bars(deliveries, request)
    if request is None:
        return adjust_prices(bars, actions)
    tasks = min(tasks_for_files(bars), request.count)
    return adjust_prices(bars, request.prune(actions), tasks=tasks)


def drop_derived_columns(adjusted: DataFrame) -> DataFrame:
    """Drop the columns added by ``adjust_prices`` and restore the original input columns."""
    return restore_prefixed_columns(adjusted, *DERIVED_COLUMNS)


def usable_bars(adjusted: DataFrame) -> DataFrame:
    """Return bars that can be compounded: those after a ticker's first, with a positive factor."""
    return adjusted.filter("ordinal > 0 AND adj_factor > 0")


def adjust_as_known_at(
    deliveries: DataFrame, actions: DataFrame, cutoffs: Iterable[date]
) -> DataFrame:
    """Compute point-in-time adjustments from data loaded or announced before each ``cutoff_date``.

    Tickers are temporarily prefixed with the cutoff's index, so one scan covers all cutoffs.
    """
    cutoff_by_prefix = {
        f"{index}:": cutoff for index, cutoff in enumerate(sorted(set(cutoffs)))
    }
    map_entries = ", ".join(
        f"'{prefix}', DATE'{cutoff}'" for prefix, cutoff in cutoff_by_prefix.items()
    )

    def explode_by_cutoff(df: DataFrame, condition: str) -> DataFrame:
        return (
            df.selectExpr("*", f"explode(map({map_entries})) AS (prefix, cutoff_date)")
            .filter(condition)
            .withColumns(named_exprs(ticker="concat(prefix, ticker)"))
            .drop("prefix")
        )

    adjusted = adjust_prices(
        current_bars(
            explode_by_cutoff(
                deliveries, "loaded_at < CAST(cutoff_date AS TIMESTAMP_NTZ)"
            )
        ),
        explode_by_cutoff(actions, "notice_date IS NULL OR notice_date < cutoff_date"),
    )
    return adjusted.withColumns(
        named_exprs(ticker="substr(ticker, instr(ticker, ':') + 1)")
    )
