"""Find the bar on which each corporate action takes effect.

An action applies to its ticker's first bar on or after the ex-date, unless the ex-date is missing
or outside the ticker's trading range. This forward as-of join is implemented by sorting bars and
actions into one timeline, so an action is never compared with more than one bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exdate.functions.expressions import exprs, named_exprs, quoted
from exdate.functions.windows import PRECEDING_FRAME, CUMULATIVE_FRAME, UNBOUNDED_FRAME
from exdate.operators.actions import (
    ACTION,
    BLOCK,
    Totals,
    default_amounts,
    ex_dates_by_ticker,
)
from exdate.operators.bars import BAR_KEY, trading_bounds
from exdate.operators.columns import reserve_columns
from exdate.operators.selection import build_ticker_request
from exdate.operators.sizing import repartition_if_needed, tasks_for_files
from exdate.operators.skew import salted_join
from exdate.session import checkpoint

# Skew threshold: this many actions cost a task no more than 10-20 years of one ticker's bars.
LONG_HISTORY = 4096


def actions_in_range(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Keep the actions whose ex-date is between their ticker's first and last bar, inclusive."""
    return (
        salted_join(actions, trading_bounds(bars), ["ticker"], BLOCK)
        .filter("ex_date BETWEEN first_date AND last_date")
        .drop("first_date", "last_date")
    )


def locate_actions(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Enrich each action with its ticker's ``first_date`` and ``last_date`` and its bar's columns.

    ``bars`` has one row per ticker and date; its columns are null for unmatched actions. Only
    distinct ex-dates are sorted per ticker, and the actions are joined back by date.
    """
    bar_fields = ", ".join(quoted(name) for name in bars.columns if name != "ticker")
    ex_dates = ex_dates_by_ticker(actions).selectExpr(
        "ticker", "explode(array_append(ex_dates, NULL)) AS day"
    )
    desc_window = "PARTITION BY ticker ORDER BY day DESC, bar IS NULL"
    bar_lookup = (
        bars.selectExpr("ticker", "trade_date AS day", f"struct({bar_fields}) AS bar")
        .unionByName(ex_dates, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"last(bar) IGNORE NULLS OVER ({desc_window} {CUMULATIVE_FRAME}) AS next_bar",
            f"min(bar.trade_date) OVER ({desc_window} {UNBOUNDED_FRAME}) AS first_date",
            f"max(bar.trade_date) OVER ({desc_window} {UNBOUNDED_FRAME}) AS last_date",
        )
        .filter("bar IS NULL")
        .selectExpr(
            "ticker",
            "struct(day) AS _place",
            "first_date",
            "last_date",
            "CASE WHEN day >= first_date THEN next_bar END AS bar",
        )
    )
    # Wrap the date in a struct to make the join key null-safe.
    keyed_actions = actions.selectExpr("*", "struct(ex_date AS day) AS _place")
    joined = salted_join(keyed_actions, bar_lookup, ["ticker", "_place"], BLOCK)
    return joined.selectExpr("* EXCEPT (_place, bar)", "bar.*")


def roll_to_trading_day(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the actions that match a bar, with that bar's columns."""
    located = locate_actions(actions, bars)
    return located.filter("trade_date IS NOT NULL").drop("first_date", "last_date")


def effective_dates(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each action's effective date, or the reason it is ignored."""
    return locate_actions(actions, bars).selectExpr(
        "ticker",
        "seq",
        "ex_date",
        "first_date",
        "last_date",
        """CASE WHEN ex_date IS NULL THEN 'no_ex_date'
                WHEN first_date IS NULL THEN 'no_bars'
                WHEN ex_date < first_date THEN 'before_first_bar'
                WHEN ex_date > last_date THEN 'after_last_bar'
                WHEN ex_date = trade_date THEN 'on_bar'
                ELSE 'rolled'
           END AS outcome""",
        "trade_date AS effective_date",
        "datediff(trade_date, ex_date) AS days_rolled",
    )


def attach_actions(
    bars: DataFrame,
    actions: DataFrame,
    totals: Totals | None = None,
    windows: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add ``ordinal``, ``n_actions`` and the ordered ``actions`` array to each bar.

    ``bars`` has one row per ticker and date. Each key of ``totals`` names a column of ``actions``
    to aggregate per bar; the result is null for a bar without actions. The bars are shuffled once
    by ticker, unless they are already partitioned that way. ``tasks`` sets the partition count
    and defaults to an estimate from the bars' input files.

    To avoid skew, a ticker with a long action history sends only its ex-dates to the per-ticker
    task. Its actions are then collected per bar across the cluster. To keep a later fold over
    them distributed too, pass anything it needs from other bars as ``windows``: extra column
    expressions over ``BY_ORDINAL``.
    """
    passthrough_cols = dict.fromkeys(["ticker", "ex_date", *(totals or ())])
    terms = default_amounts(actions).selectExpr(
        *passthrough_cols, f"{ACTION} AS action"
    )
    return attach_terms(bars, terms, totals, windows, tasks)


@reserve_columns("is_bar", "opening_date")
def attach_terms(
    bars: DataFrame,
    actions: DataFrame,
    totals: Totals | None = None,
    windows: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Like ``attach_actions``, but for any ``action`` struct that sorts in application order."""
    totals = {"n_actions": F.sum, **(totals or {})}
    actions = actions.filter("ex_date IS NOT NULL").withColumns(
        named_exprs(n_actions="1L")
    )
    tasks = tasks_for_files(bars) if tasks is None else tasks

    def attach_per_ticker(bars: DataFrame, actions: DataFrame) -> DataFrame:
        entries = _aggregate_by_ex_date(
            repartition_if_needed(actions, tasks, "ticker"),
            "collect_list(action)",
            totals,
        )
        return _merge_timeline(bars, entries, totals, tasks).selectExpr("*", *windows)

    def attach_per_bar(bars: DataFrame, actions: DataFrame) -> DataFrame:
        entries = _aggregate_by_ex_date(actions, "array(first(ex_date))", totals)
        bars_with_ex_dates = checkpoint(
            _merge_timeline(bars, entries, totals, tasks).selectExpr("*", *windows)
        )
        actions_by_bar = (
            bars_with_ex_dates.selectExpr(*BAR_KEY, "explode(actions) AS ex_date")
            .join(actions, ["ticker", "ex_date"])
            .groupBy(*BAR_KEY)
            .agg(*exprs("sort_array(collect_list(action)) AS actions"))
        )
        # Force a sort-merge join: a broadcast would send every array to the task holding the bars.
        joined = bars_with_ex_dates.drop("actions").join(
            actions_by_bar.hint("merge"), BAR_KEY, "left"
        )
        return joined.withColumns(named_exprs(actions="nvl(actions, array())"))

    action_counts = actions.groupBy("ticker").count()
    skewed_tickers = build_ticker_request(
        bars.sparkSession, action_counts.filter(f"count > {LONG_HISTORY}")
    )
    if not skewed_tickers.count:
        return attach_per_ticker(bars, actions)
    non_skewed_bars = attach_per_ticker(
        skewed_tickers.exclude(bars), skewed_tickers.exclude(actions)
    )
    return non_skewed_bars.unionByName(
        attach_per_bar(skewed_tickers.select(bars), skewed_tickers.select(actions))
    )


def _aggregate_by_ex_date(
    actions: DataFrame, payload: str, totals: Totals
) -> DataFrame:
    """Build one timeline entry per ticker and ex-date, with its totals and ``payload`` array."""
    aggregations = [agg_func(name).alias(name) for name, agg_func in totals.items()]
    by_day = actions.groupBy("ticker", *exprs("ex_date AS trade_date"))
    return by_day.agg(*exprs(f"{payload} AS actions"), *aggregations)


def _merge_timeline(
    bars: DataFrame, entries: DataFrame, totals: Totals, tasks: int
) -> DataFrame:
    """Sort bars and entries into one timeline and aggregate each entry onto its matching bar."""
    timeline = bars.selectExpr("*", "true AS is_bar").unionByName(
        entries, allowMissingColumns=True
    )
    # Actions sort before the same day's bar, so they share the ordinal of the bar they apply to.
    # Pre-listing actions also get ordinal 0; opening_date separates them from the first bar.
    time_window = "PARTITION BY ticker ORDER BY trade_date, is_bar NULLS FIRST"
    bar_window = Window.partitionBy("ticker", "ordinal", "opening_date")
    return (
        repartition_if_needed(timeline, tasks, "ticker")
        .selectExpr(
            "*", f"count(is_bar) OVER ({time_window} {PRECEDING_FRAME}) AS ordinal"
        )
        .selectExpr("*", "CASE WHEN ordinal = 0 THEN trade_date END AS opening_date")
        .withColumns(
            {
                name: agg_func(name).over(bar_window)
                for name, agg_func in {**totals, "actions": F.collect_list}.items()
            }
        )
        .filter("is_bar")
        .withColumns(
            named_exprs(
                n_actions="coalesce(n_actions, 0)",
                actions="sort_array(flatten(actions))",
            )
        )
        .drop("is_bar", "opening_date")
    )
