"""Individual adjust, audit and refresh steps exposed as named queries for debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exdate.functions import prices
from exdate.functions.dates import HISTORY_DATE, LOG_DATE, format_date
from exdate.functions.windows import BY_DATE
from exdate.jobs.audit import audit_tickers
from exdate.operators import (
    actions,
    alignment,
    audit,
    bars,
    landing,
    ledger,
    refresh,
    selection,
)
from exdate.operators.actions import AMOUNTS
from exdate.operators.bars import BAR_KEY
from exdate.plans.common import (
    adjusted_bars,
    read_bars_and_actions,
    read_bars_with_divergence_flags,
)
from exdate.sources.tables import Market

_ACTION_COLUMNS = ["ticker", "seq", "ex_date", *AMOUNTS]


def _read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.current_bars(Market(spark, data_dir).deliveries)


def _read_unioned_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.union_actions(
        read_feed(spark, data_dir), Market(spark, data_dir).actions
    )


def select_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bars for tickers that appear in any ticker list."""
    market = Market(spark, data_dir)
    requested_df = selection.requested_bars(market.deliveries, market.lists)
    return requested_df.select(*BAR_KEY, "bar_id", "close_price")


def trading_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first and last trading date."""
    return bars.trading_bounds(Market(spark, data_dir).deliveries)


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with the previous bar's unadjusted close."""
    prior_close_df = bars.with_prior_close(_read_current_bars(spark, data_dir))
    return prior_close_df.select(*BAR_KEY, "close_price", "prior_close")


def simple_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's unadjusted return as a fraction, bridging missing closes."""
    return_expr = prices.simple_return("close_price", BY_DATE)
    return _read_current_bars(spark, data_dir).selectExpr(
        *BAR_KEY, f"{return_expr} AS simple_return"
    )


def seed_first_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unadjusted percent returns, using the vendor's value for each ticker's first bar."""
    pct_expr = f"{prices.simple_return('close_price', BY_DATE)} * 100"
    seeded_expr = prices.seed_first_return(pct_expr, "vendor_pct", BY_DATE)
    return _read_current_bars(spark, data_dir).selectExpr(
        *BAR_KEY, f"{seeded_expr} AS plain_pct"
    )


def default_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded actions with missing amounts filled with 0."""
    return actions.default_amounts(Market(spark, data_dir).actions).select(
        *_ACTION_COLUMNS
    )


def actions_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions dated within their ticker's trading date range."""
    deliveries_df = Market(spark, data_dir).deliveries
    return landing.actions_in_range(default_amounts(spark, data_dir), deliveries_df)


def roll_to_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each effective action with the first trading day on or after its ex-date."""
    trading_days_df = bars.trading_days(Market(spark, data_dir).deliveries)
    return landing.roll_to_trading_day(
        default_amounts(spark, data_dir), trading_days_df
    )


def attach_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with the count and total amounts of the actions effective that day."""
    aggregations = dict.fromkeys(AMOUNTS, F.sum)
    joined_df = landing.attach_actions(
        *read_bars_and_actions(spark, data_dir), aggregations
    )
    return joined_df.select(*BAR_KEY, "ordinal", "n_actions", *AMOUNTS)


def ex_reference_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reference price from the previous close for each effective action in isolation."""
    price_expr = prices.ex_reference_price("prior_close", *AMOUNTS)
    effective_df = ledger.effective_actions(*read_bars_and_actions(spark, data_dir))
    return effective_df.selectExpr(
        *BAR_KEY, "seq", "prior_close", f"{price_expr} AS reference_price"
    )


def fold_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that have actions, with the previous close before and after all adjustments."""
    action_bars_df = adjusted_bars(spark, data_dir).filter("n_actions > 0")
    return action_bars_df.select(*BAR_KEY, "n_actions", "prior_close", "prev_close")


def true_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's adjusted percent return alongside the vendor's unadjusted return."""
    return adjusted_bars(spark, data_dir).select(*BAR_KEY, "vendor_pct", "true_pct")


def adjustment_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's adjustment factor (its one-day gross return)."""
    return adjusted_bars(spark, data_dir).select(*BAR_KEY, "adj_factor")


def complete_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete tickers: those with bars in all three price series."""
    coverage_df = bars.series_coverage(*Market(spark, data_dir).price_series)
    return coverage_df.filter("auditable").select("ticker")


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the raw, hfq and qfq closes on each raw trading day for complete tickers."""
    aligned_df = alignment.align_series(*Market(spark, data_dir).price_series).filter(
        "complete"
    )
    return aligned_df.selectExpr(
        *BAR_KEY, "close_price AS raw_close", "hfq_close", "qfq_close"
    )


def divergence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily hfq and qfq returns that diverge from the raw return for complete tickers."""
    flagged_df = read_bars_with_divergence_flags(spark, data_dir).filter("complete")
    return flagged_df.select(*BAR_KEY, "hfq_flag", "qfq_flag")


def detected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which both vendor series imply an action, with all three returns."""
    events_df = audit.detected_events(read_bars_with_divergence_flags(spark, data_dir))
    return events_df.select(*BAR_KEY, "raw_ret", "hfq_ret", "qfq_ret")


def missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected events that have no matching recorded ex-date."""
    actions_df = Market(spark, data_dir).actions
    return audit.missing_events(
        read_bars_with_divergence_flags(spark, data_dir), actions_df
    ).select(*BAR_KEY)


def event_date_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and detected dates in log format for all complete tickers, requested or not."""
    market = Market(spark, data_dir)
    return audit_tickers(market, market.actions).select(
        "ticker", "missing_dates", "all_dates"
    )


def last_missing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete ticker's latest missing date, or an empty string if there is none."""
    market = Market(spark, data_dir)
    return audit_tickers(market, market.actions).select("ticker", "last_missing_date")


def upsert_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log with the results of a full-market audit upserted."""
    market = Market(spark, data_dir)
    return audit.upsert_audit_log(
        market.audit_log, audit_tickers(market, market.actions)
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each ticker's latest download, unless it failed."""
    market = Market(spark, data_dir)
    return refresh.latest_downloads(market.fetches, market.feed)


def union_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and downloaded actions, tagging each with its source."""
    return _read_unioned_actions(spark, data_dir)


def route_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's refresh strategy: keep the history, load the first download or merge."""
    return refresh.route_refresh(_read_unioned_actions(spark, data_dir))


def coalesce_by_ex_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both sources into one action per ticker and ex-date, preferring local values."""
    unioned_df = _read_unioned_actions(spark, data_dir)
    value_cols = refresh.value_columns(unioned_df)
    return refresh.coalesce_by_ex_date(
        unioned_df, value_cols, refresh.precedence_rank("local")
    )


def order_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to the merged actions by ascending ex-date."""
    return refresh.assign_action_seq(coalesce_by_ex_date(spark, data_dir)).select(
        *_ACTION_COLUMNS
    )


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded action's row label within its ticker's file."""
    return actions.number_rows(Market(spark, data_dir).actions).select(
        "ticker", "seq", "row_label"
    )


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each recorded ex-date for the audit log and for history files."""
    return Market(spark, data_dir).actions.selectExpr(
        "ticker",
        "seq",
        f"{format_date('ex_date', LOG_DATE)} AS log_text",
        f"{format_date('ex_date', HISTORY_DATE)} AS history_text",
    )
