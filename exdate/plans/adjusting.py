"""Named queries that adjust prices for dividends and bonus shares."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from exdate.jobs.adjust import (
    adjust_remaining,
    upsert_deliveries,
    refresh_and_readjust,
    store_adjusted,
)
from exdate.jobs.nightly import run_nightly
from exdate.operators import adjust, factors, incremental, landing, ledger, rights
from exdate.operators.bars import BAR_KEY, current_bars, market_days, trading_days
from exdate.plans.common import (
    ADJUSTED_COLUMNS,
    LATEST_LOAD_DATE,
    adjusted_bars,
    read_bars_and_actions,
    open_market_and_table,
    make_table_lookup,
    split_by_load_date,
)
from exdate.session import resolve_output_folder
from exdate.sources.tables import Market

YEAR_STARTS = (date(2023, 1, 1), date(2024, 1, 1), date(2025, 1, 1))


def adjust_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the adjusted bars table for the whole market.

    One row per current bar. Most other queries build on these true returns and adjustment factors.
    """
    market, table = open_market_and_table(spark, data_dir, out_dir, "adjusted_bars")
    store_adjusted(table, market.deliveries, market.actions)
    return table.read().select(*ADJUSTED_COLUMNS)


def adjust_with_rights_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the adjusted bars, also adjusting for paid rights issues.

    One row per current bar, with separate counts of the rights issues and other actions applied.
    """
    market, table = open_market_and_table(
        spark, data_dir, out_dir, "rights_adjusted_bars"
    )
    adjusted = adjust.adjust_prices(current_bars(market.deliveries), market.actions)
    stored_bars = table.replace(rights.adjust_for_rights(adjusted, market.rights))
    return stored_bars.select(
        *ADJUSTED_COLUMNS[:-3], "n_rights", *ADJUSTED_COLUMNS[-3:]
    )


def nightly_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the nightly pipeline, refreshing first so adjust and audit use the latest records.

    One summary row per listed ticker. Rerun with the same ``out_dir`` to resume an interrupted run.
    """
    market = Market(spark, data_dir, all_columns=True)
    return run_nightly(market, market.lists, resolve_output_folder(spark, out_dir))


def adjust_requested_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the listed tickers in two attempts to simulate restarting a time-limited run.

    One row per stored bar, with the ``attempt`` that wrote it. The second attempt resumes from
    the table's contents alone.
    """
    market, table = open_market_and_table(spark, data_dir, out_dir, "backfilled_bars")
    adjust_remaining(
        table, market.deliveries, market.actions, market.lists, waves=2, max_waves=1
    )
    adjust_remaining(table, market.deliveries, market.actions, market.lists)
    return table.read().select(*ADJUSTED_COLUMNS, "attempt")


def adjust_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = LATEST_LOAD_DATE,
) -> DataFrame:
    """Upsert the latest load into the adjusted table without a full rebuild.

    One row per bar inserted or updated by deliveries loaded on or after ``since``, as a change
    feed for downstream consumers.
    """
    market, table = open_market_and_table(spark, data_dir, out_dir, "adjusted_bars")
    initial_batch, new_batch = split_by_load_date(market.deliveries, since)
    if not table.exists():
        store_adjusted(table, initial_batch, market.actions)
    return incremental.load_changes(upsert_deliveries(table, new_batch, market.actions))


def readjust_after_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the action history and update the affected rows of the adjusted table.

    One row per restated bar, with its old and new values, so users can see what a download
    changed.
    """
    market = Market(spark, data_dir, all_columns=True)
    get_table = make_table_lookup(spark, out_dir)
    changes = refresh_and_readjust(
        get_table("adjusted_bars"), get_table("action_history"), market
    )
    return incremental.restatements(changes)


def adjust_as_known_at(
    spark: SparkSession, data_dir: str, cutoffs: Iterable[date] = YEAR_STARTS
) -> DataFrame:
    """Compute point-in-time adjustments for backtests, avoiding look-ahead bias.

    One row per cutoff and bar known at that time. Later corrections and announcements are excluded.
    """
    market = Market(spark, data_dir)
    return adjust.adjust_as_known_at(market.deliveries, market.actions, cutoffs).select(
        "cutoff_date", *BAR_KEY, "close_price", "n_actions", "prev_close", "adj_factor"
    )


def backward_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hfq close: the value of one initial share with distributions reinvested.

    One row per bar. Historical values never change when new bars arrive.
    """
    closes = factors.hfq_close(adjusted_bars(spark, data_dir))
    return closes.select(*BAR_KEY, "close_price", "adj_factor", "hfq_close")


def forward_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the qfq close: price history rescaled to end at the latest traded close.

    One row per bar. Not stored, because every new action changes the historical values.
    """
    closes = factors.qfq_close(adjusted_bars(spark, data_dir))
    return closes.select(*BAR_KEY, "close_price", "adj_factor", "qfq_close")


def factor_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the factors that convert raw prices to adjusted prices.

    One row per ticker and period between actions, so it is far smaller than the adjusted table.
    """
    periods = factors.factor_periods(adjusted_bars(spark, data_dir))
    return make_table_lookup(spark, out_dir)("factor_periods").replace(periods)


def adjusted_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust OHLCV bars to remove ex-date price gaps.

    One row per bar. Prices and volume use the share basis of the ticker's latest bar.
    """
    return factors.adjusted_ohlcv(*read_bars_and_actions(spark, data_dir))


def adjusted_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate adjusted daily bars into weekly bars.

    One row per ticker and week. Raw bars would mix prices from before and after a midweek ex-date.
    """
    return factors.weekly_bars(adjusted_ohlcv(spark, data_dir))


def dense_adjusted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense ticker-by-day panel of adjusted closes for portfolio calculations.

    Days without a valid close are forward-filled and report the staleness of the value.
    """
    calendar = market_days(Market(spark, data_dir).deliveries)
    return factors.dense_panel(adjusted_bars(spark, data_dir), calendar)


def action_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's effective date, or the reason it was not applied.

    One row per recorded action. Check this first when an action appears to have no effect.
    """
    market = Market(spark, data_dir)
    return landing.effective_dates(market.actions, trading_days(market.deliveries))


def ex_reference_price_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step-by-step calculation of each restated close.

    One row per applied action, with the price before and after it.
    """
    return ledger.price_ledger(*read_bars_and_actions(spark, data_dir))


def action_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether reordering an action history would change the adjusted prices.

    One row per bar with multiple actions, restated in stored order, in date order and all at once.
    """
    return ledger.order_conflicts(*read_bars_and_actions(spark, data_dir))


def pending_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected opening prices for upcoming ex-dates.

    One row per ticker and upcoming ex-date, based on the ticker's last positive close.
    """
    return ledger.pending_reference_prices(*read_bars_and_actions(spark, data_dir))
