"""Named queries on true returns and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exdate.operators import dividends, market, momentum, performance, summaries
from exdate.operators.bars import market_days
from exdate.plans.common import (
    adjusted_bars,
    read_bars_and_actions,
    get_listed_adjusted_bars,
    get_refreshed_actions,
)
from exdate.sources.tables import Market


def period_total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total returns, split into price change and distributions.

    One row per ticker and period (month, year or full history), as growth multiples.
    """
    return performance.period_returns(adjusted_bars(spark, data_dir))


def rolling_adjusted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling indicators that are not distorted by dividends or bonus issues.

    One row per bar with a positive close: 20-bar mean and volatility, and the 250-bar high.
    """
    return performance.rolling_stats(adjusted_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery date from adjusted prices.

    One row per ticker. A bonus issue would look like a crash in raw prices.
    """
    return performance.max_drawdown(adjusted_bars(spark, data_dir))


def trading_suspensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the market was open but a ticker did not trade.

    One row per suspension. Actions during a suspension all take effect on the day trading resumes.
    """
    tables = Market(spark, data_dir)
    adjusted = adjusted_bars(spark, data_dir)
    return performance.trading_suspensions(
        adjusted, tables.actions, market_days(tables.deliveries)
    )


def true_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of daily returns as a basis for alert thresholds.

    One row per month and one overall, with approximate percentiles of the true return.
    """
    return summaries.return_quantiles(adjusted_bars(spark, data_dir))


def market_total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight benchmark index of all tickers, with distributions reinvested.

    One row per day, from a base level of 1000, with counts of advancers and decliners.
    """
    return market.market_index(adjusted_bars(spark, data_dir))


def list_total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight index for each user's list, for comparison with the market.

    One row per list and month.
    """
    tables = Market(spark, data_dir)
    return market.list_indices(get_listed_adjusted_bars(tables), tables.lists)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top daily movers by true return, so a payout is not counted as a loss.

    Returns up to ten gainers and ten losers per day.
    """
    return market.top_movers(adjusted_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's sensitivity to market returns.

    One row per ticker with at least 30 usable bars: daily beta, alpha and correlation.
    """
    return market.market_beta(adjusted_bars(spark, data_dir))


def ex_date_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study of returns before and after ex-dates.

    One row per action type and bar offset from -10 to 10, with the mean excess return.
    """
    return market.event_study(*read_bars_and_actions(spark, data_dir))


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 365-day dividend yield as of each bar.

    Dividends paid before a bonus issue are rescaled to the new share count.
    """
    return dividends.trailing_yield(*read_bars_and_actions(spark, data_dir))


def annual_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's annual distributions to screen for reliable payers.

    One row per ticker and year of the refreshed history, with its streak of paying years.
    """
    return dividends.annual_distributions(
        get_refreshed_actions(Market(spark, data_dir))
    )


def ex_date_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether and how quickly prices recover from an ex-date drop.

    One row per action bar that lowered the price. The search ends at the next action.
    """
    return dividends.gap_fill(adjusted_bars(spark, data_dir))


def ex_day_drop_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the adjustment's assumption that the price drops by the full dividend.

    One row per year. A ratio near 1 supports the assumption.
    """
    return dividends.drop_ratio(*read_bars_and_actions(spark, data_dir))


def holding_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy-and-hold internal rate of return, with dividends paid out.

    One row per ticker with a holding period of at least 30 days.
    """
    return dividends.holding_irr(*read_bars_and_actions(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum on raw and adjusted returns to measure the bias from unadjusted prices.

    One row per basis, month and quintile, with its members, turnover, growth and index level.
    """
    return momentum.momentum_portfolios(
        performance.period_returns(adjusted_bars(spark, data_dir))
    )
