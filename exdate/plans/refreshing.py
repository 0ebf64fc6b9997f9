"""Named queries that merge vendor downloads into the action history, and report on the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exdate.jobs.refresh import refresh_and_report, store_refreshed
from exdate.operators import feed_reports
from exdate.operators.refresh import latest_downloads
from exdate.plans.common import open_market_and_table, get_refreshed_actions
from exdate.sources.tables import Market


def refresh_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge downloads into the stored action history, adding new dates and filling missing values.

    One row per action. Local values take precedence, so manual corrections are preserved.
    """
    market, history = open_market_and_table(spark, data_dir, out_dir, "action_history")
    return store_refreshed(history, market.actions, market.fetches, market.feed)


def refresh_prefer_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the action history, giving vendor values precedence over local ones.

    One row per action. Local values only fill fields that are missing from the download.
    """
    market, history = open_market_and_table(spark, data_dir, out_dir, "action_history")
    return store_refreshed(
        history, market.actions, market.fetches, market.feed, prefer="feed"
    )


def refresh_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the refresh and report its status.

    One row per fetched ticker. A failure to write the history is reported rather than raised.
    """
    market, history = open_market_and_table(spark, data_dir, out_dir, "action_history")
    return refresh_and_report(history, market.actions, market.fetches, market.feed)


def refresh_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the refresh as a dry run.

    One row per ticker and ex-date whose records would change. Nothing is stored.
    """
    market = Market(spark, data_dir)
    return feed_reports.change_set(market.actions, get_refreshed_actions(market))


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicts between local and vendor amounts for manual review.

    One row per ticker, ex-date and amount. The default refresh silently keeps the local value.
    """
    market = Market(spark, data_dir)
    downloads = latest_downloads(market.fetches, market.feed)
    return feed_reports.feed_conflicts(market.actions, downloads)


def vendor_action_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of the vendor's action records.

    One row per download and ex-date that differs from the ticker's previous download.
    """
    market = Market(spark, data_dir)
    return feed_reports.vendor_revisions(market.fetches, market.feed)


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers that the downloader should fetch next.

    One row per listed ticker with no fetch, a failed or stale last fetch, or an open audit finding.
    """
    market = Market(spark, data_dir)
    return feed_reports.refetch_worklist(market.lists, market.fetches, market.audit_log)
