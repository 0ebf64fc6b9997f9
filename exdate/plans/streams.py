"""Named queries that backfill the streaming jobs by replaying whole tables through them.

Each returns its target table after the last micro-batch. Rerunning a query with the same
``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exdate.operators.alignment import series_deliveries
from exdate.operators.bars import BAR_KEY
from exdate.plans.common import open_market_and_table, make_table_lookup
from exdate.sources.store import StoredTable
from exdate.sources.tables import PRICE_TABLES, Market
from exdate.streaming.bars import (
    make_adjustment_handler,
    make_alert_handler,
    make_hourly_stats_handler,
)
from exdate.streaming.fetches import make_history_handler, make_retry_session_handler
from exdate.streaming.files import make_file_arrival_handler
from exdate.streaming.runner import (
    BatchHandler,
    replay,
    replay_files,
    run_stream,
    with_all_columns,
)


def _backfill(
    table: StoredTable, market: Market, source: str, handler: BatchHandler
) -> DataFrame:
    run_stream(
        replay(market, source, f"{table.path}/landing"),
        handler,
        f"{table.path}/progress",
    )
    return table.read()


def stream_adjust_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the price adjustment as a stream.

    Returns one row per bar. The target table matches the batch output regardless of arrival order
    and retains all columns from the source files.
    """
    market, table = open_market_and_table(spark, data_dir, out_dir, "adjusted_bars")
    file_stream = replay_files(market, "daily_bars", f"{table.path}/landing")
    handler = with_all_columns(
        "daily_bars", make_adjustment_handler(table, market.actions)
    )
    run_stream(file_stream, handler, f"{table.path}/progress")
    return table.read().select(
        *BAR_KEY,
        "bar_id",
        "close_price",
        "n_actions",
        "prev_close",
        "true_pct",
        "adj_factor",
    )


def stream_audit_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the audit as a stream of alerts.

    Returns one row per detected event with an active alert. A correction can retract an alert.
    """
    market = Market(spark, data_dir)
    get_table = make_table_lookup(spark, out_dir)
    alerts = get_table("alerts")
    streams = [replay(market, name, f"{alerts.path}/landing") for name in PRICE_TABLES]
    handler = make_alert_handler(alerts, get_table("arrived_closes"), market.actions)
    run_stream(series_deliveries(*streams), handler, f"{alerts.path}/progress")
    return alerts.read()


def stream_refresh_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the refresh as a stream, applying every successful download, not just the latest.

    Returns one row per action in the resulting histories.
    """
    market = Market(spark, data_dir)
    get_table = make_table_lookup(spark, out_dir)
    history = get_table("streamed_history")
    handler = make_history_handler(
        history, get_table("applied_fetches"), market.actions, market.feed
    )
    return _backfill(history, market, "feed_fetches", handler)


def stream_price_file_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest price files as a stream and track when each ticker is ready to audit.

    Returns one row per ticker. ``ready_at`` is set once all three of its series have bars.
    """
    get_table = make_table_lookup(spark, out_dir)
    arrivals = get_table("file_arrivals")
    handler = make_file_arrival_handler(arrivals, get_table("streamed_file_bars"))
    return _backfill(arrivals, Market(spark, data_dir), "csv_files", handler).drop(
        "landed_at"
    )


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute operational metrics for the raw feed.

    Returns one row per ingestion hour, with counts of deliveries, tickers, late bars and blanks.
    """
    get_table = make_table_lookup(spark, out_dir)
    hourly_stats = get_table("hourly_deliveries")
    handler = make_hourly_stats_handler(hourly_stats, get_table("delivery_receipts"))
    return _backfill(hourly_stats, Market(spark, data_dir), "daily_bars", handler)


def stream_fetch_retry_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize download attempts to distinguish transient from persistent failures.

    Returns one row per ticker and session. A gap of more than 30 minutes closes a session.
    """
    market = Market(spark, data_dir)
    sessions = make_table_lookup(spark, out_dir)("retry_sessions")
    return _backfill(
        sessions, market, "feed_fetches", make_retry_session_handler(sessions)
    ).selectExpr(
        "ticker",
        "first_at",
        "last_fetch.fetched_at AS last_at",
        "n_attempts",
        "n_failed",
        "last_fetch.fetch_ok AS ended_ok",
    )
