"""Build a stored table of adjusted bars and keep it up to date."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from exdate.jobs.recent import read_with_lookback
from exdate.operators.adjust import adjust_requested
from exdate.operators.bars import BAR_KEY, trading_bounds
from exdate.operators.columns import (
    restore_prefixed_columns,
    prefix_conflicting_columns,
)
from exdate.operators.incremental import absorb_deliveries, readjust
from exdate.operators.refresh import latest_downloads, refresh_actions
from exdate.operators.selection import Tickers, build_ticker_request, select_tickers
from exdate.session import checkpoint
from exdate.sources.store import StoredTable
from exdate.sources.tables import Market


def store_adjusted(
    table: StoredTable,
    deliveries: DataFrame,
    actions: DataFrame,
    tickers: Tickers = None,
    tag: str | None = None,
) -> None:
    """Fully recompute adjusted bars and overwrite the table, or only the given tickers' rows."""
    table, request = table.by_quarter("trade_date"), build_ticker_request(
        table.spark, tickers
    )
    adjusted = adjust_requested(deliveries, actions, request)
    if request is None:
        table.replace(adjusted, tag)
    else:
        table.exchange(request.settle, adjusted, BAR_KEY, tag, request.prune)


def upsert_deliveries(
    table: StoredTable, deliveries: DataFrame, actions: DataFrame
) -> DataFrame:
    """Upsert new, late-arriving and corrected bars, and return the changed rows.

    Idempotent: reloading the same deliveries has no effect.
    """
    return _store_changes(table, compute_delivery_changes(table, deliveries, actions))


def compute_delivery_changes(
    table: StoredTable, deliveries: DataFrame, actions: DataFrame
) -> DataFrame:
    """Compute the rows ``deliveries`` would insert or update, reading the affected quarters."""
    read_dates = table.by_quarter("trade_date").read_dates
    bounds = trading_bounds(deliveries)
    existing = read_with_lookback(
        read_dates, bounds, lambda bars: bars.filter("close_price IS NOT NULL")
    )
    return absorb_deliveries(existing, deliveries, actions)


def apply_history_change(
    table: StoredTable, old_actions: DataFrame, new_actions: DataFrame
) -> DataFrame:
    """Recompute the tickers whose action history changed; store and return the changed rows."""
    return _store_changes(table, readjust(table.read(), old_actions, new_actions))


def refresh_and_readjust(
    adjusted: StoredTable, history: StoredTable, market: Market
) -> DataFrame:
    """Refresh the action history, readjust the affected bars and return the changed rows.

    The history is written last, so a rerun after an interruption detects the same changed tickers.
    """
    old_actions = history.read(market.actions)
    if not adjusted.exists():
        store_adjusted(adjusted, market.deliveries, old_actions)
    new_actions = checkpoint(
        refresh_actions(old_actions, latest_downloads(market.fetches, market.feed))
    )
    changes = apply_history_change(adjusted, old_actions, new_actions)
    history.replace(new_actions)
    return changes


def _store_changes(table: StoredTable, changes: DataFrame) -> DataFrame:
    changes = checkpoint(changes)
    table.upsert(restore_prefixed_columns(changes, "was"), BAR_KEY)
    return changes


def adjust_remaining(
    table: StoredTable,
    deliveries: DataFrame,
    actions: DataFrame,
    tickers: Tickers = None,
    waves: int = 1,
    max_waves: int | None = None,
) -> int:
    """Backfill requested tickers missing from the table; return the number of batches written.

    Pending tickers are split into ``waves`` batches of roughly equal size. Each is committed
    atomically, so an interrupted backfill loses at most one batch. ``max_waves`` caps the number
    of batches for runs with a time limit. Each row records its ``attempt`` number.
    """
    traded = deliveries.filter("trade_date IS NOT NULL").select("ticker").distinct()
    table = table.by_quarter("trade_date")
    pending = select_tickers(traded, tickers)
    attempt = 1
    if table.exists():
        pending = pending.join(
            table.read().select("ticker").distinct(), "ticker", "left_anti"
        )
        attempt += int(table.tag().partition("/")[0])
    pending = checkpoint(pending)
    predicates = _hash_bucket_filters(pending, waves)[:max_waves]
    if not predicates and attempt == 1:
        # Nothing to backfill, but create an empty table so that readers still find one.
        predicates = ["false"]
    request = build_ticker_request(table.spark, pending)
    for wave, predicate in enumerate(predicates):
        batch = prefix_conflicting_columns(deliveries.filter(predicate), "attempt")
        adjusted = adjust_requested(batch, actions.filter(predicate), request)
        table.append(
            adjusted.selectExpr("*", f"{attempt} AS attempt"), f"{attempt}/{wave}"
        )
    return len(predicates)


def _hash_bucket_filters(tickers: DataFrame, num_buckets: int) -> list[str]:
    """Build predicates that bucket tickers by hash. Unlike joins, they apply before any shuffle."""
    hashes = tickers.selectExpr("hash(ticker) AS hashed")
    quantiles = hashes.approxQuantile(
        "hashed", [n / num_buckets for n in range(num_buckets + 1)], 0.001
    )
    if not quantiles:
        return []
    min_hash, *upper_bounds = map(int, quantiles)
    ranges = pairwise(sorted({min_hash - 1, *upper_bounds}))
    return [
        f"hash(ticker) > {lower} AND hash(ticker) <= {upper}" for lower, upper in ranges
    ]
